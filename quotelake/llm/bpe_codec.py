"""Encode texts to token ids and decode ids to text, as DataFrame columns.

Ids are a binary column of little-endian unsigned 32-bit integers, the form in
which training data is stored. A NULL text counts as empty; a NULL id column
decodes to an empty text. Texts of any length are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.llm.pair_index_bpe import pair_index_encoder
from quotelake.llm.token_units import kept_encoder


def binary_rows(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ids[ends[i]:ends[i + 1]]."""
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1,
                                 [None, pa.py_buffer((ends * 4).astype(np.int64)), data]).cast(pa.binary())


def encoded_with(build: Callable, *arguments) -> Callable[[Column], Column]:
    """A column function that encodes with ``build(*arguments)``, made once in each worker process."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_encoder(build, *arguments)
        for texts in batches:
            for ids, ends in encoder.ids_of(texts):
                yield binary_rows(ids, ends)

    # Evaluated once even where several columns are derived from the ids.
    return encode.asNondeterministic()


def ended_rows(build: Callable, *arguments, end: int) -> Callable[[pa.Array], Iterator[pa.Array]]:
    """A function for use inside tasks: binary ids of texts, block by block, with the id ``end`` after each text's own."""

    def encode(texts: pa.Array) -> Iterator[pa.Array]:
        for ids, ends in kept_encoder(build, *arguments).ids_of(texts):
            moved = ends + np.arange(len(ends))
            whole, own = np.full(moved[-1], end, np.uint32), np.ones(moved[-1], bool)
            own[moved[1:] - 1] = False
            whole[own] = ids
            yield binary_rows(whole, moved)
        pa.default_memory_pool().release_unused()  # several worker processes share an executor's memory

    return encode


def encode(tokenizer_json: str) -> Callable[[Column], Column]:
    """Byte-pair encoding by an index from symbol pairs to positions.

    ``tokenizer_json`` is the content of a tokenizer file whose words end in a
    suffix and which drops white space.
    """
    return encoded_with(pair_index_encoder, tokenizer_json)


def decode(tokenizer_json: str) -> Callable[[Column], Column]:
    """Ids back to text: the vocabulary's strings, special tokens included, with a space between."""
    spec = json.loads(tokenizer_json)
    if spec.get("decoder"):
        raise ValueError("only tokenizers without a decoding step of their own are supported")
    names = {i: token for token, i in spec["model"]["vocab"].items()}
    names |= {token["id"]: token["content"] for token in spec["added_tokens"]}
    tokens = [names.get(i, "") for i in range(max(names) + 1)]

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array([" ".join(map(tokens.__getitem__, np.frombuffer(row.as_buffer(), "<u4").tolist()))
                            if row.is_valid else "" for row in rows], pa.string())

    return decode_ids
