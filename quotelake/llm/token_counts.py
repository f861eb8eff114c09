"""Count tokens through a cache of digests, so that no content is tokenized twice.

A cache row holds the digest of a text's normalised content, the digest of the
tokenizer's file, and the count. Texts are joined to it; only distinct contents
that it lacks are encoded, and they are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.digest_tables import known_rows, one_row_each
from quotelake.llm.token_units import cuts_into_pieces, kept_encoder, library_encoder
from quotelake.session import path_exists, stored

CACHE = "content string, tokenizer string, n_tokens long"


def normalised(text: Column, kind: str, model: bytes) -> Column:
    """What the count depends on. A tokenizer that drops white space sees any run of it as one space."""
    if kind == "json" and cuts_into_pieces(model.decode()):
        return F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    return text


def count_with(kind: str, model: bytes):
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = kept_encoder(library_encoder, kind, model)
        for texts in batches:
            yield pa.array(encoder.counts_of(texts).astype(np.int64))

    return count


def count_tokens(texts: DataFrame, text_id: str, text: str, kind: str, model: bytes, cache: str) -> DataFrame:
    """``text_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``kind`` and ``model`` are the extension (``json`` or ``model``) and content of a
    tokenizer file; ``cache`` is the folder of the cache table, made if missing. A
    NULL text counts as empty; texts are tokenized whole, without added tokens.
    """
    spark, version = texts.sparkSession, hashlib.sha256(model).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = stored(texts.select(F.col(text_id).alias("text_id"), F.octet_length(whole).cast("long").alias("n_bytes"),
                               F.sha2(normalised(whole, kind, model), 256).alias("content")), "contents")
    known = known_rows(spark, cache, CACHE).where(F.col("tokenizer") == version) if path_exists(spark, cache) else None
    misses = one_row_each(rows, "content", "text_id", known)
    (texts.select(F.col(text_id).alias("text_id"), whole.alias("text"))
     .join(misses, F.col("text_id").eqNullSafe(F.col("first_text_id")))
     .where(F.sha2(normalised(F.col("text"), kind, model), 256) == F.col("content"))
     .select("content", F.lit(version).alias("tokenizer"), count_with(kind, model)("text").alias("n_tokens"))
     .dropDuplicates(["content"])  # rows with equal ids
     .write.mode("append").parquet(cache))
    counts = (known_rows(spark, cache, CACHE).where(F.col("tokenizer") == version)
              .dropDuplicates(["content"]).select("content", "n_tokens"))
    return rows.join(stored(counts, "counts"), "content").select(F.col("text_id").alias(text_id), "n_bytes", "n_tokens")
