"""Token ids, counts and packing against the tokenizer library."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import bpe_codec, corpus, packing, token_counts
from quotelake.llm.pair_index_bpe import PairIndexBpe
from quotelake.llm.token_units import PieceMemory

# Texts made up to hit special strings, contractions, combining marks, odd white space and long runs.
ODD_TEXTS = [
    None, "", "   \n\t ", "<|endoftext|>", "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>'s", "it's WE'LL 'tis !'s ''s a'!s rock'n'roll",
    "É É H̱ ́x", "1234 a1b2 3.14", "ΑΣ ας Σ", "aaaa aaaaaaaaa abababab xyxyxyx", "\x00\x1c\x85q z", "日本語 🙂🙂 👩‍👩‍👧",
    # Words of equal letters whose polynomial hashes modulo 2**64 agree.
    *["".join(letters[at.bit_count() % 2] for at in range(4096)) for letters in ("ab", "ba")],
    "x" * 30_000, "the cat " * 5_000, "the cat " * 5_000, "- - -- ---",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(corpus.tokenizer_file().decode())


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids string")


def library_ids(tokenizer, texts):
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pair_index_encoding_equals_the_library(odd, tokenizer):
    source = corpus.tokenizer_file().decode()
    rows = (odd.withColumn("tokens", bpe_codec.encode(source)("text")).withColumn("back", bpe_codec.decode(source)("tokens"))
            .orderBy("doc_id").collect())
    wanted = library_ids(tokenizer, ODD_TEXTS)
    assert [np.frombuffer(r.tokens, "<u4").tolist() for r in rows] == wanted
    assert [r.back for r in rows] == [tokenizer.decode(ids, skip_special_tokens=False) for ids in wanted]
    assert {r.ids for r in rows} == {"kept"}


def test_pair_index_on_documents(spark, table_dir, tokenizer):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    source = corpus.tokenizer_file().decode()
    rows = docs.withColumn("ids", bpe_codec.encode(source)("text")).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == library_ids(tokenizer, [r.text for r in rows])


def test_words_whose_merges_are_out_of_order_are_redone(tokenizer):
    bpe = PairIndexBpe(corpus.tokenizer_file().decode())
    words = [w.encode() for w in ("antidisestablishmentarianism", "zzzzzzz", "q", "isisisisis")]
    ids, counts = bpe.merge(words)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [bpe.merge_one(w) for w in words]


def test_counts_and_their_cache(spark, odd, tokenizer, tmp_path):
    cache = str(tmp_path / "cache")
    arguments = ("doc_id", "text", "json", corpus.tokenizer_file(), cache)
    wanted = {i: len(ids) for i, ids in enumerate(library_ids(tokenizer, ODD_TEXTS))}
    counts = token_counts.count_tokens(odd, *arguments).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == wanted
    assert {r.doc_id: r.n_bytes for r in counts} == {i: len((t or "").encode()) for i, t in enumerate(ODD_TEXTS)}
    stored = spark.read.parquet(cache).count()
    assert stored < len(ODD_TEXTS)  # equal contents are stored once
    more = odd.union(spark.createDataFrame([(99, "a new text", "")], odd.schema))
    again = token_counts.count_tokens(more.union(more), *arguments).collect()
    assert len(again) == 2 * (len(ODD_TEXTS) + 1) and {r.doc_id: r.n_tokens for r in again if r.doc_id < 99} == wanted
    assert spark.read.parquet(cache).count() == stored + 1
    assert token_counts.count_tokens(odd.limit(0), *arguments).count() == 0


@pytest.mark.parametrize(("kind", "name"), [("json", "byte_bpe_50k.json"), ("model", "piece_bpe_32k.model")])
def test_counts_with_tokenizers_that_keep_white_space(odd, tmp_path, kind, name):
    model = corpus.tokenizer_file(name)
    counts = token_counts.count_tokens(odd, "doc_id", "text", kind, model, str(tmp_path / "cache")).collect()
    if kind == "json":
        wanted = {i: len(ids) for i, ids in enumerate(library_ids(Tokenizer.from_str(model.decode()), ODD_TEXTS))}
    else:
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], name)).encode
        wanted = {i: len(encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.n_tokens for r in counts} == wanted



def test_remembered_pieces_are_told_apart_by_their_bytes():
    memory, words = PieceMemory(), [b"a", b"be", b"eb", b"x" * 700, *[b"w%d" % n for n in range(9000)]]
    offsets = np.cumsum([0, *map(len, words)])
    letters = np.frombuffer(b"".join(words), np.uint8)
    hashes = memory.hashed(letters, offsets)
    assert len(set(hashes.tolist())) == len(words)
    hashes[2] = hashes[1]
    assert (memory.find(hashes, letters, offsets) == -1).all()
    memory.add(hashes[:2], letters[:3], np.array([1, 2]))
    assert memory.find(hashes, letters, offsets).tolist() == [0, 1] + [-1] * (len(words) - 2)
    memory.add(hashes[3:], letters[offsets[3]:], np.diff(offsets)[3:])
    assert memory.find(hashes, letters, offsets).tolist() == [0, 1, -1, *range(2, len(words) - 1)]


def test_texts_are_tokenized_where_they_are_packed(odd, tokenizer):
    packed = corpus.packed_texts(odd)
    assert "EvalPython" not in packed._jdf.queryExecution().executedPlan().toString()  # one Python process for each task
    rows = packed.withColumnRenamed("doc_id", "example_id").collect()
    tokens = {i: np.array([*ids, corpus.DOCUMENT_END], "<u4").tobytes() for i, ids in enumerate(library_ids(tokenizer, ODD_TEXTS))}
    check_packing(rows, tokens, packing.Limits())


def check_packing(rows, tokens, limits):
    """Every token lies in one piece, sequences have no gaps, and no limit is passed."""
    by_example, by_sequence = {}, {}
    for r in rows:
        by_example.setdefault(r.example_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert {e: b"".join(r.ids for r in sorted(p, key=lambda r: r.start)) for e, p in by_example.items()} == {
        e: ids for e, ids in tokens.items() if ids}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:at]) for at in range(len(pieces))]
        assert len(pieces) <= limits.segments
    return by_sequence


def test_packing_documents_leaves_no_padding(spark):
    random = np.random.default_rng(3)
    sizes = [0, 1, 4096, 4097, 50_000, *random.integers(1, 3000, 700).tolist(), *[2] * 400]
    tokens = {i: random.integers(0, 9999, n).astype("<u4").tobytes() for i, n in enumerate(sizes)}
    examples = spark.createDataFrame([(i, bytearray(t), "x") for i, t in tokens.items()], "doc_id long, ids binary, start string")
    limits = packing.Limits(segments=64)
    packed = packing.pack(examples, "doc_id", "ids", limits=limits)
    sequences = check_packing(packed.collect(), tokens, limits)
    assert all(sum(r.length for r in s) <= limits.tokens for s in sequences.values())
    total = packing.padding(packed).first()
    assert total.tokens == sum(sizes) and total.padding == 0
    assert packing.pack(examples.limit(0), "doc_id", "ids").count() == 0


def test_packing_instructions_keeps_examples_whole_within_all_limits(spark):
    random = np.random.default_rng(5)
    sizes = random.integers(20, 900, 600)
    prompts = (sizes * random.random(600)).astype(int)
    tokens = {i: np.full(n, i, "<u4").tobytes() for i, n in enumerate(sizes.tolist())} | {600: b"\1\0\0\0" * 5000}
    rows = [(i, bytearray(t), int(prompts[i]) if i < 600 else None) for i, t in tokens.items()]
    limits = packing.Limits(tokens=2048, segments=6, loss_tokens=1000, cut=False)
    packed = packing.pack(spark.createDataFrame(rows, "id long, ids binary, prompt int"), "id", "ids", "prompt", limits).collect()
    sequences = check_packing(packed, tokens, limits)
    for pieces in sequences.values():
        assert all(r.start == 0 and r.length == r.example_tokens for r in pieces)
        if pieces[0].example_id != 600:
            assert sum(r.length for r in pieces) <= limits.tokens
            assert sum(r.length - int(prompts[r.example_id]) for r in pieces) <= limits.loss_tokens
    filled = sum(sizes) / limits.tokens
    assert len(sequences) < 1.35 * max(filled, sum(sizes - prompts) / limits.loss_tokens, 600 / limits.segments) + 2


def test_packed_documents_end_with_their_mark(spark, table_dir, tokenizer):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    first = docs.orderBy("doc_id").limit(20)
    ids = corpus.packed_texts(first).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("p")).collect()
    wanted = dict(zip([r.doc_id for r in first.collect()], library_ids(tokenizer, [r.text for r in first.collect()]), strict=True))
    assert {r.doc_id: np.frombuffer(b"".join(p.ids for p in r.p), "<u4").tolist() for r in ids} == {
        d: [*i, corpus.DOCUMENT_END] for d, i in wanted.items()}
