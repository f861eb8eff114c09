"""Find phrases whose words stand together more often than their parts would suggest.

Each shard of texts gets an index that lists its phrases with their counts; the counts are
summed over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.byte_spans import mixed, span_hashes, text_blocks, word_spans
from quotelake.llm.phrase_index import PhraseIndex
from quotelake.session import stored

#: Texts of about this many bytes are indexed together, which bounds a task's memory.
SHARD_BYTES = 4 << 20
#: Texts of about this many bytes make the phrases of one bucket, whose counts are summed together.
BUCKET_BYTES = 8 << 20
#: Bytes that end a passage; phrases don't cross them.
PASSAGE_ENDS = np.zeros(256, bool)
PASSAGE_ENDS[list(b".,;:!?\n\v\f\r")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def shards(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, text offsets and row numbers of blocks of texts. A very long text is cut where passages end."""
    for first, last, data, offsets in text_blocks(texts, SHARD_BYTES):
        if last - first > 1 or len(data) <= 2 * SHARD_BYTES:
            yield data, offsets, np.arange(first, last)
            continue
        ends = np.flatnonzero(PASSAGE_ENDS[data])
        cuts = ends[np.minimum(np.searchsorted(ends, np.arange(SHARD_BYTES, len(data), SHARD_BYTES)), len(ends) - 1)] if len(ends) else []
        edges = np.unique([0, *cuts, len(data)])
        for start, end in zip(edges[:-1], edges[1:]):
            yield data[start:end], np.array([0, end - start]), np.array([first])


def indexed(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, depth: int):
    """Phrases of a shard: for each length, the group numbers, the phrases with a final line feed, their counts and hashes.

    ``groups`` has a number for each text; equal words of different groups count as different. An
    empty phrase comes first and counts the words of each group.
    """
    ends_passage = np.cumsum(PASSAGE_ENDS[data])
    data = np.where(PASSAGE_ENDS[data], np.uint8(32), LOWER[data])
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return
    lengths = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = data[np.repeat(starts - lengths[:-1], ends - starts) + np.arange(lengths[-1])]
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(letters)]).dictionary_encode()
    text_of = np.repeat(np.arange(len(groups)), np.diff(firsts))
    known, numbers = np.unique(groups[text_of] * len(words.dictionary) + words.indices.to_numpy(), return_inverse=True)
    group, word = np.divmod(known, len(words.dictionary))
    _, at, letters = words.dictionary.buffers()
    at = np.frombuffer(at, np.int32)[:len(words.dictionary) + 1]
    hashes = span_hashes(np.frombuffer(letters, np.uint8), at[:-1], at[1:])[word]

    totals = np.bincount(groups[text_of])
    of = np.flatnonzero(totals)
    yield of, pa.array(["\n"] * len(of)), totals[of], np.zeros(len(of), np.uint64)
    breaks = np.flatnonzero((np.diff(text_of) > 0) | (np.diff(ends_passage[starts]) > 0)) + 1
    for found in PhraseIndex(np.insert(numbers + 1, breaks, 0), depth).phrases():
        columns = found.words.T - 1
        phrases = pc.binary_join_element_wise(*[words.dictionary.take(pa.array(word[column])) for column in columns], " ")
        combined = np.zeros(len(found.count), np.uint64)
        for column in columns:
            combined = mixed(combined + hashes[column])
        yield group[columns[0]], pc.binary_join_element_wise(phrases, "", "\n"), found.count, combined


def packed_counts(parts: list, buckets: int) -> Iterator[tuple[int, int, int, bytes]]:
    """The phrases of a shard in one block for each group and bucket: group number, bucket, phrases, content.

    A bucket holds the same phrases in every shard. A block is compressed: all counts, then all phrases.
    """
    group, hashes, count = (np.concatenate([part[i] for part in parts]) for i in (0, 3, 2))
    place = group * buckets + (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(place, kind="stable")
    place, count = place[order], count[order].astype("<u4")
    phrases = pa.chunked_array([part[1].cast(pa.large_string()) for part in parts]).combine_chunks().take(pa.array(order))
    _, at, letters = phrases.buffers()
    at, letters = np.frombuffer(at, np.int64)[:len(order) + 1], np.frombuffer(letters, np.uint8)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(place)]])
    for start, end in zip(edges[:-1], edges[1:]):
        content = count[start:end].tobytes() + letters[at[start]:at[end]].tobytes()
        yield *divmod(int(place[start]), buckets), int(end - start), zstandard.compress(content, 1)


def phrase_counts(texts: DataFrame, group: str, text: str, depth: int, least: int = 1) -> DataFrame:
    """``group``, ``phrase`` and ``n`` of every phrase of up to ``depth`` words that occurs ``least`` times, words joined by a space.

    A row with an empty phrase counts the group's words. A-Z are lower-cased; words end at spaces and
    tabs, passages at ``.,;:!?`` and line ends. NULL texts are empty. ``group`` is a text column without NULLs.

    Most phrases of a shard occur once, so rows of single phrases would cost far more than their content. Shards
    hand on blocks instead, in as many buckets as the size of all texts calls for.
    """
    texts = texts.select(F.col(group).alias("group"), F.col(text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = size // BUCKET_BYTES + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("group").dictionary_encode()
            numbers = names.indices.to_numpy().astype(np.int64)
            for data, offsets, rows in shards(batch.column("text")):
                parts = list(indexed(data, offsets, numbers[rows], depth))
                if parts:
                    of, bucket, phrases, block = zip(*packed_counts(parts, buckets))
                    yield pa.record_batch({"group": names.dictionary.take(pa.array(of)), "bucket": pa.array(bucket, pa.int64()),
                                           "phrases": pa.array(phrases, pa.int64()), "block": pa.array(block, pa.binary())})

    def summed(key: tuple, table: pa.Table) -> pa.Table:
        counts, phrases = [], []
        for n, block in zip(table["phrases"].to_pylist(), table["block"]):
            content = zstandard.decompress(block.as_buffer())
            counts.append(np.frombuffer(content, "<u4", n))
            phrases.append(np.frombuffer(content, np.uint8, offset=4 * n))
        letters = np.concatenate(phrases)
        ends = np.concatenate([[0], np.flatnonzero(letters == 10) + 1])
        column = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        total = pa.table({"phrase": column, "n": np.concatenate(counts).astype(np.int64)}).group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        total = total.filter(pc.or_(pc.greater_equal(total["n_sum"], least), pc.equal(total["phrase"], "\n")))
        return pa.table({"group": pa.array([key[0].as_py()] * len(total), pa.string()),
                         "phrase": pc.utf8_rtrim(total["phrase"], "\n").cast(pa.string()), "n": total["n_sum"]})

    return (texts.mapInArrow(blocks, "group string, bucket long, phrases long, block binary")
            .groupBy("group", "bucket").applyInArrow(summed, "group string, phrase string, n long"))


def words_between(phrase: Column | str, first: int | Column, count: int | Column) -> Column:
    """``count`` words of a phrase from word ``first`` (from 1)."""
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(texts: DataFrame, group: str, text: str, most_words: int = 3, least: int = 10, contained_pct: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group: ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A candidate has 2 to ``most_words`` words and ``a >= least`` occurrences. Cut in two, with parts that occur
    ``l`` and ``r`` times, it scores ``a * a / (l * r)`` in whole millionths; its lowest-scoring cut counts, of
    equal ones the first. A candidate goes if a longer one that contains it has at least ``contained_pct`` percent
    of its occurrences. Ties in the ranking go to the more frequent phrase, then to the first in byte order.
    ``n`` counts the group's words. Rows of a NULL group form the group ``und``.
    """
    named = texts.select(F.coalesce(F.col(group), F.lit("und")).alias("group"), F.col(text).alias("text"))
    counts = stored(phrase_counts(named, "group", "text", most_words, least), "phrases")
    size = F.size(F.split("phrase", " "))
    candidates = counts.withColumn("words", size).where("words > 1").withColumnRenamed("n", "a")

    cut = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumns({
        "_left": words_between("phrase", 1, F.col("k")), "_right": words_between("phrase", F.col("k") + 1, F.col("words"))})
    part = lambda name, count: counts.select("group", F.col("phrase").alias(name), F.col("n").alias(count))
    cut = cut.join(part("_left", "l"), ["group", "_left"]).join(part("_right", "r"), ["group", "_right"])
    # Whole numbers of up to 38 digits: the products may pass 64 bits.
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})")
    scored = (cut.withColumn("score", score).groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
              .select("group", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda first: words_between("phrase", first, length))))
    around = (candidates.where("words > 2").select("group", F.explode(inner).alias("phrase"), "a")
              .groupBy("group", "phrase").agg(F.max("a").alias("_around")))
    kept = scored.join(around, ["group", "phrase"], "left").where(
        F.col("_around").isNull() | (100 * F.col("_around") < contained_pct * F.col("a")))
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("group", "n")
    return ranked.join(totals, "group").select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
