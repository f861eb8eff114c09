"""Find near copies of texts with Order MinHash.

A sketch holds, for each of several hash functions, the few least of a text's
word five-grams in the order in which the text has them. Repeated five-grams
are told apart by their occurrence number. Texts that share an entry are
candidates; an alignment of their five-grams within a band decides.

Short texts have too few five-grams for this to be reliable. They are also
candidates if they share one of their rarest five-grams, of which each has so many
that no near copy is missed. The same holds for texts that share an entry with very many others
only because of a passage that all of them have, such as the frame of a site's pages.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType, StructField, StructType

from quotelake.llm.byte_spans import mixed, powers, span_hashes, text_blocks, word_spans
from quotelake.llm.components import components
from quotelake.llm.id_filter import rows_with
from quotelake.session import stored

#: Words in a shingle, and the similarity from which two texts are near copies.
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketch entries, and five-grams in each. Two long texts at the threshold share an entry
#: with probability 1 - (1 - 0.8**6)**20 = 0.998; at similarity 0.5 with 0.27. The six are
#: drawn without replacement, which makes it 0.996 for texts just above SHORT.
ENTRIES = 20
KEPT_IN_ORDER = 6
ENTRY_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, ENTRIES, dtype=np.uint64) | np.uint64(1)
#: Most five-grams of a short text, and the place of the entries that only short texts have.
SHORT = 60
RARE_PLACE = ENTRIES
#: Texts that an entry may have and still be compared in full. In fuller ones, texts with enough of their own
#: meet by their rarest five-grams.
CROWD = 200
#: The place of entries that stand in for crowded ones; it comes before all others, as these are left out.
STAND_IN_PLACE = -1
#: One-bit sketch for candidates whose entries say too little: bits, and most that may differ.
#: At the threshold 51 of 512 differ on average, with a deviation of 7.
BITS = 512
MOST_DIFFERING = 72
#: The same for two short texts: seven deviations, so that none is lost.
MOST_DIFFERING_SHORT = 100
BIT_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BITS, dtype=np.uint64) | np.uint64(1)

SKETCH = StructType([StructField("shingles", IntegerType()), StructField("content", BinaryType()),
                     StructField("entries", ArrayType(LongType())), StructField("few", ArrayType(LongType()))])
GRAMS = StructType([StructField("grams", BinaryType()), StructField("bits", ArrayType(LongType()))])


def shingles(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """For each block of texts: each text's hashed five-grams in order, made distinct by occurrence.

    Words are lower-cased and separated by white space. A text of fewer than five
    words is one shingle; one without words has none.
    """
    for first, last, data, offsets in text_blocks(pc.utf8_lower(texts.cast(pa.large_string()))):
        starts, ends, word_at = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        count = np.diff(word_at)
        grams = words.copy()
        for step in range(1, SHINGLE_WORDS):
            grams[:-step or None] = mixed(grams[:-step or None] + np.uint64(step)) + words[step:]
        size = np.maximum(count - SHINGLE_WORDS + 1, np.minimum(count, 1))
        for row in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
            short = words[word_at[row]:word_at[row + 1]]
            grams[word_at[row]] = mixed((short * powers(0x9E3779B97F4A7C15, 8)[1:len(short) + 1]).sum(keepdims=True))[0]
        at = np.concatenate([[0], np.cumsum(size)])
        chosen = np.arange(at[-1]) + np.repeat(word_at[:-1] - at[:-1], size)
        grams = mixed(grams[chosen])
        # The number of earlier equal five-grams in the same text.
        own = grams + np.repeat(np.arange(len(size), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95), size)
        order = np.argsort(own, kind="stable")
        ordered = own[order]
        fresh = np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]
        if not fresh.all():
            run = np.arange(len(ordered))
            earlier = np.empty(len(ordered), np.uint64)
            earlier[order] = run - np.maximum.accumulate(np.where(fresh, run, 0))
            grams = mixed(grams + earlier * np.uint64(0x9E3779B97F4A7C15))
        yield [grams[at[row]:at[row + 1]] for row in range(last - first)]


def entries(grams: np.ndarray) -> np.ndarray:
    """The sketch: one number for each hash function, from its least five-grams in text order."""
    keep = min(KEPT_IN_ORDER, len(grams))
    if len(grams) * ENTRIES <= 1 << 20:
        ranked = grams[None, :] * ENTRY_FACTORS[:, None]
        least = np.argpartition(ranked, keep - 1, axis=1)[:, :keep]
    else:  # one hash function at a time keeps very long texts within memory
        least = np.stack([np.argpartition(grams * factor, keep - 1)[:keep] for factor in ENTRY_FACTORS])
    least.sort(axis=1)
    in_order = (grams[least] * powers(0x9E3779B97F4A7C15, keep + 1)[None, 1:]).sum(1)
    return mixed(in_order + ENTRY_FACTORS).view(np.int64)


def bit_sketch(grams: np.ndarray) -> np.ndarray:
    bits = np.concatenate([
        mixed((grams[None, :] * BIT_FACTORS[first:first + 8, None]).min(1)) & np.uint64(1) for first in range(0, BITS, 8)])
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


@F.arrow_udf(SKETCH)
def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for block in shingles(texts):
            yield pa.StructArray.from_arrays([
                pa.array([len(g) for g in block], pa.int32()),
                pa.array([hashlib.blake2b(g.tobytes(), digest_size=16).digest() for g in block], pa.binary()),
                pa.array([entries(g) if len(g) else [] for g in block], pa.list_(pa.int64())),
                pa.array([g.view(np.int64) if 0 < len(g) <= SHORT else None for g in block], pa.list_(pa.int64()))],
                names=["shingles", "content", "entries", "few"])


@F.arrow_udf(ArrayType(LongType()))
def all_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for block in shingles(texts):
            yield pa.array([g.view(np.int64) for g in block], pa.list_(pa.int64()))


@F.arrow_udf(GRAMS)
def gram_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """32 bits of each five-gram for the alignment, and the one-bit sketch."""
    for texts in batches:
        for block in shingles(texts):
            yield pa.StructArray.from_arrays([
                pa.array([(g >> np.uint64(32)).astype("<u4").tobytes() for g in block], pa.binary()),
                pa.array([bit_sketch(g) if len(g) else [0] * (BITS // 64) for g in block], pa.list_(pa.int64()))],
                names=["grams", "bits"])


def aligned_similarity(first: np.ndarray, second: np.ndarray) -> float:
    """Five-grams that both texts have in the same order, as a share of all five-grams of either.

    Texts at the threshold can't be further apart than the band, so matches outside
    it are left out; the result is exact from the threshold on.
    """
    total = len(first) + len(second)
    band = int(total * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1
    _, at, to = np.intersect1d(first, second, return_indices=True)
    near = np.abs(at - to) <= band
    at, to = at[near], to[near]
    if len(at) < SIMILARITY * (total - len(at)):
        return 0.0
    to = to[np.argsort(at)]
    common = len(to)
    if (np.diff(to) < 0).any():  # the longest rising chain
        tails: list[int] = []
        for place in to.tolist():
            spot = bisect_left(tails, place)
            tails[spot:spot + 1] = [place]
        common = len(tails)
    return common / (total - common)


@F.arrow_udf(DoubleType())
def similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array([aligned_similarity(np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4"))
                     for a, b in zip(first, second, strict=True)], pa.float64())


def verified(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) whose texts are near copies."""
    left = grams.select(F.col("id").alias("a"), F.col("grams").alias("first"))
    right = grams.select(F.col("id").alias("b"), F.col("grams").alias("second"))
    return pairs.join(left, "a").join(right, "b").where(similarity("first", "second") >= SIMILARITY).select("a", "b")


def rare_entries(texts: DataFrame, place: int = RARE_PLACE) -> DataFrame:
    """Entries of ``texts`` (``id``, ``shingles``, and all five-grams in ``few``): each one's rarest five-grams.

    A near copy lacks at most a fifth of a text's five-grams. So if both texts list one
    more than that, in an order common to all texts, they have a listed one in common.
    Taking the rarest first keeps phrases that many texts have out of the lists.
    Five-grams of a single text count as listed but link nothing. ``texts`` says how many have the five-gram.
    """
    grams = stored(texts.where("few is not null").select("id", "shingles", F.explode("few").alias("entry")), "rare-grams")
    found = stored(grams.groupBy("entry").agg(F.count("*").alias("texts")).where("texts > 1"), "repeated-grams")
    listed = F.floor((1 - SIMILARITY) * F.col("shingles") + 1e-9).cast("int") + 1
    single = F.col("shingles") - F.size("ranked")
    return (grams.join(found, "entry").groupBy("id", "shingles").agg(F.array_sort(F.collect_list(F.struct("texts", "entry"))).alias("ranked"))
            .select("id", "shingles", F.lit(place).alias("place"), F.inline(F.slice("ranked", 1, F.greatest(listed - single, F.lit(0))))))


def near_copies(texts: DataFrame, text_id: str, text: str) -> DataFrame:
    """``text_id``, ``class_id`` and ``kept`` of every row.

    A class holds all texts reachable over links of similarity 0.8 or more;
    ``class_id`` is its least id and ``kept`` marks that row. Texts without words
    (NULL or empty) are alone. Rows with equal ids share a class.

    Equal texts count as one. Each sketch entry's texts are first compared with its
    most connected text, which costs one comparison per text even in a huge group.
    What this leaves unconnected is then compared in full within each entry,
    behind a one-bit sketch that drops pairs far below the threshold.

    In an entry of very many texts, most may only have a passage in common. Those whose rarest five-grams are all
    uncommon can't be near copies of a text that lacks these, so they leave the entry and meet by
    them. Only texts that consist of common five-grams almost entirely stay.
    """
    rows = stored(texts.select(F.col(text_id).alias("id"), sketch(F.col(text)).alias("sketch"))
                  .select("id", "sketch.*"), "sketches")
    contents = stored(rows.where("shingles > 0").groupBy("content").agg(F.min("id").alias("first_id")), "contents")
    members = stored(rows.select("id", "content", "shingles").join(contents, "content", "left")
                     .select("id", F.when(F.col("shingles") > 0, F.col("first_id")).otherwise(F.col("id")).alias("first_id")), "members")

    once = rows.join(contents.select("content", F.col("first_id").alias("id")), ["content", "id"], "left_semi").dropDuplicates(["id"])
    entry = once.select("id", "shingles", F.posexplode("entries").alias("place", "entry")).unionByName(
        stored(rare_entries(once).drop("texts"), "rare-entries"))
    sizes = entry.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(entry.join(stored(sizes, "entry-sizes"), "entry"), "shared-entries")
    scores = stored(shared.groupBy("id").agg(F.sum("size").alias("score")), "scores")
    shared = stored(shared.join(scores, "id"), "scored-entries")
    centres = stored(shared.groupBy("entry").agg(F.max(F.struct("score", "id", "shingles")).alias("centre")), "centres")
    alike = lambda x, y: (F.least(x, y) >= SIMILARITY * F.greatest(x, y))

    named = texts.select(F.col(text_id).alias("id"), F.col(text).alias("text"))
    grams = stored(rows_with(named, scores, "id").select("id", gram_hashes("text").alias("g")).select("id", "g.*"), "grams").dropDuplicates(["id"])
    star = (shared.join(centres, "entry").where((F.col("id") != F.col("centre.id")) & alike(F.col("shingles"), F.col("centre.shingles")))
            .select(F.col("id").alias("a"), F.col("centre.id").alias("b")).distinct())
    links = stored(verified(star, grams), "star-links")

    classes = stored(components(links), "star-classes").withColumnRenamed("node", "id")
    placed = shared.select("entry", "place", "id", "shingles").join(classes, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    # A crowd that is mostly connected already is a group of near copies; one that isn't only shares a passage.
    mixed_entries = stored(placed.groupBy("entry", "component").agg(F.count("*").alias("texts"))
                           .groupBy("entry").agg(F.count("*").alias("components"), F.sum("texts").alias("texts")).where("components > 1")
                           .select("entry", ((F.col("texts") > CROWD) & (2 * F.col("components") > F.col("texts"))).alias("crowded")), "mixed-entry-sizes")
    crowd = stored(placed.join(mixed_entries.where("crowded"), "entry").select("id", "shingles", "component").distinct(), "crowded-texts")
    crowded = rows_with(named, crowd, "id").join(crowd, "id").dropDuplicates(["id"])
    rare = stored(rare_entries(crowded.select("id", "shingles", all_shingles("text").alias("few")), STAND_IN_PLACE), "stand-in-entries")
    common = rare.where(F.col("texts") > CROWD).select("id").distinct()
    placed = (placed.join(mixed_entries.where("not crowded").select("entry"), "entry")
              .unionByName(placed.join(mixed_entries.where("crowded").select("entry"), "entry").join(common, "id", "left_semi"))
              .unionByName(rare.where(F.col("texts") <= CROWD).drop("texts").join(crowd.select("id", "component"), "id")))
    sketches = grams.select("id", "bits").join(rows.select("id", "entries").dropDuplicates(["id"]), "id")
    placed = stored(placed.join(sketches, "id"), "mixed-entries")
    x, y = placed.alias("x"), placed.alias("y")
    differing = sum((F.bit_count(F.col("x.bits")[at].bitwiseXOR(F.col("y.bits")[at])) for at in range(BITS // 64)), F.lit(0))
    # Two texts that share several entries meet in the first one only, except for those of rare five-grams.
    met_before = F.lit(False)
    for place in range(ENTRIES):
        met_before = met_before | ((F.col("x.place") > place) & (F.col("x.entries")[place] == F.col("y.entries")[place]))
    short = F.greatest("x.shingles", "y.shingles") <= SHORT
    rest = (x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.component") != F.col("y.component")) & alike(F.col("x.shingles"), F.col("y.shingles"))
                   & (differing <= F.when(short, MOST_DIFFERING_SHORT).otherwise(MOST_DIFFERING)) & ~met_before)
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    more = stored(verified(rest, grams), "further-links")
    classes = stored(components(links.union(more)), "classes")
    return (members.join(classes, F.col("first_id") == F.col("node"), "left")
            .select(F.col("id").alias(text_id), F.coalesce("component", "first_id", "id").alias("class_id"))
            .withColumn("kept", F.col(text_id).eqNullSafe(F.col("class_id"))))
