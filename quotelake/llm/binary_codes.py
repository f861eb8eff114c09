"""Link near-equal vectors through learned binary codes and multi-index Hamming tables.

Iterative quantisation learns a rotation whose signs are balanced bits that keep
directions apart. Codes are cut into parts; vectors whose codes differ in at most one bit of a
part meet in that part's table, and their cosine decides. A table entry with very many vectors is compared
in blocks, which report how many links each vector has and only so many links as connect it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quotelake.llm.components import components
from quotelake.session import stored

#: Numbers (vectors times dimensions) in the sample that the rotations are learned from.
SAMPLE_NUMBERS = 1_000_000
#: Share of pairs at the threshold that the tables are laid out to find.
RECALL = 0.98
ROUNDS = 30
#: Pairs that an entry of a table may hold and still be joined; fuller ones are compared in blocks of this many vectors.
JOINED_PAIRS = 100_000
BLOCK = 1000


def learned_rotation(vectors: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Directions (dimensions x bits) whose signs are the code: principal axes, then iterative quantisation.

    Axes are those of the vectors as they are, not around their mean: where all vectors point much the same way, that way
    must count in every bit, or noise alone would decide the signs.
    """
    random = np.random.default_rng(seed)
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :bits]
    reduced = vectors @ axes
    rotation = np.linalg.qr(random.standard_normal((axes.shape[1], axes.shape[1])))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return axes @ rotation


def table_layout(vectors: int, dimensions: int, cosine: float) -> tuple[int, int]:
    """Bits in a part, and the number of tables.

    Parts grow with the number of vectors, so that a table's entries stay short; tables
    are added until ``RECALL`` of the pairs at the threshold differ in at most one
    bit of some part.
    """
    bits = max(1, min(max(12, math.ceil(math.log2(max(vectors, 2))) - 3), dimensions, 30))
    flip = math.acos(cosine) / math.pi
    meet = (1 - flip) ** bits + bits * flip * (1 - flip) ** (bits - 1)
    return bits, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - meet))) if meet < 1 else 1


def link_vectors(vectors: DataFrame, vector_id: str, vector: str, cosine: float = 0.9) -> DataFrame:
    """``vector_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Links join vectors of cosine ``cosine`` or more, in double precision. ``n_links``
    counts the other rows linked directly; ``component_id`` is the least id
    reachable, and ``kept`` marks that row. A vector that is NULL, empty, zero or holds NULL or
    non-finite components links with nothing. Vectors of different lengths never link; each
    length has its own rotations and tables.

    Equal vectors count as one with their number, so a vector that fills a third
    of the table costs no pairs.
    """
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = stored(vectors.select(F.col(vector_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
                  .withColumn("v", F.when(usable & F.exists("v", lambda x: x != 0), F.col("v")))
                  .withColumn("content", F.sha2(F.to_json(F.struct(F.transform("v", lambda x: x + 0.0).alias("v"))), 256)), "vectors")
    contents = stored(rows.where("v is not null").groupBy("content", F.size("v").alias("dimensions"))
                      .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "contents")
    distinct = stored(rows.join(contents, (rows["content"] == contents["content"]) & (rows["id"] == contents["first_id"]))
                      .select("id", "copies", "dimensions", "v").dropDuplicates(["id"]), "distinct-vectors")
    sizes = distinct.groupBy("dimensions").count().where("count > 1").collect()  # a table has few lengths
    links = [links_of_length(distinct.where(F.col("dimensions") == size), size, count, cosine) for size, count in sizes]
    links = reduce(DataFrame.union, links, vectors.sparkSession.createDataFrame([], rows.select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).cast("long").alias("n")).schema))

    counts = stored(links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others")), "link-counts")
    classes = stored(components(links.select("a", "b")), "vector-classes").withColumnRenamed("node", "first_id")
    known = stored(contents.join(counts, "first_id", "left").join(classes, "first_id", "left").select(
        "content", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id")), "vector-contents")
    return (rows.select("id", "content").join(known, "content", "left")
            .select(F.col("id").alias(vector_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(vector_id).eqNullSafe(F.col("component_id"))))


def links_of_length(distinct: DataFrame, dimensions: int, count: int, cosine: float) -> DataFrame:
    """Links of ``distinct`` vectors of one length: ``a`` has ``n`` more links, copies counted, and is connected to ``b``."""
    sample = np.array([unit(np.array(r.v)) for r in distinct.orderBy(F.xxhash64("v"), "id").limit(max(2, SAMPLE_NUMBERS // dimensions)).collect()])
    bits, tables = table_layout(count, dimensions, cosine)
    parts = max(1, min(dimensions, 60) // bits)
    rotations = [learned_rotation(sample, parts * bits, seed) for seed in range(-(-tables // parts))]
    codes = stored(distinct.withColumn("code", code_of(rotations, parts * bits)("v")), "codes")

    # Each vector stands once in every table, and looks up its own part and those one bit away.
    part_of = [(table // parts, (table % parts) * bits) for table in range(tables)]
    mask = (1 << bits) - 1

    def part(code, table: int):
        word, shift = part_of[table]
        return F.shiftright(code[word], shift).bitwiseAND(F.lit(mask))

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit).cast("long") for bit in range(bits)])

    def entries(looking: bool, *columns: str) -> DataFrame:
        stand = codes.select("id", "code", *columns, F.posexplode(F.array(*[part(F.col("code"), t) for t in range(tables)])).alias("table", "part"))
        if not looking:
            return stand
        return stand.select("*", F.explode(flips).alias("flip")).withColumn("part", F.col("part").bitwiseXOR(F.col("flip"))).drop("flip")

    entry = ["table", "part"]
    size = lambda looking, name: entries(looking).groupBy(*entry).agg(F.count("*").alias(name))
    full = stored(size(False, "standing").join(size(True, "looking"), entry).where(F.col("standing") * F.col("looking") > JOINED_PAIRS), "full-entries")
    x, y = (entries(looking).join(full, entry, "left_anti").alias(name) for looking, name in ((True, "x"), (False, "y")))
    apart = [F.bit_count(part(F.col("x.code"), t).bitwiseXOR(part(F.col("y.code"), t))) for t in range(tables)]
    met_before = F.lit(False)
    for t in range(tables - 1):
        met_before = met_before | ((F.col("x.table") > t) & (apart[t] <= 1))
    flip = math.acos(cosine) / math.pi
    most = flip * bits * tables + 4.5 * math.sqrt(bits * tables * flip * (1 - flip)) * 1.3
    pairs = x.join(y, (F.col("x.table") == F.col("y.table")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.id") < F.col("y.id"))
                   & (sum(apart, F.lit(0)) <= most) & ~met_before).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    exact = codes.select("id", "copies", "v")
    links = stored(
        pairs.join(exact.select(F.col("id").alias("a"), F.col("copies").alias("copies_a"), F.col("v").alias("va")), "a")
        .join(exact.select(F.col("id").alias("b"), F.col("copies").alias("copies_b"), F.col("v").alias("vb")), "b")
        .where(cosine_of("va", "vb") >= cosine).select("a", "b", "copies_a", "copies_b"), "vector-links")

    # Every block of vectors that look meets every block of those that stand in the entry.
    blocks = {"standing": "stand_block", "looking": "look_block"}
    sides = []
    for own, other in (("looking", "standing"), ("standing", "looking")):
        count = lambda side: F.ceil(F.col(side) / BLOCK).cast("int")
        sides.append(entries(own == "looking", "copies", "v").join(full, entry).select(
            *entry, F.lit(own == "looking").alias("looks"), F.pmod(F.xxhash64("id"), count(own)).cast("int").alias(blocks[own]),
            F.explode(F.sequence(F.lit(0), count(other) - 1)).alias(blocks[other]), "id", "code", "copies", "v"))
    compare = block_links([(word, shift, mask) for word, shift in part_of], cosine)
    kind = distinct.schema["id"].dataType.simpleString()
    within = sides[0].unionByName(sides[1]).groupBy(*entry, *blocks.values()).applyInArrow(compare, f"a {kind}, b {kind}, n long")
    return stored(links.select("a", "b", F.col("copies_b").alias("n")).union(links.select("b", "a", "copies_a")).union(within), "all-vector-links")


def block_links(parts: list[tuple[int, int, int]], cosine: float):
    """Compare the vectors that look with those that stand. Pairs that met in an earlier table are left out."""
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        looks = rows["looks"].to_numpy(zero_copy_only=False)
        _, order = np.unique(rows["id"].to_numpy(), return_inverse=True)
        codes, units, copies = matrix(rows["code"].combine_chunks()), unit(matrix(rows["v"].combine_chunks())), rows["copies"].to_numpy()
        linked = (units[looks] @ units[~looks].T >= cosine) & (order[looks][:, None] < order[~looks])
        for word, shift, mask in parts[:key[0].as_py()]:
            own = codes[:, word] >> shift & mask
            apart = own[looks][:, None] ^ own[~looks]
            linked &= apart & (apart - 1) != 0
        at = np.concatenate([np.flatnonzero(looks), np.flatnonzero(~looks)])
        count = np.concatenate([linked @ copies[~looks], copies[looks] @ linked])
        # Each vector takes the least number among those it is linked to, until none changes.
        left, right = np.arange(len(linked)), np.arange(linked.shape[1]) + len(linked)
        while True:
            before = left, right
            right = np.minimum(right, np.where(linked, left[:, None], len(at)).min(0, initial=len(at)))
            left = np.minimum(left, np.where(linked, right, len(at)).min(1, initial=len(at)))
            if (before[0] == left).all() and (before[1] == right).all():
                break
        has = np.flatnonzero(count)
        names = rows["id"].combine_chunks()
        return pa.table({"a": names.take(pa.array(at[has])), "b": names.take(pa.array(at[np.concatenate([left, right])[has]])), "n": count[has]})

    return compare


def unit(vector: np.ndarray) -> np.ndarray:
    """The vector at length one; scaled first, so that very large and small components are safe."""
    vector = vector / np.abs(vector).max(axis=-1, keepdims=True)
    return vector / np.linalg.norm(vector, axis=-1, keepdims=True)


def matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def code_of(rotations: list[np.ndarray], bits: int):
    @F.arrow_udf("array<long>")
    def codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for rows in batches:
            if not len(rows):
                yield pa.array([], pa.list_(pa.int64()))
                continue
            units = unit(matrix(rows))
            words = np.stack([(units @ rotation >= 0) @ weights for rotation in rotations], 1)
            yield pa.array(list(words), pa.list_(pa.int64()))

    return codes


@F.arrow_udf(DoubleType())
def cosine_of(first: pa.Array, second: pa.Array) -> pa.Array:
    if not len(first):
        return pa.array([], pa.float64())
    return pa.array((unit(matrix(first)) * unit(matrix(second))).sum(1))
