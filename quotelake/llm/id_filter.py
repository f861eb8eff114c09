"""Pick out wide rows by their ids without shuffling those that can't match.

A join of texts with a long list of ids shuffles every text, though it may need few of them. A bitmap of
hashed ids, small enough for every task to have, leaves nearly all others out beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap row, as ``bitmap_construct_agg`` makes them, and of the whole filter: 4 MB for any number of ids.
#: With so many ids that most bits are set, it lets most rows through, which costs time but no result.
ROW_BITS = 1 << 15
BITS = 1 << 25


def slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def marked(rows: DataFrame, ids: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a column ``mark``: false only where ``key`` is not among those of ``ids``."""
    bits = (ids.select(slot(key).alias("slot")).select(F.floor(F.col("slot") / ROW_BITS).alias("_part"), (F.col("slot") % ROW_BITS).alias("at"))
            .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("at").alias("_bits")))
    at = slot(key) % ROW_BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return (rows.withColumn("_part", F.floor(slot(key) / ROW_BITS)).join(F.broadcast(bits), "_part", "left")
            .withColumn(mark, F.coalesce(is_set, F.lit(False))).drop("_part", "_bits"))


def rows_with(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Those ``rows`` whose ``key`` is among those of ``ids``."""
    return marked(rows, ids, key, "_may_match").where("_may_match").drop("_may_match").join(ids.select(key), key, "left_semi")
