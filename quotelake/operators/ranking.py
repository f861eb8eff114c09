"""Top-n per group in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_and_last(rows: DataFrame, keys: list[str], order: str, n: int, columns: list) -> DataFrame:
    """The n smallest (side ``first``) and n largest (side ``last``) rows of each group by ``order``.

    Position 1 is the smallest on the first side and the largest on the last.
    A group with fewer than 2n rows shows some rows on both sides. Each side is
    a ``row_number() <= n`` filter, which Spark plans with a group limit inside
    every map task, so even a group holding most rows ships only n per task.
    """
    w = Window.partitionBy(*keys)
    sides = []
    for side, direction in (("first", F.col(order).asc()), ("last", F.col(order).desc())):
        ranked = rows.select("*", F.row_number().over(w.orderBy(direction)).alias("position"))
        sides.append(ranked.where(F.col("position") <= n).select(
            *keys, F.lit(side).alias("side"), F.col("position").cast("int").alias("position"),
            *columns))
    return sides[0].unionByName(sides[1])


def first_and_last_bounded(rows: DataFrame, keys: list[str], order: str, n: int,
                           columns: list) -> DataFrame:
    """Same result as ``first_and_last`` in one pass, for groups of bounded size.

    Both rankings share one partitioning, so the input is computed and
    shuffled once and each row is emitted once per side it falls in. Use it
    when a group cannot grow with the data (a ticker's daily bars are one row
    per trading day); for groups that can hold most rows, ``first_and_last``
    keeps the per-task group limit ahead of the shuffle.
    """
    w = Window.partitionBy(*keys)
    ranked = rows.select(
        "*",
        F.row_number().over(w.orderBy(F.col(order).asc())).alias("_first"),
        F.row_number().over(w.orderBy(F.col(order).desc())).alias("_last"),
    ).where((F.col("_first") <= n) | (F.col("_last") <= n))
    sides = F.filter(
        F.array(F.struct(F.lit("first").alias("side"), F.col("_first").alias("position")),
                F.struct(F.lit("last").alias("side"), F.col("_last").alias("position"))),
        lambda s: s["position"] <= n)
    return ranked.select("*", F.explode(sides).alias("_s")).select(
        *keys, F.col("_s.side").alias("side"), F.col("_s.position").cast("int").alias("position"),
        *columns)
