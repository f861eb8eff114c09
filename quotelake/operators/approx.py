"""Approximate aggregates: distinct counts and quantiles from mergeable sketches.

Both sketches are combined map-side, so a group holding a large share of the
rows never has to be gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_ticker_days(raw: DataFrame) -> DataFrame:
    """Per year and month: approximate distinct ticker-days and the exact raw rows."""
    return raw.groupBy(F.year("trading_day").alias("ano"), F.month("trading_day").alias("mes")).agg(
        F.approx_count_distinct(F.struct("ticker", "trading_day"), rsd=DISTINCT_RSD)
        .alias("ticker_days"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(values: DataFrame, keys: list[str], value: str, probabilities: list[float],
                     names: list[str], count_name: str) -> DataFrame:
    """Per group: exact count of non-NULL values and approximate quantiles of them."""
    present = values.where(F.col(value).isNotNull())
    q = F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)
    out = present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(*keys, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
