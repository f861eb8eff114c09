"""Signals and risk measures over daily bars with indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Averages closer than this share of the long one count as equal.
SAME_AVERAGE = 1e-9


def trend_signals(bars: DataFrame, long: int = 21) -> DataFrame:
    """Days on which a ticker's short moving average crosses its long one.

    Only sessions from the ``long``-th on count, where both frames are full. A day on which an
    average is missing or both are equal has no side and never makes or hides a signal. All
    windows share one partitioning by ticker; a ticker has one row per trading day.
    """
    by_day = Window.partitionBy("ticker").orderBy("data_negociacao")
    gap = F.col("media_movel_7d") - F.col("media_movel_21d")
    equal = F.abs(gap) <= SAME_AVERAGE * F.abs("media_movel_21d")
    sides = (bars.select("*", F.row_number().over(by_day).alias("_session"))
             .where(F.col("_session") >= long)
             .withColumn("direction", F.when(~equal, F.when(gap > 0, "up").otherwise("down")))
             .where(F.col("direction").isNotNull()))
    crossings = (sides.withColumn("_before", F.lag("direction").over(by_day))
                 .where(F.col("direction") != F.col("_before")))
    return crossings.select(
        "ticker", "data_negociacao", "direction", "preco_medio_ajustado", "media_movel_7d", "media_movel_21d",
        (F.col("_session") - F.lag("_session").over(by_day)).cast("int").alias("sessions_since"))


def ticker_risk(bars: DataFrame, index: str) -> DataFrame:
    """Per ticker: volatility of its daily changes, worst drawdown, and beta against ``index``.

    The index's change reaches the other tickers' rows through a window over each trading day,
    so the bars are computed once. Such a window holds one row per ticker.
    """
    price, previous = F.col("preco_medio_ajustado"), F.col("preco_dia_anterior")
    to_date = Window.partitionBy("ticker").orderBy("data_negociacao").rowsBetween(Window.unboundedPreceding, 0)
    same_day = Window.partitionBy("data_negociacao")
    days = bars.select(
        "ticker", "data_negociacao",
        F.when(price.isNotNull() & (previous != 0), F.col("variacao_diaria_pct")).alias("change"),
        price.alias("price"), F.max(price).over(to_date).alias("peak"))
    days = days.withColumn("index_change", F.max(F.when(F.col("ticker") == F.lit(index), F.col("change"))).over(same_day))
    common = F.col("change").isNotNull() & F.col("index_change").isNotNull()
    index_variance = F.var_samp(F.when(common, F.col("index_change")))
    return days.groupBy("ticker").agg(
        F.count("change").alias("changes"),
        F.stddev_samp("change").alias("volatility"),
        F.max(F.when(F.col("peak") > 0, (F.col("peak") - F.col("price")) / F.col("peak") * 100)).alias("max_drawdown_pct"),
        F.count_if(common).alias("common_days"),
        F.try_divide(F.covar_samp("change", "index_change"), index_variance).alias("beta"))


def crossover_backtest(bars: DataFrame, signals: DataFrame) -> DataFrame:
    """Per ticker with ``signals``: growth from holding the share only after upward crossings, and from holding it all along.

    A signal acts from the next session on; both count from the session after the first signal. A session's growth is its mean
    close over the latest earlier one; prices that are missing or not above 0 are skipped.
    """
    earlier = Window.partitionBy("ticker").orderBy("data_negociacao").rowsBetween(Window.unboundedPreceding, -1)
    price = F.when(F.col("preco_medio_ajustado") > 0, F.col("preco_medio_ajustado"))
    days = bars.select("ticker", "data_negociacao", price.alias("price")).join(
        signals.select("ticker", "data_negociacao", "direction"), ["ticker", "data_negociacao"], "left")
    days = days.select("ticker", "direction", F.last("direction", ignorenulls=True).over(earlier).alias("standing"),
                       F.coalesce(F.col("price") / F.last("price", ignorenulls=True).over(earlier), F.lit(1.0)).alias("growth"))
    counted, invested = F.col("standing").isNotNull(), F.col("standing") == "up"
    grown = lambda when: F.coalesce(F.product(F.when(when, F.col("growth"))), F.lit(1.0))
    return days.groupBy("ticker").agg(
        F.count("direction").alias("signals"), F.count_if(counted).alias("sessions"), F.count_if(invested).alias("invested_sessions"),
        grown(invested).alias("strategy_growth"), grown(counted).alias("hold_growth")).where("signals > 0")


def market_breadth(bars: DataFrame, index: str) -> DataFrame:
    """Per trading day: tickers that rose, fell and stand above their long average, and the median change, beside the index's own."""
    price, previous, average = (F.col(c) for c in ("preco_medio_ajustado", "preco_dia_anterior", "media_movel_21d"))
    is_index = F.col("ticker") == F.lit(index)
    above = lambda a, b: ~is_index & (a - b > SAME_AVERAGE * F.greatest(F.abs(a), F.abs(b)))
    change = F.when(~is_index & price.isNotNull() & (previous != 0), F.col("variacao_diaria_pct"))
    return bars.groupBy("data_negociacao").agg(
        F.count_if(~is_index).alias("tickers"), F.count_if(above(price, previous)).alias("advancing"),
        F.count_if(above(previous, price)).alias("declining"), F.count_if(above(price, average)).alias("above_average"),
        F.median(change).alias("median_change_pct"), F.max(F.when(is_index, F.col("variacao_diaria_pct"))).alias("index_change_pct"))
