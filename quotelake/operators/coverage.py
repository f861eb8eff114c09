"""Coverage summaries of the raw layer: rows, tickers, days, objects and keys.

Each is a grouped aggregate with map-side combining, so a ticker holding a large
share of all rows is reduced in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.keys import raw_object_key
from quotelake.functions.timecols import iso_day
from quotelake.operators.ranking import first_and_last_bounded
from quotelake.session import stored

# Separator of the backfill report's day-range label ("first até last").
RANGE_SEPARATOR = " até "


def rows_per_ticker(raw: DataFrame) -> DataFrame:
    return raw.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))


def distinct_tickers(raw: DataFrame) -> DataFrame:
    return raw.select("ticker").distinct()


def distinct_trading_days(raw: DataFrame) -> DataFrame:
    return raw.groupBy("ticker", "trading_day").agg(F.count(F.lit(1)).alias("rows"))


def layer_row_counts(raw: DataFrame) -> DataFrame:
    """Raw rows and the refined rows they make (distinct ticker-days), in one row."""
    per_day = raw.groupBy("ticker", "trading_day").agg(F.count(F.lit(1)).alias("rows"))
    return per_day.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("refined_rows"),
    )


def dataset_summary(raw: DataFrame) -> DataFrame:
    """Rows, sorted ticker list and earliest and latest bar time, in one row.

    Rows are first reduced to one per ticker, so the single final task sees one
    row per ticker, never the raw rows.
    """
    per_ticker = raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("data").alias("first"), F.max("data").alias("last"))
    return per_ticker.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.sort_array(F.collect_list("ticker")).alias("tickers"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )


def ticker_coverage(raw: DataFrame) -> DataFrame:
    return raw.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_key").alias("files"),
        F.count_distinct("trading_day").alias("days"),
        F.min("trading_day").alias("first_day"),
        F.max("trading_day").alias("last_day"),
    )


def raw_object_keys(raw: DataFrame) -> DataFrame:
    """Canonical object key of every ticker-day, with its rows and the keys they came from."""
    return raw.groupBy("ticker", "trading_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_key").alias("stored_keys"),
    ).select("ticker", "trading_day", raw_object_key("ticker", "trading_day").alias("object_key"),
             "rows", "stored_keys")


def date_range_labels(raw: DataFrame) -> DataFrame:
    """Per ticker, ``first até last`` as ISO days, and the number of distinct days."""
    per_day = raw.select("ticker", "trading_day").distinct()
    return per_day.groupBy("ticker").agg(
        F.concat(iso_day(F.min("trading_day")), F.lit(RANGE_SEPARATOR),
                 iso_day(F.max("trading_day"))).alias("date_range"),
        F.count(F.lit(1)).alias("days"),
    )


def head_tail(bars: DataFrame, n: int = 3, key: str = "ticker", order: str = "data_negociacao",
              columns=("preco_abertura", "preco_fechamento", "volume_financeiro_negociado")) -> DataFrame:
    """The n earliest (side ``first``) and n latest (side ``last``) bars of every key.

    A key's bars are one per trading day, so both rankings run in one pass.
    """
    return first_and_last_bounded(bars, [key], order, n, [order, *columns])


def session_gaps(raw: DataFrame) -> DataFrame:
    """Runs of exchange sessions missing inside each ticker's history.

    A session is a day on which any ticker has a bar. For each ticker, two of
    its consecutive trading days with sessions between them make a gap:
    ``gap_start`` and ``gap_end`` are the first and last missing sessions and
    ``missing_sessions`` their number. Sessions are numbered once over the
    calendar (one row per day, so the single ordered window there is bounded by
    the number of days, not rows); each ticker's days then only need ``lead``
    over its own days and equi-joins on the session number.
    """
    days = stored(raw.select("ticker", "trading_day").distinct(), "trading-days")
    sessions = days.select("trading_day").distinct().select(
        "trading_day", F.row_number().over(Window.orderBy("trading_day")).alias("session"))
    numbered = days.join(sessions, "trading_day")
    w = Window.partitionBy("ticker").orderBy("session")
    pairs = numbered.select(
        "ticker", F.col("trading_day").alias("previous_day"), "session",
        F.lead("trading_day").over(w).alias("next_day"), F.lead("session").over(w).alias("next_session"),
    ).where(F.col("next_session") - F.col("session") > 1)
    start = sessions.select(F.col("session").alias("_s"), F.col("trading_day").alias("gap_start"))
    end = sessions.select(F.col("session").alias("_e"), F.col("trading_day").alias("gap_end"))
    return (pairs.join(start, pairs["session"] + 1 == start["_s"])
            .join(end, pairs["next_session"] - 1 == end["_e"])
            .select("ticker", "previous_day", "gap_start", "gap_end", "next_day",
                    (F.col("next_session") - F.col("session") - 1).cast("long").alias("missing_sessions")))
