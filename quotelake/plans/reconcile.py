"""Reconcile the stored raw layer with the vendor's bars."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.prices import PRICE_COLUMNS, nan_to_null
from quotelake.functions.timecols import truncate_to_millis
from quotelake.plans.upsert import RAW_COLUMNS, land_ticker_days, upserted_layer
from quotelake.session import new_work_dir, stored
from quotelake.sources.raw_layer import current_landings
from quotelake.sources.tables import Tables
from quotelake.sources.vendor import normalize_vendor_quotes

BAR = ["ticker", "trading_day", "data", *PRICE_COLUMNS, "volume"]


def comparable(rows: DataFrame) -> DataFrame:
    """Bars in the form in which equal ones are equal: times cut to milliseconds, NaN as NULL."""
    return rows.select("ticker", truncate_to_millis("data").alias("data"), *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
                       "volume").withColumn("trading_day", F.to_date("data"))


def compare_bars(vendor: DataFrame, layer: DataFrame) -> DataFrame:
    """Per ticker-day of ``vendor``: bars on both sides, bars that pair off one to one, and the verdict.

    Equal bars are counted on both sides in one aggregate, so no bars are compared in pairs.
    """
    side = lambda rows, ours, theirs: comparable(rows).select(*BAR, F.lit(ours).alias("v"), F.lit(theirs).alias("s"))
    bars = side(vendor, 1, 0).unionByName(side(layer, 0, 1)).groupBy(*BAR).agg(F.sum("v").alias("v"), F.sum("s").alias("s"))
    days = bars.groupBy("ticker", "trading_day").agg(
        F.sum("v").alias("vendor_bars"), F.sum("s").alias("stored_bars"), F.sum(F.least("v", "s")).alias("matched"),
        F.bool_and((F.col("v") > 0) & (F.col("s") > 0)).alias("_same_bars")).where("vendor_bars > 0")
    paired = (F.col("matched") == F.col("vendor_bars")) & (F.col("matched") == F.col("stored_bars"))
    verdict = (F.when(F.col("stored_bars") == 0, "missing").when(paired, "equal").when(F.col("_same_bars"), "repeated").otherwise("different"))
    return days.withColumn("verdict", verdict).drop("_same_bars")


def reconcile(spark: SparkSession, vendor: DataFrame, current: DataFrame, output: str) -> DataFrame:
    """Compare ``vendor`` bars with the layer (``current`` rows and what earlier runs landed in ``output``) and land missing ticker-days.

    Returns the comparison before anything is landed. Landing proves that the rows written are those read.
    """
    found = stored(compare_bars(vendor, upserted_layer(spark, current, output)), "reconciled")
    missing = found.where("verdict = 'missing'").select("ticker", "trading_day")
    rows = comparable(vendor).join(missing, ["ticker", "trading_day"], "left_semi").select(*RAW_COLUMNS, "trading_day")
    landed = land_ticker_days(spark, rows, output, dt.datetime.now(dt.timezone.utc), "custom")
    verdicts = {r.verdict: r["count"] for r in found.groupBy("verdict").count().collect()}
    logging.getLogger(__name__).info("ticker-days by verdict: %s; bars landed: %d", verdicts, landed)
    return found


def reconcile_vendor_bars(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Report lost, doubled and changed ticker-days of listed tickers, and land the lost ones."""
    t = Tables(spark, root)
    vendor = normalize_vendor_quotes(t.vendor_history, t.instruments).where("ticker is not null and data is not null")
    return reconcile(spark, vendor, current_landings(t.landed_quotes), output or new_work_dir(spark, "reconciled"))
