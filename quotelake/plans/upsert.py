"""Upsert of vendor bars into the raw layer, by ticker and trading day.

A fresh vendor extract is landed as one object per ticker and trading day
(``date=D/ticker=T/``), replacing what an earlier run landed there. Those objects
take the place of the stored rows of the same ticker-days; all other stored
rows are read where they are, so the cost of a run follows the extract, not the layer.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators import filters
from quotelake.operators.contents import digests, require_equal
from quotelake.plans import defaults
from quotelake.plans.refine import REFINED_TABLE, VERSION_PARTITIONS, RefineReport, folder_text, published, refine_layer
from quotelake.session import new_work_dir, path_exists
from quotelake.sinks import lake
from quotelake.sources.raw_layer import current_landings, stack_writers
from quotelake.sources.tables import Tables
from quotelake.sources.vendor import normalize_vendor_quotes

RAW_COLUMNS = ["ticker", "data", "abertura", "maxima", "minima", "fechamento", "volume"]
# Landed objects: data columns plus the partition columns date and ticker.
RAW_LAYER_SCHEMA = T.StructType([
    T.StructField("data", T.TimestampNTZType()), T.StructField("abertura", T.DoubleType()),
    T.StructField("maxima", T.DoubleType()), T.StructField("minima", T.DoubleType()),
    T.StructField("fechamento", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()),
])


def vendor_batch(vendor: DataFrame, instruments: DataFrame, period: str = defaults.PERIOD,
                 as_of: dt.date = defaults.AS_OF_DAY) -> DataFrame:
    """Normalized vendor bars of listed tickers in the trailing period, as raw rows with their day."""
    rows = normalize_vendor_quotes(vendor, instruments).where(F.col("ticker").isNotNull())
    dated = rows.withColumn("trading_day", F.to_date("data"))
    return filters.filter_period(dated, period, as_of, key="ticker").select(*RAW_COLUMNS, "trading_day")


@dataclasses.dataclass
class Landing:
    rows: int
    # All landed rows of the batch's days, as read back from their objects.
    read: DataFrame
    # The objects of other days, which earlier runs landed.
    earlier: DataFrame


def landed_objects(spark: SparkSession, output: str) -> DataFrame:
    """Scan of every object landed under ``output``."""
    return lake.scan_ticker_days(spark, f"{output}/raw", RAW_LAYER_SCHEMA).withColumn("ticker", folder_text("ticker"))


def land_ticker_days(spark: SparkSession, batch: DataFrame, output: str, run_at: dt.datetime, period: str) -> int:
    """Land ``batch`` as ``land_batch`` does; return its rows."""
    landing = land_batch(spark, batch, output, run_at, period)
    return landing.rows if landing else 0


def land_batch(spark: SparkSession, batch: DataFrame, output: str, run_at: dt.datetime, period: str) -> Landing | None:
    """Land ``batch`` under ``output/raw``, replacing exactly its ticker-days; None if it has no rows.

    The batch is staged first, so the vendor scan runs once and a retried write sees the same
    rows. The manifest under ``output`` gets a row per written object. Raises if the rows written
    aren't those of the batch.
    """
    batch.write.mode("overwrite").parquet(f"{output}/staging")
    staged = spark.read.schema(batch.schema).parquet(f"{output}/staging")
    rows = staged.count()
    if not rows:
        return None
    lake.write_raw_by_ticker_date(staged, f"{output}/raw")
    keys = staged.select(F.col("trading_day").alias("date"), "ticker").distinct()
    # The days of a period are bounded by the calendar; as literals they prune the folders read.
    of_batch = F.coalesce(F.col("date").isin([r[0] for r in keys.select("date").distinct().collect()]), F.lit(False))
    objects = landed_objects(spark, output)
    read = lake.read_back(objects.where(of_batch))
    landed = read.join(keys, ["date", "ticker"], "left_semi")
    require_equal(digests(staged.withColumnRenamed("trading_day", "date"), ["date", "ticker"], RAW_COLUMNS),
                  digests(landed, ["date", "ticker"], RAW_COLUMNS), ["date", "ticker"], "landing")
    lake.write_manifest(lake.written_objects(landed, ["date", "ticker"]), f"{output}/manifest", run_at, period)
    return Landing(rows, read, objects.where(~of_batch))


def upserted_layer(spark: SparkSession, current: DataFrame, output: str, landing: Landing | None = None) -> DataFrame:
    """The raw layer after the upsert: landed rows (origin 'batch') and the stored rows they don't replace ('layer').

    Objects that the latest ``landing`` has read back are not opened again. The rows stay as they are when later runs replace objects.
    """
    stored_rows = current.select(*RAW_COLUMNS, F.to_date("data").alias("trading_day"), F.lit("layer").alias("origin"))
    if not path_exists(spark, f"{output}/raw"):
        return stored_rows
    objects = lake.read_back(landing.earlier if landing else landed_objects(spark, output))
    landed = (landing.read.unionByName(objects) if landing else objects).select(
        *RAW_COLUMNS, F.col("date").alias("trading_day"), F.lit("batch").alias("origin"))
    replaced = landed.select("ticker", "trading_day").distinct()
    return landed.unionByName(stored_rows.join(replaced, ["ticker", "trading_day"], "left_anti"))


def upsert_raw_ticker_days(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                           as_of: dt.date = defaults.AS_OF_DAY, output: str | None = None) -> DataFrame:
    """Land the vendor's bars of a trailing period; return the raw layer with each row's origin."""
    t = Tables(spark, root)
    output = output or new_work_dir(spark, "upsert")
    landing = land_batch(spark, vendor_batch(t.vendor_history, t.instruments, period, as_of), output, defaults.AS_OF, period)
    return upserted_layer(spark, current_landings(t.landed_quotes), output, landing)


@dataclasses.dataclass
class DailyReport:
    rows_landed: int
    refined: RefineReport


def run_daily_refresh(spark: SparkSession, root: str, output: str, period: str = defaults.PERIOD,
                      as_of: dt.date = defaults.AS_OF_DAY, run_at: dt.datetime | None = None,
                      table: str | None = REFINED_TABLE) -> DailyReport:
    """Land the vendor's latest bars, refine the whole raw layer and publish it as ``table``.

    A new or replaced day changes later averages and changes, so every day is refined again. Each run
    writes a new version under ``output/refined``; earlier ones stay. Raises if the result can't be published.
    """
    t = Tables(spark, root)
    batch = vendor_batch(t.vendor_history, t.instruments, period, as_of)
    landing = land_batch(spark, batch, output, run_at or dt.datetime.now(dt.timezone.utc), period)
    layer = upserted_layer(spark, current_landings(t.landed_quotes), output, landing)
    refined = refine_layer(spark, stack_writers(layer, t.extract_quotes), f"{output}/refined/{uuid.uuid4().hex}", run_at, table,
                           partition_by=VERSION_PARTITIONS)
    if refined.warning:
        raise RuntimeError(refined.warning)
    return DailyReport(landing.rows if landing else 0, refined)


def daily_refresh(spark: SparkSession, root: str, period: str = defaults.PERIOD, as_of: dt.date = defaults.AS_OF_DAY,
                  output: str | None = None) -> DataFrame:
    """Run the daily refresh and return the published table, read by its name."""
    output = output or new_work_dir(spark, "daily-refresh")
    logging.getLogger(__name__).info("%s", run_daily_refresh(spark, root, output, period, as_of))
    return published(spark, REFINED_TABLE)
