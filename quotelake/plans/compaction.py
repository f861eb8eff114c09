"""Merge small raw objects into per-day files once their tickers are no longer rewritten."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.timecols import instant_literal
from quotelake.operators.contents import digests, require_equal
from quotelake.plans import defaults
from quotelake.schemas import LANDED_QUOTES
from quotelake.session import new_work_dir, stored
from quotelake.sinks.lake import write_partitioned
from quotelake.sources.raw_layer import scan_raw_layer
from quotelake.sources.tables import Tables

MERGED_SCHEMA = T.StructType(LANDED_QUOTES.fields + [T.StructField("date", T.DateType())])


def compact_layer(spark: SparkSession, landed: DataFrame, output: str, as_of: dt.datetime, quiet_days: int = 30) -> DataFrame:
    """Write the objects of settled tickers as per-day files; return the layer's rows after that.

    A ticker is settled when none of its objects landed in the last ``quiet_days`` days. An object is merged
    (``merged``) if its key has a date and all its tickers are settled; others are read where they
    are. Rows keep their values and their first object key. The files per day before and
    after are written to ``output/report``. A rerun replaces all merged files. Raises if the merged rows
    aren't those of the objects they come from.
    """
    quiet_since = instant_literal(as_of - dt.timedelta(days=quiet_days))
    last = landed.groupBy("ticker").agg((F.max("landed_at") >= quiet_since).alias("_active"))
    rows = scan_raw_layer(landed)
    objects = (digests(rows, ["file_key", "date", "ticker"], LANDED_QUOTES.names).join(last, "ticker")
               .groupBy("file_key", "date").agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest"),
                                                (F.col("date").isNotNull() & ~F.bool_or("_active")).alias("merged")))
    objects = stored(objects, "raw-objects")
    of = lambda merged: rows.join(objects.where(F.col("merged") == merged).select("file_key"), "file_key", "left_semi").select(MERGED_SCHEMA.names)
    write_partitioned(of(True).hint("rebalance", F.col("date")), f"{output}/merged", ["date"], replace="all", cluster=False)
    merged = spark.read.schema(MERGED_SCHEMA).parquet(f"{output}/merged")
    require_equal(objects.where("merged"), digests(merged, ["date"], LANDED_QUOTES.names), ["date"], "compaction")

    before = objects.groupBy("date").agg(F.count("*").alias("files_before"), F.count_if(~F.col("merged")).alias("_left"))
    files = merged.groupBy("date").agg(F.count_distinct("_metadata.file_path").alias("_merged"))
    (before.join(files, "date", "left")
     .select("date", "files_before", (F.col("_left") + F.coalesce("_merged", F.lit(0))).alias("files_after"))
     .write.mode("overwrite").parquet(f"{output}/report"))
    return merged.withColumn("merged", F.lit(True)).unionByName(of(False).withColumn("merged", F.lit(False)))


def raw_layer_compaction(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF, quiet_days: int = 30,
                         output: str | None = None) -> DataFrame:
    """Compact the backfill raw layer and return its rows, read back from the compacted layer."""
    return compact_layer(spark, Tables(spark, root).landed_quotes, output or new_work_dir(spark, "compacted"), as_of, quiet_days)
