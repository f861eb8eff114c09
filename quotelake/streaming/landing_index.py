"""Keep an index of every raw object's current landing, so that readers need not search all landings.

Each micro-batch adds its landings to a log and rebuilds the index of the key months it touches
from that log. The index is a table with one row per object key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.keys import date_from_key
from quotelake.functions.timecols import month_number
from quotelake.schemas import LANDED_QUOTES, LANDING_INDEX
from quotelake.sinks.lake import write_partitioned
from quotelake.streaming.batches import BATCH_COLUMN, batch_path, read_batches, run_to_completion, stream_batches

KEY_MONTH = "key_month"
LOG = T.StructType([f for f in LANDING_INDEX.fields if f.name != "landings"] + [T.StructField(KEY_MONTH, T.IntegerType())])


def landings_of(rows: DataFrame) -> DataFrame:
    """One row per landing: its records, tickers and first and last bar. An object's tickers are few, whatever its rows."""
    return rows.groupBy("file_key", "landed_at").agg(
        F.count(F.lit(1)).alias("records"), F.collect_set("ticker").alias("tickers"), F.min("data").alias("first_bar"), F.max("data").alias("last_bar"),
    ).withColumn(KEY_MONTH, F.coalesce(month_number(date_from_key("file_key")), F.lit(0)))


def index_of(log: DataFrame) -> DataFrame:
    """The current landing of every object key. Parts of one landing add up, in whatever order they came."""
    landings = log.groupBy("file_key", "landed_at", KEY_MONTH).agg(
        F.sum("records").alias("records"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("tickers")))).alias("tickers"),
        F.min("first_bar").alias("first_bar"), F.max("last_bar").alias("last_bar"))
    latest = F.max_by(F.struct("landed_at", "records", "tickers", "first_bar", "last_bar"), "landed_at")
    return landings.groupBy("file_key", KEY_MONTH).agg(latest.alias("_latest"), F.count(F.lit(1)).alias("landings")).select(
        "file_key", "_latest.*", "landings", KEY_MONTH)


def read_index(spark: SparkSession, index: str) -> DataFrame:
    return spark.read.schema(LANDING_INDEX).parquet(index).select(*LANDING_INDEX.names)


def start_landing_index(spark: SparkSession, source: str, index: str, checkpoint: str, files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the stream that keeps ``index`` current with the landed rows arriving in ``source``; its log lies beside it.

    A replayed micro-batch replaces its own part of the log, and the index only depends on the log.
    """
    log = f"{index.rstrip('/')}-log"

    def update(batch: DataFrame, batch_id: int) -> None:
        landings_of(batch).hint("rebalance", F.col(KEY_MONTH)).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(KEY_MONTH).parquet(batch_path(log, batch_id))
        # Key months are as many as the calendar has.
        months = [r[0] for r in spark.read.schema(LOG).parquet(batch_path(log, batch_id)).select(KEY_MONTH).distinct().collect()]
        known = read_batches(spark, log, LOG).drop(BATCH_COLUMN).where(F.col(KEY_MONTH).isin(months))
        write_partitioned(index_of(known).hint("rebalance", F.col(KEY_MONTH)), index, [KEY_MONTH], cluster=False)

    return stream_batches(spark, LANDED_QUOTES, source, update, checkpoint, files_per_trigger, available_now)


def run_landing_index(spark: SparkSession, source: str, index: str, checkpoint: str, **options) -> DataFrame:
    run_to_completion(start_landing_index(spark, source, index, checkpoint, **options))
    return read_index(spark, index)
