"""Stream of newly landed raw objects and stream of arrival receipts."""

from __future__ import annotations

import datetime as dt
import urllib.parse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.keys import date_from_key, is_data_file
from quotelake.operators.arrivals import handle_notices, replies
from quotelake.schemas import ARRIVAL_NOTICES, LANDED_QUOTES
from quotelake.streaming.batches import read_batches, run_to_completion, write_batch

LANDING_COUNTS = T.StructType([
    T.StructField("file_key", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("row_count", T.LongType()),
])


def start_raw_arrivals(spark: SparkSession, source: str, output: str, checkpoint: str,
                       layer: str = "raw", files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Emit the row count of every landing (file_key, landed_at) of new raw Parquet objects.

    Each micro-batch is reduced to one row per landing and written under its
    batch id, so a replayed batch replaces its own output. A landing split
    over several micro-batches is summed when the table is read.
    """
    reader = spark.readStream.schema(LANDED_QUOTES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)

    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.where(is_data_file("file_key", layer))
                  .groupBy("file_key", "landed_at").agg(F.count(F.lit(1)).alias("row_count")))
        write_batch(counts, output, batch_id)

    writer = stream.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_object_arrivals(spark: SparkSession, raw_root: str, schema: T.StructType, output: str,
                          checkpoint: str, files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Emit every new Parquet object of a physical raw folder once, with its key and row count.

    Objects carry no key column: the key is the object's path below
    ``raw_root`` (``raw/date=D/...``) and the landing time its modification
    time, both from the file source's hidden ``_metadata`` column. Only
    ``*.parquet`` objects are read. A rewritten object is a new file to the
    source, so each landing is emitted once.
    """
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
              .option("recursiveFileLookup", "true"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    base = raw_root.rstrip("/")
    # The file source reports URIs (file:/x, s3://bucket/x); the root's path part
    # is what they share, whatever form the root was given in.
    root_path = urllib.parse.urlparse(base).path.rstrip("/")
    layer = root_path.rsplit("/", 1)[-1]
    objects = reader.load(base, format="parquet").select(
        F.concat(F.lit(layer + "/"), F.substring_index(F.col("_metadata.file_path"), root_path + "/", -1))
        .alias("file_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_key", "landed_at").agg(F.count(F.lit(1)).alias("row_count"))
        write_batch(counts, output, batch_id)

    writer = objects.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def raw_arrivals_table(spark: SparkSession, output: str) -> DataFrame:
    """Every emitted landing once, with its partition date and whether a later landing replaced it."""
    counts = read_batches(spark, output, LANDING_COUNTS).groupBy("file_key", "landed_at").agg(
        F.sum("row_count").alias("row_count"))
    latest = F.max("landed_at").over(Window.partitionBy("file_key"))
    return counts.select(
        "file_key", "landed_at", date_from_key("file_key").alias("partition_date"),
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("landed_at") < latest).alias("superseded"))


def run_raw_arrivals(spark: SparkSession, source: str, output: str, checkpoint: str, **options) -> DataFrame:
    run_to_completion(start_raw_arrivals(spark, source, output, checkpoint, **options))
    return raw_arrivals_table(spark, output)


def start_arrival_receipts(spark: SparkSession, source: str, output: str, checkpoint: str,
                           as_of: dt.datetime, files_per_trigger: int | None = None,
                           available_now: bool = True, with_replies: bool = False):
    """The arrival handler over notifications as they are received.

    ``with_replies`` writes the handler's JSON reply to each record or unusable notice instead of its receipt.
    Handling is a per-row map, so the stream needs no state; the Parquet file
    sink commits each micro-batch atomically through its log, which gives
    exactly-once output across restarts.
    """
    reader = spark.readStream.schema(ARRIVAL_NOTICES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    receipts = handle_notices(reader.parquet(source), as_of)
    writer = ((replies(receipts) if with_replies else receipts).writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_arrival_receipts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         as_of: dt.datetime, **options) -> DataFrame:
    run_to_completion(start_arrival_receipts(spark, source, output, checkpoint, as_of, **options))
    return spark.read.parquet(output)
