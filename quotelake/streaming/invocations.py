"""Continuously maintained hourly invocation totals, late datapoints included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.monitoring import hourly_totals
from quotelake.schemas import INVOCATION_METRICS
from quotelake.streaming.batches import BATCH_COLUMN, read_batches, run_to_completion, write_batch

HOURLY = T.StructType([
    T.StructField("function_name", T.StringType()), T.StructField("hour_start", T.TimestampType()),
    T.StructField("invocations", T.DoubleType()),
])


def start_hourly_invocations(spark: SparkSession, source: str, output: str, checkpoint: str,
                             files_per_trigger: int | None = None, available_now: bool = True):
    """Hourly totals per function as a streaming aggregation in update mode.

    There is no watermark: a datapoint however late still updates its hour, so
    the state holds one total per function and hour. Each micro-batch writes
    the hours it changed, with their new totals, under its batch id.
    """
    reader = spark.readStream.schema(INVOCATION_METRICS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = hourly_totals(reader.parquet(source))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_invocations_table(spark: SparkSession, output: str) -> DataFrame:
    """The latest total of every function and hour across all micro-batches."""
    updates = read_batches(spark, output, HOURLY)
    return updates.groupBy("function_name", "hour_start").agg(
        F.max_by("invocations", BATCH_COLUMN).alias("invocations"))


def run_hourly_invocations(spark: SparkSession, source: str, output: str, checkpoint: str,
                           **options) -> DataFrame:
    run_to_completion(start_hourly_invocations(spark, source, output, checkpoint, **options))
    return hourly_invocations_table(spark, output)
