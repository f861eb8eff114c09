"""Keep coverage per ticker current from each new batch alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.schemas import DAY, LANDED_QUOTES, L, S, struct
from quotelake.streaming.batches import batch_path, latest_batch, run_to_completion, stream_batches, write_batch

#: Registers of a distinct-count sketch, as a power of two: a standard error of 0.8 % in at most 16 KB.
SKETCH_SIZE = 14
STATE = struct(("ticker", S), ("records", L), ("days", T.BinaryType()), ("files", T.BinaryType()), ("first_day", DAY), ("last_day", DAY))


def coverage_of(rows: DataFrame) -> DataFrame:
    """Coverage of some rows, with distinct counts as sketches that can be merged."""
    day = F.to_date("data")
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg(F.unix_date(day), F.lit(SKETCH_SIZE)).alias("days"),
        F.hll_sketch_agg("file_key", F.lit(SKETCH_SIZE)).alias("files"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ticker").agg(
        F.sum("records").alias("records"), F.hll_union_agg("days").alias("days"), F.hll_union_agg("files").alias("files"),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))


def read_coverage(spark: SparkSession, state: str) -> DataFrame:
    """Per ticker: rows, approximate numbers of days and objects, first and last day, after the latest micro-batch."""
    last = latest_batch(spark, state)
    rows = spark.createDataFrame([], STATE) if last is None else spark.read.schema(STATE).parquet(batch_path(state, last))
    return rows.withColumns({c: F.hll_sketch_estimate(c) for c in ("days", "files")})


def start_ticker_coverage(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the stream that keeps coverage in ``state`` current with the landed rows arriving in ``source``.

    Each micro-batch writes the whole state, one row per ticker, from its own rows and the state before it. A
    replayed one starts from the same state.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        before = latest_batch(spark, state, batch_id)
        parts = coverage_of(batch)
        if before is not None:
            parts = parts.unionByName(spark.read.schema(STATE).parquet(batch_path(state, before)))
        write_batch(merged(parts), state, batch_id)

    return stream_batches(spark, LANDED_QUOTES, source, update, checkpoint, files_per_trigger, available_now)


def run_ticker_coverage(spark: SparkSession, source: str, state: str, checkpoint: str, **options) -> DataFrame:
    run_to_completion(start_ticker_coverage(spark, source, state, checkpoint, **options))
    return read_coverage(spark, state)
