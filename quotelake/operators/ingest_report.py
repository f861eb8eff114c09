"""Summaries of backfill batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
FAILED = "FAILED"
EMPTY = "EMPTY"


def ingest_summary(results: DataFrame) -> DataFrame:
    """Per batch: requested, succeeded, failed and empty tickers; totals and mean timings
    over successes; failed tickers sorted."""
    ok = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    return results.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("status") == EMPTY).alias("empty"),
        F.coalesce(F.sum(F.when(ok, F.col("records"))), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(ok, F.col("files"))), F.lit(0)).cast("long").alias("total_files"),
        F.avg(F.when(ok, F.col("download_time"))).alias("mean_download"),
        F.avg(F.when(ok, F.col("upload_time"))).alias("mean_upload"),
        F.sort_array(F.collect_list(F.when(failed, F.col("ticker")))).alias("failed_tickers"),
    )
