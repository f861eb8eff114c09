"""Move the raw objects of both writers into one shared raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.keys import date_from_key
from quotelake.functions.prices import PRICE_COLUMNS
from quotelake.operators.contents import digests, require_equal
from quotelake.session import new_work_dir, stored
from quotelake.sinks.lake import write_partitioned
from quotelake.sources.raw_layer import current_landings, read_shared_raw, stack_writers
from quotelake.sources.tables import Tables

#: Columns that each writer's files hold; the extractor's ``data`` is an instant.
BACKFILL_FILE = ["ticker", "data", *PRICE_COLUMNS, "volume", "file_key"]
EXTRACT_FILE = [*BACKFILL_FILE, "simbolo"]
SHARED_ROW = ["ticker", "data", *PRICE_COLUMNS, "volume", "simbolo", "writer", "file_key"]


def move_objects(rows: DataFrame, bucket: str, shared: str) -> None:
    """Write one bucket's objects below ``shared``, by the date in their key.

    Every bucket has a folder of its own in each date, so objects of equal keys don't replace each
    other, and moving again replaces only what the bucket had there. Small objects of a day share files.
    """
    dated = rows.withColumns({"date": date_from_key("file_key"), "bucket": F.lit(bucket)})
    write_partitioned(dated.hint("rebalance", F.col("date")), shared, ["date", "bucket"], cluster=False)


def merge_buckets(spark: SparkSession, landed: DataFrame, extract: DataFrame, shared: str) -> DataFrame:
    """Move the current backfill objects and the extractor's into ``shared``; return its rows.

    ``contested`` marks rows of object keys that both writers have. Raises unless the rows read back are those of both
    buckets, so no object is lost and no bar has moved to another day.
    """
    current = stored(current_landings(landed).select(BACKFILL_FILE), "current-objects")
    move_objects(current, "backfill", shared)
    move_objects(extract.select(EXTRACT_FILE), "extract", shared)
    rows = read_shared_raw(spark, shared).select(SHARED_ROW)
    require_equal(digests(stack_writers(current, extract).select(SHARED_ROW), ["writer"], SHARED_ROW), digests(rows, ["writer"], SHARED_ROW),
                  ["writer"], "merging buckets")
    contested = stored(rows.groupBy("file_key").agg((F.min("writer") < F.max("writer")).alias("contested")).where("contested"), "contested-keys")
    return rows.join(contested, "file_key", "left").select(*SHARED_ROW, F.coalesce("contested", F.lit(False)).alias("contested"))


def merge_raw_buckets(spark: SparkSession, root: str, shared: str | None = None) -> DataFrame:
    """Merge both writers' buckets into one raw folder and return the rows read back from it."""
    t = Tables(spark, root)
    return merge_buckets(spark, t.landed_quotes, t.extract_quotes, shared or f"{new_work_dir(spark, 'shared')}/raw")
