"""Follow stored raw objects through arrival notices to the runs that refined them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.keys import bucket_of, date_from_key, decoded, is_data_file, key_of
from quotelake.functions.timecols import iso_day
from quotelake.operators.arrivals import ACCEPTED
from quotelake.session import stored

DATE = ["bucket", "partition_date"]


def audit(listing: DataFrame, receipts: DataFrame, runs: DataFrame, job: str) -> DataFrame:
    """One row per bucket and partition date with a stored or notified raw object.

    ``receipts`` are arrival receipts with ``received_at``. ``runs`` counts the job's runs asked for
    that date; ``refreshed_at`` is the start of its first successful run in the bucket
    since the last notice, for any date, as each run refines the whole layer.
    """
    listed = listing.select(bucket_of("path").alias("bucket"), decoded(key_of("path")).alias("object_key"),
                            F.lit(True).alias("listed"), F.lit(None).cast("timestamp").alias("received_at"))
    notified = receipts.where(F.col("status_code") == ACCEPTED).select(
        "bucket", "object_key", F.lit(False).alias("listed"), "received_at")
    objects = (listed.where(is_data_file("object_key")).unionByName(notified)
               .groupBy("bucket", "object_key").agg(F.max("listed").alias("listed"), F.max("received_at").alias("received_at")))
    dates = stored(objects.withColumn("partition_date", date_from_key("object_key")).where("partition_date IS NOT NULL")
                   .groupBy(*DATE).agg(
                       F.count_if("listed").alias("objects"),
                       F.count_if(F.col("listed") & F.col("received_at").isNotNull()).alias("notified"),
                       F.max("received_at").alias("last_notice")), "notified-dates")
    mine = runs.where(F.col("job") == F.lit(job)).select(
        F.try_element_at("arguments", F.lit("--bucket")).alias("bucket"),
        F.try_element_at("arguments", F.lit("--date")).alias("_date"), "state", "started_on")
    asked = mine.groupBy("bucket", "_date").agg(F.count(F.lit(1)).alias("runs"))
    return (with_refresh(dates, mine.where(F.col("state") == "SUCCEEDED"))
            .withColumn("_date", iso_day("partition_date")).join(asked, ["bucket", "_date"], "left")
            .select(*DATE, "objects", "notified", "last_notice",
                    F.coalesce("runs", F.lit(0).cast("long")).alias("runs"), "refreshed_at"))


def with_refresh(dates: DataFrame, succeeded: DataFrame) -> DataFrame:
    """Add the start of the bucket's first successful run at or after each date's last notice.

    Each run is assigned to the latest notice before it and only the first run of each notice is
    kept, so the ordered window sees calendar dates, not runs.
    """
    times = dates.where("last_notice IS NOT NULL").groupBy("bucket").agg(F.collect_set("last_notice").alias("_times"))
    before = F.array_max(F.filter("_times", lambda t: t <= F.col("started_on")))
    first = (succeeded.join(times, "bucket").select("bucket", before.alias("last_notice"), "started_on")
             .groupBy("bucket", "last_notice").agg(F.min("started_on").alias("_first")))
    onwards = Window.partitionBy("bucket").orderBy("last_notice").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return dates.join(first, ["bucket", "last_notice"], "left").withColumn(
        "refreshed_at", F.when(F.col("last_notice").isNotNull(), F.min("_first").over(onwards)))
