"""Arrival handling: object-created notifications to refresh requests and receipts.

Each notice is decoded on its own with ``from_json``; every record of it is
handled (not just the first), keys are URL-decoded and the partition date comes
from a whole ``date=`` path segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.keys import date_from_key, decoded, is_data_file
from quotelake.functions.timecols import iso_day, utc_date_of
from quotelake.schemas import ARRIVAL_EVENT

ACCEPTED = 200
FAILED = 500
# Messages of the handler's replies.
STARTED = "Glue Job started successfully"
NOT_STARTED = "Error starting Glue Job"

# Follows the payload where it is checked; no payload holds it by chance.
END_OF_PAYLOAD = "end of payload 6f0d3c1e-8f55-4c1b-9a53-2f4f9f1b7a60"

RECEIPT_COLUMNS = ["notice_id", "record_index", "status_code", "bucket", "object_key",
                   "partition_date"]


def handle_notices(notices: DataFrame, as_of: dt.datetime, layer: str = "raw",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One 500 row per undecodable or empty notice; one 200 row per accepted record.

    One pass over the notices. A payload that is not valid JSON, lacks ``Records`` or has an empty one
    yields a single 500 receipt. Records whose decoded key is not a Parquet
    object of ``layer`` yield nothing. ``keep`` names notice columns to carry along.
    """
    # Between these brackets, only a payload that is one whole JSON value leaves two elements and the mark.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    outer = F.from_json(F.concat(F.lit("[["), "payload", F.lit(f'],"{END_OF_PAYLOAD}"]')), "array<string>", strict)
    whole = (F.size(outer) == 2) & (outer[1] == END_OF_PAYLOAD)
    wrapped = F.from_json(F.when(whole, outer[0]), "array<struct<Records:array<string>>>", strict)
    records = F.when(F.size(wrapped) == 1, wrapped[0]["Records"])
    each = notices.select("notice_id", *keep, F.posexplode_outer(F.when(F.size(records) > 0, records)).alias("record_index", "_text"))
    # Records are read one by one: one that is no object spoils none of the others.
    record = F.from_json("_text", ARRIVAL_EVENT["Records"].dataType.elementType)
    failed = F.col("record_index").isNull()
    receipts = each.withColumn("_record", record).select(
        "notice_id", *keep, "record_index", F.when(failed, FAILED).otherwise(ACCEPTED).alias("status_code"),
        F.col("_record.s3.bucket.name").alias("bucket"), decoded(F.col("_record.s3.object.key")).alias("object_key"))
    fallback = F.lit(utc_date_of(as_of))
    return (receipts.where(failed | is_data_file("object_key", layer))
            .withColumn("partition_date", F.when(~failed, F.coalesce(date_from_key("object_key"), fallback)))
            .select(*RECEIPT_COLUMNS, *keep))


def requests_by_date(receipts: DataFrame) -> DataFrame:
    """Refresh requests per partition date: notices, records, distinct objects, receipt times.

    ``receipts`` are accepted receipts carrying ``received_at``.
    """
    ok = receipts.where(F.col("status_code") == ACCEPTED)
    return ok.groupBy("partition_date").agg(
        F.count_distinct("notice_id").alias("notices"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("bucket", "object_key")).alias("objects"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def replies(receipts: DataFrame) -> DataFrame:
    """The handler's reply to each receipt: a JSON body, and its main fields as columns.

    An accepted record's body names the run requested for it, which is derived from the notice, so
    that a notice handled again gets the same reply. Fields without a value are left out of the body.
    """
    accepted = F.col("status_code") == ACCEPTED
    run = F.concat_ws("-", F.lit("refresh"), "notice_id", "record_index")
    parts = receipts.select(
        "notice_id", "record_index", "status_code", F.when(accepted, STARTED).otherwise(NOT_STARTED).alias("message"),
        F.when(accepted, run).alias("jobRunId"), "bucket", F.col("object_key").alias("file"), iso_day("partition_date").alias("date"),
        F.when(~accepted, "the notification holds no object records").alias("error"))
    body = F.to_json(F.struct("message", "jobRunId", "bucket", "file", "date", "error"), {"ignoreNullFields": "true"})
    return parts.select("notice_id", "record_index", "status_code", "message", "bucket", "file", "date", body.alias("body"))
