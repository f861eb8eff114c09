"""Bucket-listing reports: layers, partitions, dates, sizes and file checks.

The listing is a table of (path, length, modificationTime). A path is
``scheme://bucket/key``; the layer is the key's first segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.keys import (
    bucket_of, date_from_key, decoded, key_of, layer_of, partition_path,
)
from quotelake.functions.prices import size_in_units
from quotelake.functions.timecols import utc_date_of
from quotelake.operators.ranking import first_and_last

KB = 1024
MB = 1024 * 1024
# Refined partition directory: refined/ano=Y/mes=M/ticker=T/...
REFINED_PARTITION = r"^refined/ano=([0-9]+)/mes=([0-9]+)/ticker=([^/]+)/"


def with_key_parts(listing: DataFrame) -> DataFrame:
    key = key_of("path")
    return listing.select("*", bucket_of("path").alias("bucket"), key.alias("key"),
                          layer_of(key).alias("layer"))


def scan_file_inventory(listing: DataFrame, bucket: str | None = None, prefix: str = "") -> DataFrame:
    """Listed objects of a bucket (default all) whose key starts with ``prefix``."""
    cond = key_of("path").startswith(prefix)
    if bucket is not None:
        cond = cond & (bucket_of("path") == F.lit(bucket))
    return listing.where(cond).select("path", "length", "modificationTime")


def storage_report(listing: DataFrame) -> DataFrame:
    """Per bucket and layer: files, bytes, distinct partition paths, raw date range, last change."""
    parts = with_key_parts(listing)
    return parts.groupBy("bucket", "layer").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_distinct(partition_path("key")).alias("partitions"),
        F.min(date_from_key("key")).alias("first_date"),
        F.max(date_from_key("key")).alias("last_date"),
        F.max("modificationTime").alias("latest_modified"),
    )


def partition_dates(listing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Partition date of every object as the arrival handler derives it.

    The key is URL-decoded first; without a valid ``date=`` segment the date
    falls back to the UTC day of ``as_of``.
    """
    from_key = date_from_key(decoded(key_of("path")))
    return listing.select(
        "path",
        F.coalesce(from_key, F.lit(utc_date_of(as_of))).alias("partition_date"),
        from_key.isNotNull().alias("from_key"),
    )


def partition_paths(listing: DataFrame) -> DataFrame:
    return listing.select("path", partition_path(key_of("path")).alias("partition_path"))


def file_size_units(listing: DataFrame) -> DataFrame:
    return listing.select("path", "length", size_in_units("length", KB).alias("kb"),
                          size_in_units("length", MB).alias("mb"))


def raw_partition_dates(listing: DataFrame) -> DataFrame:
    """Distinct valid ``date=`` values of raw objects (keys not decoded), with object counts."""
    parts = with_key_parts(listing)
    dated = parts.where(F.col("layer") == "raw").select(date_from_key("key").alias("partition_date"))
    return (dated.where(F.col("partition_date").isNotNull())
            .groupBy("partition_date").agg(F.count(F.lit(1)).alias("files")))


def refined_partition_count(listing: DataFrame) -> DataFrame:
    """Per bucket: distinct refined partition directories and the objects in them."""
    parts = with_key_parts(listing).where(F.col("key").contains("ticker="))
    directory = F.concat_ws("/", F.col("bucket"), partition_path("key"))
    return parts.groupBy("bucket").agg(
        F.count_distinct(directory).alias("partitions"), F.count(F.lit(1)).alias("files"))


def layer_file_counts(listing: DataFrame) -> DataFrame:
    parts = with_key_parts(listing)
    out = parts.groupBy("bucket").agg(
        F.count_if(F.col("key").startswith("raw/")).alias("raw_files"),
        F.count_if(F.col("key").startswith("refined/")).alias("refined_files"),
    )
    return out.select("*", (F.col("raw_files") == 0).alias("raw_empty"),
                      (F.col("refined_files") == 0).alias("refined_empty"))


def top_files_per_layer(listing: DataFrame, n: int = 10) -> DataFrame:
    """The n first and n last paths of each bucket and layer in path order."""
    return first_and_last(with_key_parts(listing), ["bucket", "layer"], "path", n,
                          ["path", "length", "modificationTime"])


def verify_written_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Every manifest object against the listing: present or missing, listed size and time."""
    listed = listing.select("path", F.col("length"), F.col("modificationTime").alias("modified"),
                            F.lit(True).alias("_listed"))
    joined = manifest.select("path", "ticker", "records").join(listed, "path", "left")
    return joined.select("path", "ticker", "records",
                         F.coalesce(F.col("_listed"), F.lit(False)).alias("present"),
                         "length", "modified")


def refined_partition_audit(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """Refined partitions the raw layer calls for against those listed.

    ``expected`` holds distinct (ano, mes, ticker).
    """
    key = key_of("path")
    listed = (listing.where(key.rlike(REFINED_PARTITION)).select(
        F.regexp_extract(key, REFINED_PARTITION, 1).try_cast("int").alias("ano"),
        F.regexp_extract(key, REFINED_PARTITION, 2).try_cast("int").alias("mes"),
        F.regexp_extract(key, REFINED_PARTITION, 3).alias("ticker"),
    ).groupBy("ano", "mes", "ticker").agg(F.count(F.lit(1)).alias("files")))
    want = expected.select("ano", "mes", "ticker", F.lit(True).alias("expected"))
    joined = want.join(listed, ["ano", "mes", "ticker"], "full_outer")
    return joined.select(
        "ano", "mes", "ticker",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.col("files").isNotNull().alias("listed"),
        F.coalesce(F.col("files"), F.lit(0).cast("long")).alias("files"),
    )


def compression_report(rows: DataFrame, objects: DataFrame, columns: list[str]) -> DataFrame:
    """Per ticker: bytes of its Parquet objects against the same rows as CSV text.

    ``rows`` are the stored rows (with ``file_key`` and ``ticker``); ``objects`` has the ``file_key`` and
    ``length`` of each stored object. Rows of other keys don't count. The CSV size is the UTF-8 length of
    each row written as CSV plus its line end, and one header line per ticker.
    ``saving_pct`` is ``(1 - parquet_bytes / csv_bytes) * 100``.
    """
    header = len(",".join(columns).encode("utf-8")) + 1
    line = F.octet_length(F.to_csv(F.struct(*[F.col(c) for c in columns]))) + 1
    csv = rows.groupBy("file_key", "ticker").agg(F.sum(line).alias("_csv"))
    sizes = objects.groupBy("file_key").agg(F.sum("length").alias("_bytes"), F.count(F.lit(1)).alias("_objects"))
    return csv.join(sizes, "file_key").groupBy("ticker").agg(
        F.sum("_objects").alias("objects"), F.sum("_bytes").alias("parquet_bytes"), (F.sum("_csv") + header).alias("csv_bytes"),
    ).withColumn("saving_pct", F.round((1 - F.col("parquet_bytes") / F.col("csv_bytes")) * 100, 2))
