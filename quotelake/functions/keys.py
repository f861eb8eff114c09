"""Object paths and keys: bucket, layer, partition segments and canonical raw keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.timecols import col_of, iso_day

# ``scheme://bucket/key``: group 1 is the bucket, group 2 the key.
PATH_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)/(.*)$"
# First path segment that starts with exactly ``date=`` (``update=7`` never matches).
DATE_SEGMENT_PATTERN = r"(?:^|/)date=([^/]*)"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def bucket_of(path) -> Column:
    return F.regexp_extract(col_of(path), PATH_PATTERN, 1)


def key_of(path) -> Column:
    """The object key: the part of the path after ``scheme://bucket/``."""
    return F.regexp_extract(col_of(path), PATH_PATTERN, 2)


def layer_of(key) -> Column:
    """First ``/``-separated segment of a key (``raw``, ``refined``, ...)."""
    return F.split_part(col_of(key), F.lit("/"), F.lit(1))


def decoded(key) -> Column:
    """URL-decoded key (``%3D`` becomes ``=``); a key that does not decode is kept."""
    return F.coalesce(F.try_url_decode(col_of(key)), col_of(key))


def date_from_key(key) -> Column:
    """Date of the first segment starting with ``date=``; NULL if none or not a valid date."""
    value = F.regexp_extract(col_of(key), DATE_SEGMENT_PATTERN, 1)
    valid = col_of(key).rlike(DATE_SEGMENT_PATTERN) & value.rlike(ISO_DATE_PATTERN)
    return F.when(valid, F.try_to_date(value, "yyyy-MM-dd"))


def partition_path(key) -> Column:
    """The key's segments that contain ``=``, in order, joined by ``/``; NULL when none."""
    segments = F.filter(F.split(col_of(key), "/"), lambda s: s.contains("="))
    return F.when(F.size(segments) > 0, F.array_join(segments, "/"))


def raw_object_key(ticker, day, prefix: str = "raw") -> Column:
    """Canonical raw object of a ticker and day: ``raw/date=D/TICKER_D.parquet``."""
    d = iso_day(day)
    return F.concat(F.lit(f"{prefix}/date="), d, F.lit("/"), col_of(ticker), F.lit("_"), d,
                    F.lit(".parquet"))


def is_data_file(key, layer: str = "raw") -> Column:
    """Key under ``layer/`` with the ``.parquet`` suffix (both case-sensitive)."""
    k = col_of(key)
    return k.startswith(f"{layer}/") & k.endswith(".parquet")
