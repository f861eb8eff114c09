"""Views of the raw layer.

Two writers land raw quotes. The backfill writer (``B``) stores a naive
wall-clock time and may land the same object key again; only the latest landing
of a key is current. The extractor writer (``A``) stores a zoned instant, which
must be moved to the exchange clock before taking its date: a 22:30 bar at
UTC-03:00 is already the next day in UTC.
"""

from __future__ import annotations

import datetime as dt
import urllib.parse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.functions.keys import date_from_key
from quotelake.functions.prices import PRICE_COLUMNS, nan_to_null
from quotelake.functions.timecols import (
    instant_literal, instant_to_exchange_clock, instant_to_utc_clock, truncate_to_millis, wall_clock_literal,
)
from quotelake.schemas import EXTRACT_QUOTES, LANDED_QUOTES
from quotelake.session import stored

# Exchange clock relative to UTC (UTC-03:00, no daylight saving).
EXCHANGE_UTC_OFFSET = dt.timedelta(hours=-3)

WRITER_BACKFILL = "B"
WRITER_EXTRACT = "A"


def landings(landed: DataFrame) -> DataFrame:
    """One row per landing (file_key, landed_at) with its stored rows."""
    return landed.groupBy("file_key", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def current_landings(landed: DataFrame, where=None, all_landings: DataFrame | None = None,
                     index: DataFrame | None = None) -> DataFrame:
    """Rows of the latest landing of each object key; older landings were overwritten.

    Only keys landed more than once matter. One aggregate over the key and landing
    time finds them; they are written to the shared work folder, so that Spark knows their
    size when it plans the join with the raw rows. ``where`` restricts the
    rows returned, never the choice of the latest landing. If ``landed`` holds only some of
    the raw rows, ``all_landings`` gives the key and time of every landing. A stored landing ``index`` that
    is up to date names the keys without searching the landings.
    """
    rows = landed if where is None else landed.where(where)
    if index is not None:
        rewritten = index.where("landings > 1").select("file_key", F.col("landed_at").alias("_latest"))
        return _of_latest(rows, rewritten)
    rewritten = ((landed if all_landings is None else all_landings).groupBy("file_key")
                 .agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_latest"))
                 .where("_first < _latest").select("file_key", "_latest"))
    return _of_latest(rows, stored(rewritten, "rewritten-keys"))


def _of_latest(rows: DataFrame, rewritten: DataFrame) -> DataFrame:
    return (rows.join(rewritten, "file_key", "left")
            .where(F.col("_latest").isNull() | (F.col("landed_at") == F.col("_latest"))).drop("_latest"))


def scan_raw_layer(landed: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Current backfill rows as stored, plus the partition date from the key."""
    return current_landings(landed, index=index).select(
        "ticker", "data", *PRICE_COLUMNS, "volume", "file_key", "landed_at",
        date_from_key("file_key").alias("date"),
    )


def backfill_rows(current: DataFrame, clean_prices: bool = True) -> DataFrame:
    """Current backfill rows in the unified raw schema (writer ``B``)."""
    prices = [nan_to_null(c).alias(c) if clean_prices else F.col(c) for c in PRICE_COLUMNS]
    key = F.col("file_key") if "file_key" in current.columns else F.lit(None).cast("string").alias("file_key")
    return current.select(
        "ticker", truncate_to_millis("data").alias("data"), *prices, "volume",
        F.lit(None).cast("string").alias("simbolo"), F.lit(WRITER_BACKFILL).alias("writer"), key)


def extract_rows(extract: DataFrame, clean_prices: bool = True) -> DataFrame:
    """Extractor rows moved from their instant to the exchange clock (writer ``A``)."""
    prices = [nan_to_null(c).alias(c) if clean_prices else F.col(c) for c in PRICE_COLUMNS]
    return extract.select(
        "ticker", truncate_to_millis(instant_to_exchange_clock("data")).alias("data"), *prices,
        "volume", "simbolo", F.lit(WRITER_EXTRACT).alias("writer"), "file_key",
    )


def unify_raw(landed: DataFrame, extract: DataFrame, clean_prices: bool = True,
              first_day: dt.date | None = None, end_day: dt.date | None = None, index: DataFrame | None = None) -> DataFrame:
    """Both writers stacked by name on the exchange wall clock, with the trading day.

    Repeats are kept and nothing is deduplicated across writers: a ticker-day
    stored by both is counted twice, as the refinement always has.

    ``first_day`` and ``end_day`` (exclusive) bound the trading days read. They
    are stated on each writer's stored time column, so Parquet row groups outside
    the range are skipped at the scan; the exact day filter is the caller's. ``index``: see ``current_landings``.
    """
    landed_bound = F.lit(True)
    if first_day is not None:
        landed_bound = landed_bound & (F.col("data") >= wall_clock_literal(_midnight(first_day)))
        extract = extract.where(F.col("data") >= instant_literal(_exchange_midnight(first_day)))
    if end_day is not None:
        landed_bound = landed_bound & (F.col("data") < wall_clock_literal(_midnight(end_day)))
        extract = extract.where(F.col("data") < instant_literal(_exchange_midnight(end_day)))
    where = landed_bound if (first_day is not None or end_day is not None) else None
    return stack_writers(current_landings(landed, where, index=index), extract, clean_prices)


def stack_writers(current: DataFrame, extract: DataFrame, clean_prices: bool = True) -> DataFrame:
    """Current backfill rows and extractor rows in one schema, with the trading day."""
    stacked = backfill_rows(current, clean_prices).unionByName(extract_rows(extract, clean_prices))
    return stacked.withColumn("trading_day", F.to_date("data"))


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def _exchange_midnight(day: dt.date) -> dt.datetime:
    """The instant a trading day starts on the exchange clock."""
    return dt.datetime(day.year, day.month, day.day) - EXCHANGE_UTC_OFFSET


def union_quotes(*frames: DataFrame) -> DataFrame:
    """Stack quote frames by column name; a column missing from a frame is NULL there.

    Empty frames add nothing and repeated rows are kept.
    """
    if not frames:
        raise ValueError("no frames to stack")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def read_partitioned_raw(spark, root: str, schema, partition_cols=("date",)) -> DataFrame:
    """Scan a physical raw layer (``date=`` folders, optionally ``ticker=``) with its schema.

    The schema names the partition columns with their types, so partition
    values are never guessed (ticker ``007`` stays text, dates stay dates) and a
    filter on them prunes folders before any file is opened.
    """
    names = [f.name for f in schema.fields]
    missing = [c for c in partition_cols if c not in names]
    if missing:
        raise ValueError(f"schema lacks partition columns {missing}")
    return spark.read.schema(schema).option("basePath", root).parquet(root)


def _object_key(root: str) -> Column:
    """The key of the object that a row was read from: its file's path below the parent of ``root``."""
    root_path = urllib.parse.urlparse(root).path.rstrip("/")
    layer = root_path.rsplit("/", 1)[-1]
    return F.concat(F.lit(layer + "/"), F.substring_index(F.col("_metadata.file_path"), root_path + "/", -1))


def read_raw_objects(spark, root: str) -> DataFrame:
    """Rows of a physical backfill raw folder in the landed-rows shape.

    Objects hold the quote columns (``ticker, data, abertura, maxima, minima,
    fechamento, volume``); under ``date=``/``ticker=`` folders the folder
    values fill the partition columns, typed by the declared schema (ticker
    ``007`` stays text). The object key is the file's path below the folder's parent
    (``raw/date=D/...``) and the landing time its modification time, both from
    the file source's hidden ``_metadata`` column. A rewritten object replaces
    its file, so every row read is current and the latest-landing step finds
    nothing to remove. A folder that the extractor writes to as well needs ``read_shared_raw``.
    """
    quote_fields = [f for f in LANDED_QUOTES.fields if f.name not in ("file_key", "landed_at")]
    base = root.rstrip("/")
    scan = (spark.read.schema(T.StructType(quote_fields)).option("basePath", base)
            .option("pathGlobFilter", "*.parquet").parquet(base))
    return scan.select(
        *[f.name for f in quote_fields],
        _object_key(base).alias("file_key"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


#: Stands for the vendor symbol in files that have no such column.
NO_SYMBOL_COLUMN = "-"


def read_shared_raw(spark, root: str, clean_prices: bool = True) -> DataFrame:
    """Rows of one raw folder that both writers fill, in the unified raw schema with the trading day.

    Both writers call the bar time ``data``, but the extractor stores an instant and the backfill a wall clock
    without zone. Spark reads either as the same number, so each file's own columns decide: only the
    extractor's files have the vendor symbol ``simbolo``, NULL or not. The column's default tells
    files without it, in the one scan that reads the rows. A file may hold its
    rows' object keys in ``file_key``; otherwise its path is the key.
    """
    symbol = T.StructField("simbolo", T.StringType(), True, {"EXISTS_DEFAULT": f"'{NO_SYMBOL_COLUMN}'", "CURRENT_DEFAULT": f"'{NO_SYMBOL_COLUMN}'"})
    schema = T.StructType([EXTRACT_QUOTES[c] for c in ("ticker", "data", *PRICE_COLUMNS, "volume")] + [symbol, EXTRACT_QUOTES["file_key"]])
    base = root.rstrip("/")
    rows = (spark.read.schema(schema).option("basePath", base).option("pathGlobFilter", "*.parquet").parquet(base)
            .select(*schema.names, F.coalesce("file_key", _object_key(base)).alias("_key")).drop("file_key").withColumnRenamed("_key", "file_key"))
    naive = F.col("simbolo").eqNullSafe(F.lit(NO_SYMBOL_COLUMN))
    clock = F.when(naive, instant_to_utc_clock("data")).otherwise(instant_to_exchange_clock("data"))
    prices = [nan_to_null(c).alias(c) if clean_prices else F.col(c) for c in PRICE_COLUMNS]
    return rows.select(
        "ticker", truncate_to_millis(clock).alias("data"), *prices, "volume", F.when(~naive, F.col("simbolo")).alias("simbolo"),
        F.when(naive, WRITER_BACKFILL).otherwise(WRITER_EXTRACT).alias("writer"), "file_key",
    ).withColumn("trading_day", F.to_date("data"))
