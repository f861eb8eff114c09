"""Load vendor bars delivered as CSV text, with strict types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.timecols import wall_clock_of_text
from quotelake.schemas import VENDOR_HISTORY
from quotelake.sinks.lake import write_compat_parquet
from quotelake.sources.vendor import CORPORATE_ACTIONS, VENDOR_TO_RAW, normalize_by_position

#: Quotes are doubled inside quoted fields, which may hold line breaks; white space is kept.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ZONED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def typed(name: str, pattern: str, value: Column) -> Column:
    """``value`` where the text has the strict form; else NULL."""
    return F.when(F.col(name).rlike(pattern), value)


def text_columns(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """The fields of a CSV folder as text, under the vendor's column names.

    Files without a header hold one symbol each, which names the file, and six columns in the order time, open,
    high, low, close, volume. Another number of columns is an error.
    """
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", True).option("header", header)
    if header:
        return reader.schema(", ".join(f"{n} string" for n in VENDOR_HISTORY.names)).csv(path)
    names = {"data": "bar_time"} | {raw: vendor for vendor, raw in VENDOR_TO_RAW.items()}
    bars = normalize_by_position(reader.csv(path)).select("*", F.regexp_replace("_metadata.file_name", r"\.csv$", "").alias("simbolo"))
    return bars.withColumnsRenamed(names).withColumns({n: F.lit("") for n in CORPORATE_ACTIONS})


def read_bars(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Typed vendor bars of a CSV folder with ``error``, which names the first field that can't be read.

    An empty price is a missing price; an empty volume is an error. Files are read whole, as
    quoted fields may hold line breaks, so many files of moderate size load best.
    """
    names = VENDOR_HISTORY.names
    text = text_columns(spark, path, header).select(*[F.coalesce(n, F.lit("")).alias(n) for n in names])
    prices = {n: typed(n, NUMBER, F.col(n).try_cast("double")) for n in (*VENDOR_TO_RAW, "dividends", "stock_splits")}
    time = typed("bar_time", ZONED_TIME, wall_clock_of_text("bar_time"))
    volume = typed("volume", WHOLE_NUMBER, F.col("volume").try_cast("long"))
    faults = [F.when(time.isNull(), "bar_time"), F.when(volume.isNull(), "volume"),
              *[F.when((F.col(n) != "") & prices[n].isNull(), n) for n in VENDOR_TO_RAW]]
    return text.select("simbolo", time.alias("data"), *[prices[n].alias(VENDOR_TO_RAW.get(n, n)) for n in prices],
                       volume.alias("volume"), F.concat(F.lit("unreadable "), F.coalesce(*faults)).alias("error"),
                       F.struct(*names).alias("stored"))


def load_vendor_csv(spark: SparkSession, source: str, output: str, header: bool = True) -> DataFrame:
    """Land the bars of every symbol whose bars can all be read; return one row per symbol.

    ``output/bars`` gets the landed bars as Snappy Parquet with 96-bit timestamps, bar times as wall
    clock. ``output/failed`` gets the bars that can't be read, as text, with their error. A failed
    symbol lands nothing and stops no other. ``header=False``: see ``text_columns``.
    """
    bars = read_bars(spark, source, header)
    bars.write.mode("overwrite").parquet(f"{output}/staging")
    staged = spark.read.schema(bars.schema).parquet(f"{output}/staging")
    failed = staged.where("error IS NOT NULL")
    failed.select("stored.*", "error").write.mode("overwrite").parquet(f"{output}/failed")
    landed = staged.drop("error", "stored").join(failed.select("simbolo").distinct(), "simbolo", "left_anti")
    write_compat_parquet(landed, f"{output}/bars")
    good = F.col("failed_bars") == 0
    return staged.groupBy("simbolo").agg(
        F.count(F.lit(1)).alias("bars"), F.count("error").alias("failed_bars"),
        F.to_date(F.min("data")).alias("_first"), F.to_date(F.max("data")).alias("_last"),
    ).select("simbolo", F.when(good, "SUCCESS").otherwise("FAILED").alias("status"), "bars", "failed_bars",
             F.when(good, F.col("bars")).otherwise(0).alias("landed"),
             F.when(good, F.col("_first")).alias("first_day"), F.when(good, F.col("_last")).alias("last_day"))


def load_summary(symbols: DataFrame) -> dict[str, int]:
    """How many symbols succeeded and failed."""
    return {r["status"]: r["count"] for r in symbols.groupBy("status").count().collect()}
