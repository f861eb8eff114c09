"""Named queries over the instrument list and vendor bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators import symbols
from quotelake.plans import defaults
from quotelake.sources import vendor as vendor_bars
from quotelake.sources.tables import Tables


def _requested(spark: SparkSession, names, column: str) -> DataFrame | None:
    return None if names is None else symbols.names_frame(spark, names, column)


def resolve_symbols(spark: SparkSession, root: str, aliases=None) -> DataFrame:
    """Vendor symbol of each alias (default: every listed ticker)."""
    instruments = Tables(spark, root).instruments
    requested = (instruments.select(F.col("ticker").alias("alias")) if aliases is None
                 else symbols.names_frame(spark, aliases, "alias"))
    return symbols.resolve_symbols(instruments, requested)


def select_universe(spark: SparkSession, root: str, requested=None) -> DataFrame:
    return symbols.select_universe(Tables(spark, root).instruments,
                                   _requested(spark, requested, "ticker"))


def symbols_without_data(spark: SparkSession, root: str, requested=None) -> DataFrame:
    t = Tables(spark, root)
    return symbols.symbols_without_data(t.instruments, t.vendor_history,
                                        _requested(spark, requested, "ticker"))


def scan_quote_history(spark: SparkSession, root: str, symbols=None, period: str = defaults.PERIOD,
                       as_of: dt.date = defaults.AS_OF_DAY) -> DataFrame:
    """Stored vendor bars of the given symbols (default all), dividends and splits included."""
    return vendor_bars.scan_quote_history(Tables(spark, root).vendor_history, as_of, period, symbols)


def normalize_vendor_quotes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return vendor_bars.normalize_vendor_quotes(t.vendor_history, t.instruments)


def adjusted_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars adjusted for later splits and dividends."""
    return vendor_bars.adjusted_quotes(Tables(spark, root).vendor_history)
