"""Price, volume and size expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.timecols import col_of

PRICE_COLUMNS = ("abertura", "maxima", "minima", "fechamento")


def nan_to_null(price) -> Column:
    """NaN becomes NULL: one NaN would otherwise poison avg and max of a whole day."""
    c = col_of(price)
    return F.when(~F.isnan(c), c)


def percent_change(current, previous) -> Column:
    """``(x - prev) / prev * 100``; 0 when there is no previous value, NULL when it is 0."""
    x, prev = col_of(current), col_of(previous)
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(x - prev, prev) * 100)


def size_in_units(length, unit_bytes: int, decimals: int = 2) -> Column:
    """Bytes in units of ``unit_bytes`` (1024 for KB), halves rounded away from zero."""
    return F.round(col_of(length) / F.lit(float(unit_bytes)), decimals)
