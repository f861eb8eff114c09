"""Time expressions: exchange wall clock, trading days and durations.

All of them are built-in Spark expressions and none depends on the session time
zone, so a job gives the same days on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of the exchange clock (no daylight saving).
EXCHANGE_OFFSET = "-03:00"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant_to_exchange_clock(instant) -> Column:
    """Wall-clock time at the exchange (timestamp_ntz) of a zoned instant."""
    return F.convert_timezone(None, F.lit(EXCHANGE_OFFSET), col_of(instant))


def instant_to_utc_clock(instant) -> Column:
    """UTC wall-clock time (timestamp_ntz) of a zoned instant."""
    return F.convert_timezone(None, F.lit("UTC"), col_of(instant))


def exchange_day(instant) -> Column:
    """Trading day of a zoned instant: its date on the exchange clock."""
    return F.to_date(instant_to_exchange_clock(instant))


def utc_day(instant) -> Column:
    return F.to_date(instant_to_utc_clock(instant))


def truncate_to_millis(wall_clock) -> Column:
    """Cut a timestamp_ntz to whole milliseconds without a time-zone round trip."""
    c = col_of(wall_clock)
    micros_in_second = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return c - F.make_dt_interval(secs=(micros_in_second % 1000).cast("decimal(18,6)") / 1_000_000)


def wall_clock_of_text(text) -> Column:
    """The wall-clock time written in a zoned text such as ``2024-03-04 22:30:00-03:00``.

    The zone suffix is dropped, not applied: casting an offset string to
    timestamp_ntz keeps the local time as written.
    """
    return col_of(text).try_cast("timestamp_ntz")


def instant_of_text(text) -> Column:
    """The instant a zoned text denotes."""
    return col_of(text).try_cast("timestamp")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with microseconds; negative when end is earlier."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / F.lit(1_000_000.0)


def run_duration(started_on="started_on", completed_on="completed_on", state="state",
                 as_of: dt.datetime | None = None) -> Column:
    """Run length in seconds; a run still ``RUNNING`` is measured up to ``as_of``."""
    finished = seconds_between(started_on, completed_on)
    if as_of is None:
        return F.when(col_of(completed_on).isNotNull(), finished)
    running = seconds_between(started_on, instant_literal(as_of))
    return (F.when(col_of(completed_on).isNotNull(), finished)
            .when(col_of(state) == F.lit("RUNNING"), running))


def instant_literal(value: dt.datetime) -> Column:
    """A zoned timestamp literal; naive datetimes are taken as UTC."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def wall_clock_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal of a naive wall-clock time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_epoch_micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_date_of(value: dt.datetime) -> dt.date:
    if value.tzinfo is None:
        return value.date()
    return value.astimezone(dt.timezone.utc).date()


def hour_start(instant) -> Column:
    """Start of the UTC hour holding an instant, whatever the session zone."""
    seconds = F.unix_seconds(col_of(instant))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def epoch_millis_to_instant(millis) -> Column:
    return F.timestamp_millis(col_of(millis))


def utc_text(instant, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant formatted on the UTC clock."""
    return F.date_format(instant_to_utc_clock(instant), pattern)


def iso_day(day) -> Column:
    return F.date_format(col_of(day), "yyyy-MM-dd")


def month_number(day) -> Column:
    """Year and month of a day as one number that sorts by time: 202403 for March 2024."""
    return F.year(col_of(day)) * 100 + F.month(col_of(day))
