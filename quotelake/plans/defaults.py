"""Default parameters of the named queries.

Queries that depend on the clock take ``as_of`` instead of reading the time, so
a rerun gives the same answer. The defaults sit just after the last trading day
the lake holds.
"""

import datetime as dt

# Instant the clock-dependent reports are evaluated at.
AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Start of the stretch of landings whose changes are listed; it ends at AS_OF.
CHANGES_SINCE = dt.datetime(2024, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Last trading day the period filters and jobs run up to (inclusive).
AS_OF_DAY = dt.date(2024, 12, 31)
# Trailing period of the ingest and backfill jobs.
PERIOD = "1mo"
# Rows per ticker shown by the head and tail report.
HEAD_TAIL_ROWS = 3
# Ticker of the index that betas are measured against.
INDEX = "QZIX"
# Objects per layer shown by the first and last files report.
TOP_FILES = 10
# Landing lag above which a landing counts as late, in days.
LATE_THRESHOLD_DAYS = 2
# Bucket that the arrival function watches.
BUCKET = "quotes-lake-sandbox"
# Monitoring defaults: the arrival function, the refinement log group.
FUNCTION_NAME = "quotes-arrival-trigger"
LOG_GROUP = "/jobs/quotes-refine/output"
LOG_STREAMS = 5
LOG_LINES = 10
LATEST_RUNS = 3
REFINE_JOB = "quotes-refine-job"
# Explicit range of the date-range filter: the last quarter of 2024.
RANGE_START = dt.date(2024, 10, 1)
RANGE_END = dt.date(2025, 1, 1)
# Day of the single-day filter.
TRADING_DAY = dt.date(2024, 3, 4)
