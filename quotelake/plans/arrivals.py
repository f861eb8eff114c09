"""Named queries over object-created notifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import arrivals
from quotelake.plans import defaults
from quotelake.sources.tables import Tables


def handle_arrival_notices(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """A receipt per notice: 500 when undecodable or empty, else a 200 row per accepted record."""
    return arrivals.handle_notices(Tables(spark, root).arrival_notices, as_of)


def arrival_requests_by_date(spark: SparkSession, root: str,
                             as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    receipts = arrivals.handle_notices(Tables(spark, root).arrival_notices, as_of, keep=("received_at",))
    return arrivals.requests_by_date(receipts)
