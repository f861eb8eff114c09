"""Streams that keep an index, coverage and alerts current, on hand-made arrivals with stops between them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.plans import quotes
from quotelake.schemas import EXTRACT_QUOTES, INVOCATION_METRICS, LANDED_QUOTES
from quotelake.streaming.coverage import run_ticker_coverage
from quotelake.streaming.landing_index import run_landing_index
from quotelake.streaming.silence import run_silence_alerts
from tests.compare import assert_same_rows, rows_of_spark

UTC = dt.timezone.utc


def arrive(spark, source, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)


def landed(ticker, day, key, at):
    return (ticker, dt.datetime(2024, 3, day), 1.0, 1.0, 1.0, 1.0, 5, key, dt.datetime(2024, 4, at, tzinfo=UTC))


def test_index_knows_current_landings_in_any_order(spark, tmp_path):
    """A landing split over batches, an older one after a newer one, and keys without a date."""
    source, index, checkpoint = (f"{tmp_path}/{n}" for n in ("source", "landing_index.parquet", "checkpoint"))
    a, b = "raw/date=2024-03-04/A.parquet", "raw/b.parquet"
    batches = [[landed("A", 4, a, 2), landed("A", 4, a, 2), landed("B", 5, b, 1)], [landed("Z", 6, a, 2)],
               [landed("Q", 1, a, 1), landed("", 7, b, 3)]]
    for rows in batches:
        arrive(spark, source, rows, LANDED_QUOTES)
        found = run_landing_index(spark, source, index, checkpoint)
    at = lambda day: dt.datetime(2024, 4, day)
    day = lambda n: dt.datetime(2024, 3, n)
    utc = found.withColumn("landed_at", F.convert_timezone(None, F.lit("UTC"), "landed_at"))
    assert sorted(tuple(r) for r in utc.collect()) == [
        (b, at(3), 1, [""], day(7), day(7), 2), (a, at(2), 3, ["A", "Z"], day(4), day(6), 2)]
    # Queries over a folder with an index read the same rows as without it.
    rows = spark.read.schema(LANDED_QUOTES).parquet(source)
    for root in (str(tmp_path), f"{tmp_path}/plain"):
        rows.write.parquet(f"{root}/landed_quotes.parquet")
        spark.createDataFrame([], EXTRACT_QUOTES).write.parquet(f"{root}/extract_quotes.parquet")
    for query in (quotes.scan_raw_layer, quotes.daily_bars):
        assert_same_rows(rows_of_spark(query(spark, str(tmp_path))), rows_of_spark(query(spark, f"{tmp_path}/plain")))
    assert quotes.scan_raw_layer(spark, str(tmp_path)).count() == found.agg(F.sum("records")).first()[0] == 4


def test_coverage_grows_with_each_batch(spark, tmp_path):
    source, state, checkpoint = (f"{tmp_path}/{n}" for n in ("source", "state", "checkpoint"))
    first = dt.datetime(2020, 1, 1)
    rows = [("T", first + dt.timedelta(days=i % 2000), 1.0, 1.0, 1.0, 1.0, 1, f"k{i % 3000}", dt.datetime(2024, 1, 1, tzinfo=UTC)) for i in range(6000)]
    for part in (rows[:2500], rows[2500:], rows[:100] + [("U", first, None, None, None, None, None, "k", None)]):
        arrive(spark, source, part, LANDED_QUOTES)
        found = {r.ticker: r for r in run_ticker_coverage(spark, source, state, checkpoint).collect()}
    assert (found["T"].records, found["T"].first_day, found["T"].last_day) == (6100, first.date(), (first + dt.timedelta(days=1999)).date())
    assert found["T"].days == pytest.approx(2000, rel=0.05) and found["T"].files == pytest.approx(3000, rel=0.05)
    assert tuple(found["U"]) == ("U", 1, 1, 1, first.date(), first.date())


def test_each_silence_gives_one_alert(spark, tmp_path):
    """Silences that end, go on, or span stops; an invocation exactly at the alert's time; repeated and zero datapoints."""
    source, alerts, checkpoint = (f"{tmp_path}/{n}" for n in ("source", "alerts", "checkpoint"))
    at = lambda hour: dt.datetime(2024, 3, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
    batches = [[("f", at(0), 1.0), ("f", at(0), 1.0), ("f", at(10), 2.0), ("g", at(1), 3.0), ("idle", at(2), 0.0)],
               [("f", at(34), 1.0), ("other", at(30), 0.0), ("g", at(24.5), float("nan"))],
               [("other", at(57), 0.0)], [("other", at(58), 0.0)], [("f", at(58), 1.0), ("g", at(200), 1.0), ("g", at(223), 1.0)]]
    count = []
    for rows in batches:
        arrive(spark, source, rows, INVOCATION_METRICS)
        found = run_silence_alerts(spark, source, alerts, checkpoint)
        count.append(found.count())
    hours = lambda c: ((F.unix_seconds(c) - int(at(0).timestamp())) / 3600).alias(c)
    got = sorted(tuple(r) for r in found.select("function_name", hours("silent_since"), hours("alerted_at")).collect())
    assert got == [("f", 10, 34), ("f", 34, 58), ("f", 58, 82), ("g", 1, 25)]
    assert count == [0, 2, 2, 3, 4]
