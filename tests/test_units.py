"""Hand-computed cases for the bar, indicator, key and arrival rules."""

import datetime as dt
import math

import pytest

from quotelake.functions.keys import date_from_key, decoded, partition_path
from quotelake.operators.arrivals import handle_notices
from quotelake.sources.raw_layer import extract_rows, unify_raw
from quotelake.schemas import EXTRACT_QUOTES, LANDED_QUOTES

RAW = "ticker string, data timestamp_ntz, abertura double, maxima double, minima double, fechamento double, volume long, trading_day date"
AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def raw_rows(spark, rows):
    out = []
    for r in rows:
        ticker, when, o, h, lo, c, v = r
        out.append((ticker, when, o, h, lo, c, v, when.date()))
    return spark.createDataFrame(out, RAW)


def day_closes(spark, closes, start=dt.date(2026, 1, 5), step=1):
    rows = []
    for i, c in enumerate(closes):
        d = start + dt.timedelta(days=i * step)
        rows.append(("IDX", dt.datetime(d.year, d.month, d.day), c, c, c, c, 1))
    return raw_rows(spark, rows)


def test_late_evening_extract_bar_keeps_exchange_day(spark):
    instant = dt.datetime(2024, 3, 5, 1, 30, tzinfo=dt.timezone.utc)  # 22:30 at UTC-03:00
    extract = spark.createDataFrame(
        [(instant, 1.0, 1.0, 1.0, float("nan"), 5, "007", "007.SA", "raw/date=2024-03-04/007_2024-03-04.parquet")],
        EXTRACT_QUOTES)
    landed = spark.createDataFrame([], LANDED_QUOTES)
    row = unify_raw(landed, extract).collect()[0]
    assert row.trading_day == dt.date(2024, 3, 4)
    assert row.data == dt.datetime(2024, 3, 4, 22, 30)
    assert row.fechamento is None and row.ticker == "007" and row.writer == "A"
    assert math.isnan(extract_rows(extract, clean_prices=False).collect()[0].fechamento)


def test_latest_landing_only(spark):
    key = "raw/date=2024-03-04/A_2024-03-04.parquet"
    old, new = dt.datetime(2024, 3, 5, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 9, 1, tzinfo=dt.timezone.utc)
    rows = [("A", dt.datetime(2024, 3, 4), 1.0, 1.0, 1.0, 1.0, 10, key, old),
            ("A", dt.datetime(2024, 3, 4), 2.0, 2.0, 2.0, 2.0, 20, key, new),
            ("A", dt.datetime(2024, 3, 4), 2.0, 2.0, 2.0, 2.0, 20, key, new)]
    landed = spark.createDataFrame(rows, LANDED_QUOTES)
    out = unify_raw(landed, spark.createDataFrame([], EXTRACT_QUOTES)).collect()
    assert [r.volume for r in out] == [20, 20]


@pytest.mark.parametrize("key,want", [
    ("raw/date=2024-03-04/A.parquet", dt.date(2024, 3, 4)),
    ("raw/update=7/A.parquet", None),
    ("raw/update=7/date=2024-03-04/A.parquet", dt.date(2024, 3, 4)),
    ("raw/date=2024-02-30/A.parquet", None),
    ("raw/date=24-3-4/A.parquet", None),
    ("raw/A.parquet", None),
])
def test_date_from_key(spark, key, want):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(date_from_key("k")).collect()[0][0] == want


def test_encoded_key_decodes_before_date(spark):
    df = spark.createDataFrame([("raw/date%3D2024-03-04/A.parquet",)], "k string")
    assert df.select(date_from_key(decoded("k"))).collect()[0][0] == dt.date(2024, 3, 4)
    assert df.select(partition_path("k")).collect()[0][0] is None


def test_partition_path_keeps_order(spark):
    df = spark.createDataFrame([("refined/ano=2024/mes=3/ticker=007/part-0.parquet",)], "k string")
    assert df.select(partition_path("k")).collect()[0][0] == "ano=2024/mes=3/ticker=007"


def test_arrival_events(spark):
    # Notification payloads below are made up for the test.
    two = ('{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/date=2024-03-04/A_2024-03-04.parquet"}}},'
           '{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/update=7/B.parquet"}}},'
           '{"s3":{"bucket":{"name":"b"},"object":{"key":"snapshots/x.csv"}}}]}')
    notices = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 5), two), (2, dt.datetime(2024, 3, 5), '{"Records":[]}'),
         (3, dt.datetime(2024, 3, 5), '{"Records":[{"s3":'), (4, dt.datetime(2024, 3, 5), '{"Event":"Test"}')],
        "notice_id long, received_at timestamp, payload string")
    out = sorted(handle_notices(notices, AS_OF).collect(), key=lambda r: (r.notice_id, r.record_index or 0))
    assert [(r.notice_id, r.record_index, r.status_code) for r in out] == [
        (1, 0, 200), (1, 1, 200), (2, None, 500), (3, None, 500), (4, None, 500)]
    assert out[0].partition_date == dt.date(2024, 3, 4)
    assert out[1].partition_date == dt.date(2025, 1, 1)


def test_session_gaps(spark):
    from quotelake.operators.coverage import session_gaps

    def bar(t, d):
        return (t, dt.datetime(2026, 1, d), 1.0, 1.0, 1.0, 1.0, 1)

    rows = [bar("B", d) for d in (5, 6, 7, 8, 9, 12)] + [bar("A", d) for d in (5, 6, 9, 12)]
    out = session_gaps(raw_rows(spark, rows)).collect()
    assert [(r.ticker, r.previous_day.day, r.gap_start.day, r.gap_end.day, r.next_day.day, r.missing_sessions)
            for r in out] == [("A", 6, 7, 8, 9, 2)]


def test_invocation_total_flags_silence(spark):
    from quotelake.operators.monitoring import invocation_total

    hourly = spark.createDataFrame([(dt.datetime(2024, 1, 1, h), 0.0) for h in range(24)],
                                   "hour_start timestamp, invocations double")
    assert invocation_total(hourly).first() == (0.0, True)
    busy = hourly.union(spark.createDataFrame([(dt.datetime(2024, 1, 2), 3.0)], hourly.schema))
    assert invocation_total(busy).first() == (3.0, False)


def test_latest_landing_of_many_rewritten_keys(spark):
    from quotelake.sources.raw_layer import current_landings

    old, new = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 6, tzinfo=dt.timezone.utc)
    rows = [("A", dt.datetime(2024, 3, 4), float(t is new), 1.0, 1.0, 1.0, i, f"raw/{i}.parquet", t)
            for i in range(3000) for t in ((old, new) if i % 2 else (old,))]
    kept = current_landings(spark.createDataFrame(rows, LANDED_QUOTES)).collect()
    assert sorted((r.volume, r.abertura) for r in kept) == [(i, float(i % 2)) for i in range(3000)]


def test_notices_are_read_strictly_and_record_by_record(spark):
    # Notification payloads below are made up for the test.
    record = '{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/date=2024-03-04/A.parquet"}}}'
    payloads = [f'{{"Records":[{record}]}} x', f'{{"Records":[{record}]}}'.replace('"', "'"), f'{{"Records":[5,{record}]}}', '{"Records":[]}', "", None]
    notices = spark.createDataFrame(list(enumerate(payloads)), "notice_id int, payload string")
    receipts = handle_notices(notices, AS_OF)
    assert sorted((r.notice_id, r.status_code, r.record_index) for r in receipts.collect() if r.notice_id == 2) == [(2, 200, 1)]
    assert sorted((r.notice_id, r.status_code) for r in receipts.collect() if r.notice_id != 2) == [(i, 500) for i in (0, 1, 3, 4, 5)]


def test_requests_count_objects_without_bucket_names(spark):
    from quotelake.operators.arrivals import requests_by_date

    # Notification payloads below are made up for the test.
    no_bucket = '{"Records":[{"s3":{"object":{"key":"raw/date=2024-03-04/A.parquet"}}}]}'
    with_bucket = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/date=2024-03-04/A.parquet"}}}]}'
    notices = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 5), no_bucket), (2, dt.datetime(2024, 3, 6), with_bucket)],
        "notice_id long, received_at timestamp, payload string")
    out = requests_by_date(handle_notices(notices, AS_OF, keep=("received_at",))).collect()
    assert [(r.notices, r.records, r.objects) for r in out] == [(2, 2, 2)]
