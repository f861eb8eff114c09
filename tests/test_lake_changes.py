"""Shared raw folders, published versions, content proofs and adjusted prices, on hand-made rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators.arrivals import handle_notices
from quotelake.plans import compaction, reconcile, upsert, vendor_csv
from quotelake.schemas import LANDED_QUOTES
from quotelake.sources.raw_layer import unify_raw

UTC = dt.timezone.utc
KEY = "raw/date=2024-03-04/T_2024-03-04.parquet"


def landed(ticker, time, close=1.0, key=KEY, at=dt.datetime(2024, 4, 1, tzinfo=UTC)):
    return (ticker, time, close, close, close, close, 5, key, at)


def extracted(ticker, time, close=1.0, symbol=None, key=KEY):
    return (time, close, close, close, close, 5, ticker, symbol, key)


def test_reconciling_twice_finds_nothing_missing(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 3, n)
    rows = lambda values: spark.createDataFrame(values, LANDED_QUOTES)
    vendor = rows([landed("A", day(4)), landed("A", day(4)), landed("A", day(5), float("nan")), landed("A", day(6), 2.0), landed("", day(7))])
    layer = rows([landed("A", day(4)), landed("A", day(5), None), landed("A", day(6), 3.0), landed("Z", day(7))])
    verdicts = lambda: {(r.ticker, r.trading_day.day): (r.vendor_bars, r.stored_bars, r.matched, r.verdict)
                        for r in reconcile.reconcile(spark, vendor, layer, str(tmp_path)).collect()}
    first = {("A", 4): (2, 1, 1, "repeated"), ("A", 5): (1, 1, 1, "equal"), ("A", 6): (1, 1, 0, "different"), ("", 7): (1, 0, 0, "missing")}
    assert verdicts() == first
    assert verdicts() == first | {("", 7): (1, 1, 1, "equal")}


def test_landed_objects_are_opened_once(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 3, n)
    current = spark.createDataFrame([landed("A", day(4), 9.0), landed("C", day(4), 9.0)], LANDED_QUOTES)

    def upsert_rows(*rows):
        batch = spark.createDataFrame(rows, LANDED_QUOTES).select(*upsert.RAW_COLUMNS, F.to_date("data").alias("trading_day"))
        landing = upsert.land_batch(spark, batch, str(tmp_path), dt.datetime(2024, 4, 1), "5d")
        return upsert.upserted_layer(spark, current, str(tmp_path), landing)

    found = lambda layer: sorted((r.ticker, r.data.day, r.fechamento, r.origin) for r in layer.collect())
    first = upsert_rows(landed("A", day(4), 1.0), landed("B", day(4), 1.0), landed("B", day(5), 1.0))
    second = upsert_rows(landed("A", day(4), 2.0))
    kept = [("B", 4, 1.0, "batch"), ("B", 5, 1.0, "batch"), ("C", 4, 9.0, "layer")]
    assert found(second) == [("A", 4, 2.0, "batch"), *kept]
    assert not [f for f in second.inputFiles() if f"{tmp_path}/raw/" in f]
    assert found(first) == [("A", 4, 1.0, "batch"), *kept]  # though its object of A has been replaced


def test_compaction_takes_back_tickers_that_are_active_again(spark, tmp_path):
    at = lambda month: dt.datetime(2024, month, 1, tzinfo=UTC)
    key = lambda t, d: f"raw/date=2024-03-0{d}/{t}.parquet"
    rows = [landed(t, dt.datetime(2024, 3, d), key=key(t, d), at=at(4)) for t, d in (("A", 4), ("A", 5), ("B", 5))]
    later = [*rows, landed("A", dt.datetime(2024, 3, 6), key=key("A", 6), at=at(8))]
    for stored, now, merged in ((rows, at(6), 3), (later, at(8), 1)):
        found = compaction.compact_layer(spark, spark.createDataFrame(stored, LANDED_QUOTES), str(tmp_path), now)
        assert found.count() == len(stored) and found.where("merged").count() == merged


def test_only_whole_json_is_accepted(spark):
    """Notifications made up for the test."""
    good = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/date=2024-03-04/x.parquet"}}}]}'
    payloads = [good, f" {good}\n", good + "]", good + "] junk", good + "junk", good[:-1], good.replace('"b"', "NaN"), good.replace('"', "'"), "", "[]", "{}", f"[{good}]",
                good + ',{"a":1}', good.replace('"b"', '"] x"'), good + '],["']
    notices = spark.createDataFrame(list(enumerate(payloads)), "notice_id long, payload string")
    found = {r.notice_id: r.status_code for r in handle_notices(notices, dt.datetime(2025, 1, 1)).collect()}
    assert {i for i, status in found.items() if status == 200} == {0, 1, 13} and len(found) == len(payloads)


def test_csv_files_without_a_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "AB 3.csv").write_text("2024-03-04 00:00:00-03:00,1,2,0.5,1.5,10\n2024-03-05 00:00:00-03:00,,2,0.5,1.5,10\n")
    (tmp_path / "in" / "BAD.csv").write_text("2024-03-04 00:00:00-03:00,1,2,0.5,1.5,ten\n")
    found = {r.simbolo.replace("%20", " "): (r.status, r.landed) for r in vendor_csv.load_vendor_csv(spark, str(tmp_path / "in"), f"{tmp_path}/out", header=False).collect()}
    assert found == {"AB 3": ("SUCCESS", 2), "BAD": ("FAILED", 0)}
    (tmp_path / "seven").mkdir()
    (tmp_path / "seven" / "A.csv").write_text("2024-03-04 00:00:00-03:00,1,2,0.5,1.5,10,0\n")
    with pytest.raises(ValueError, match="expected 6"):
        vendor_csv.load_vendor_csv(spark, str(tmp_path / "seven"), f"{tmp_path}/out", header=False)
