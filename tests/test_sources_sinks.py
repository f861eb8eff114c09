"""Vendor-frame normalization, stacking, partitioned scans, compatible Parquet and reports."""

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from quotelake.operators.arrivals import handle_notices, replies
from quotelake.operators.storage import compression_report

VENDOR_FRAME = "Date string, Open double, High double, Low double, Close double, Volume long, Dividends double, `Stock Splits` double"


def scratch():
    return tempfile.mkdtemp(prefix="quotelake-test-")


def test_compression_report_sizes(spark):
    rows = spark.createDataFrame([("k1", "A", 1, 2), ("k2", "A", 10, 20), ("k3", "B", 3, 4), ("unlisted", "B", 5, 6)],
                                 "file_key string, ticker string, x int, y int")
    objects = spark.createDataFrame([("k1", 100), ("k2", 50), ("k3", 7)], "file_key string, length long")
    out = {r.ticker: r for r in compression_report(rows, objects, ["ticker", "x", "y"]).collect()}
    header = len("ticker,x,y") + 1
    assert out["A"].csv_bytes == header + len("A,1,2\n") + len("A,10,20\n")
    assert out["A"].parquet_bytes == 150 and out["A"].objects == 2
    assert out["B"].saving_pct == round((1 - 7 / (header + len("B,3,4\n"))) * 100, 2)


def test_replies_are_valid_json(spark):
    # Notification payloads below are made up for the test.
    key = 'raw/date=2024-03-04/"Ação"\\\\.parquet'
    notices = spark.createDataFrame(
        [(1, json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": key}}}]})),
         (2, "not json")], "notice_id long, payload string")
    receipts = handle_notices(notices, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    out = {r.notice_id: r for r in replies(receipts).collect()}
    ok, failed = json.loads(out[1].body), json.loads(out[2].body)
    assert out[1].status_code == 200 and ok["jobRunId"] and ok["file"] == out[1].file == key
    assert ok["date"] == out[1].date == "2024-03-04" and ok["message"] == out[1].message
    assert out[2].status_code == 500 and set(failed) == {"message", "error"} and out[2].file is None
