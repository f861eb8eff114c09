"""Write steps of the jobs: partitioned layers, catalog, snapshots, manifests, reruns."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from quotelake.plans import compaction, vendor_csv
from quotelake.sources.raw_layer import unify_raw
from quotelake.sources.tables import Tables
from tests.compare import assert_same_rows, rows_of_spark


def scratch() -> str:
    return tempfile.mkdtemp(prefix="quotelake-test-")


def test_compaction_leaves_fewer_files(spark, odd):
    out = scratch()
    landed = Tables(spark, odd).landed_quotes
    late = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    first = rows_of_spark(compaction.compact_layer(spark, landed, out, late))
    report = spark.read.parquet(f"{out}/report").where("date IS NOT NULL")
    totals = report.agg(F.sum("files_before").alias("before"), F.sum("files_after").alias("after")).first()
    assert totals.after < totals.before and report.where("files_after > files_before").isEmpty()
    assert_same_rows(rows_of_spark(compaction.compact_layer(spark, landed, out, late)), first)


def test_csv_load_is_strict_and_keeps_symbols(spark):
    # Bars below are made up for the test.
    source, out = os.path.join(scratch(), "csv"), scratch()
    good = ("2024-03-04 22:30:00-03:00", "1.5", "", "1e1", "2", "10", "0", "0")
    symbols = ["", " a ", 'say "x"', "two\nlines", "back\\slash"]
    bad = {"volume text": (5, "1.5"), "no volume": (5, ""), "price text": (1, "NaN"), "time": (0, "2024-13-04 00:00:00-03:00"),
           "no zone": (0, "2024-03-04 00:00:00"), "overflow": (5, "9" * 20)}
    rows = [(s, *good) for s in symbols]
    for name, (at, text) in bad.items():
        rows += [(name, *good), (name, *good[:at], text, *good[at + 1:])]
    names = "simbolo bar_time open_price high_price low_price close_price volume dividends stock_splits".split()
    spark.createDataFrame(rows, names).write.options(**vendor_csv.CSV_FORMAT).option("quoteAll", True).csv(source)
    got = {r.simbolo: r for r in vendor_csv.load_vendor_csv(spark, source, out).collect()}
    assert set(got) == {*symbols, *bad}
    assert all(got[s].status == "SUCCESS" and got[s].landed == 1 and got[s].first_day == dt.date(2024, 3, 4) for s in symbols)
    assert all((got[b].status, got[b].bars, got[b].failed_bars, got[b].landed) == ("FAILED", 2, 1, 0) for b in bad)
    assert spark.read.parquet(f"{out}/bars").count() == len(symbols) and spark.read.parquet(f"{out}/failed").count() == len(bad)
