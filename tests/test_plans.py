"""Physical plan shape of the main queries: no Python, few exchanges, pushed filters, group limits."""
from quotelake.plans import quotes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(plan: str) -> list[str]:
    """Scans of the tables; the small list of keys landed again is left out."""
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "_latest" not in line]


def test_day_filter_reaches_both_scans(spark, sf0001):
    plan = plan_of(quotes.filter_trading_day(spark, sf0001))
    bounded = [s for s in scan_lines(plan) if "GreaterThanOrEqual(data," in s and "LessThan(data," in s]
    assert len(bounded) == 2, plan  # backfill rows (wall clock) and extractor rows (instant)


def test_head_tail_computes_bars_once(spark, sf0001):
    plan = plan_of(quotes.head_tail_per_ticker(spark, sf0001))
    assert len(scan_lines(plan)) == 2  # backfill rows and extractor rows, once each


def test_scans_read_only_needed_columns(spark, sf0001):
    schemas = sorted(s.split("ReadSchema: ")[1] for s in scan_lines(plan_of(quotes.rows_per_ticker(spark, sf0001))))
    assert schemas == ["struct<ticker:string,file_key:string,landed_at:timestamp>",
                       "struct<ticker:string>"]
