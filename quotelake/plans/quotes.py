"""Named queries over the raw quote layer: bars, indicators, coverage, filters and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.keys import key_of
from quotelake.operators import approx, coverage, filters, quality, signals
from quotelake.operators.bars import daily_bars as roll_up_daily, interval_bars as roll_up_intervals
from quotelake.operators.indicators import add_indicators, refine
from quotelake.plans import defaults
from quotelake.session import stored
from quotelake.sources import raw_layer
from quotelake.sources.tables import Tables


def raw_rows(spark: SparkSession, root: str, clean_prices: bool = True, **bounds) -> DataFrame:
    """Current rows of both raw writers on the exchange clock (see ``unify_raw``)."""
    t = Tables(spark, root)
    return raw_layer.unify_raw(t.landed_quotes, t.extract_quotes, clean_prices, index=t.stored_index(), **bounds)


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars over the whole raw layer (shared by the bar-based queries)."""
    return roll_up_daily(raw_rows(spark, root))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per ticker and trading day over the whole raw layer."""
    return bars(spark, root)


def bar_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with moving averages, previous mean close, change and days since start."""
    return add_indicators(bars(spark, root)).select(
        "ticker", "data_negociacao", "preco_medio_ajustado", "media_movel_7d", "media_movel_21d",
        "preco_dia_anterior", "variacao_diaria_pct", "dias_desde_inicio", "ano", "mes")


def trend_signals(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a ticker's 7-session average crosses its 21-session average."""
    return signals.trend_signals(add_indicators(bars(spark, root)))


def ticker_risk_report(spark: SparkSession, root: str, index: str = defaults.INDEX) -> DataFrame:
    """Per ticker: volatility, worst drawdown and beta against the index."""
    return signals.ticker_risk(add_indicators(bars(spark, root)), index)


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: what following its crossing averages would have earned, against holding the share."""
    days = stored(add_indicators(bars(spark, root)), "indicators")
    return signals.crossover_backtest(days, signals.trend_signals(days))


def market_breadth(spark: SparkSession, root: str, index: str = defaults.INDEX) -> DataFrame:
    """Per trading day: tickers rising, falling and above their long average, beside the index."""
    return signals.market_breadth(add_indicators(bars(spark, root)), index)


def interval_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars per ticker."""
    return roll_up_intervals(stored(bars(spark, root), "daily-bars"))


def refined_view(spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """The refined table as a lazy DataFrame, without writing it."""
    return refine(bars(spark, root), as_of)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows read and refined rows (distinct ticker-days) they make."""
    return coverage.layer_row_counts(raw_rows(spark, root))


def rows_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per ticker."""
    return coverage.rows_per_ticker(raw_rows(spark, root))


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers present in the raw layer, exact text."""
    return coverage.distinct_tickers(raw_rows(spark, root))


def distinct_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Trading days of each ticker with their raw rows."""
    return coverage.distinct_trading_days(raw_rows(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, sorted ticker list and earliest and latest bar time, in one row."""
    return coverage.dataset_summary(raw_rows(spark, root))


def ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: raw rows, objects, trading days, first and last day."""
    return coverage.ticker_coverage(raw_rows(spark, root))


def head_tail_per_ticker(spark: SparkSession, root: str, n: int = defaults.HEAD_TAIL_ROWS) -> DataFrame:
    """The first and last n daily bars of every ticker."""
    return coverage.head_tail(bars(spark, root), n)


def raw_object_key(spark: SparkSession, root: str) -> DataFrame:
    """Canonical object key of every ticker-day, with its rows and stored keys."""
    return coverage.raw_object_keys(raw_rows(spark, root))


def date_range_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, its first and last trading day as the backfill report labels them."""
    return coverage.date_range_labels(raw_rows(spark, root))


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sessions missing inside each ticker's history (days other tickers traded)."""
    return coverage.session_gaps(raw_rows(spark, root))


def scan_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """Backfill raw layer as it stands: the latest landing of each object key."""
    t = Tables(spark, root)
    return raw_layer.scan_raw_layer(t.landed_quotes, t.stored_index())


def unify_raw_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Both writers' rows on one wall-clock schema with writer and trading day."""
    return raw_rows(spark, root)


def filter_period(spark: SparkSession, root: str, period: str = defaults.PERIOD,
                  as_of: dt.date = defaults.AS_OF_DAY) -> DataFrame:
    """Raw rows in a trailing period (Nd, months, years, ytd, max) ending on as_of."""
    kind = filters.parse_period(period)
    first = None
    if kind[0] == "months":
        first = _months_before(as_of, kind[1])
    elif kind[0] == "ytd":
        first = dt.date(as_of.year, 1, 1)
    rows = raw_rows(spark, root, first_day=first, end_day=as_of + dt.timedelta(days=1))
    return filters.filter_period(rows, period, as_of)


def _months_before(day: dt.date, months: int) -> dt.date:
    """A day no later than the start of the ``months`` period ending on ``day``; only a scan bound."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, 1)


def filter_date_range(spark: SparkSession, root: str, start: dt.date = defaults.RANGE_START,
                      end: dt.date = defaults.RANGE_END) -> DataFrame:
    """Raw rows with start <= trading day < end."""
    filters.check_date_range(start, end)
    return filters.filter_date_range(raw_rows(spark, root, first_day=start, end_day=end), start, end)


def filter_trading_day(spark: SparkSession, root: str, day: dt.date = defaults.TRADING_DAY) -> DataFrame:
    """Raw rows of one trading day from both writers."""
    rows = raw_rows(spark, root, first_day=day, end_day=day + dt.timedelta(days=1))
    return filters.filter_trading_day(rows, day)


def duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current backfill rows occurring more than once, with their copies."""
    rows = raw_layer.current_landings(Tables(spark, root).landed_quotes).select(
        "ticker", "data", "abertura", "maxima", "minima", "fechamento", "volume", "file_key",
        "landed_at")
    return quality.duplicate_rows(rows)


def cross_writer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days stored by both writers, with each writer's rows and volume."""
    return quality.cross_writer_overlap(raw_rows(spark, root)).select(
        "ticker", "trading_day", "rows_a", "rows_b", "volume_a", "volume_b")


def trading_day_shift_check(spark: SparkSession, root: str) -> DataFrame:
    """Extractor bars whose UTC date differs from their exchange trading day."""
    return quality.trading_day_shift(Tables(spark, root).extract_quotes)


def superseded_landings(spark: SparkSession, root: str) -> DataFrame:
    """Object keys landed more than once, with the rows the overwrite replaced."""
    return quality.superseded_landings(Tables(spark, root).landed_quotes)


def late_landings(spark: SparkSession, root: str,
                  threshold_days: int = defaults.LATE_THRESHOLD_DAYS) -> DataFrame:
    """Landings that arrived more than threshold_days after the date in their key."""
    return quality.late_landings(Tables(spark, root).landed_quotes, threshold_days)


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Manifest record counts against rows stored under each key, both ways."""
    t = Tables(spark, root)
    manifest = t.file_manifest.select(key_of("path").alias("file_key"), "records")
    return quality.manifest_reconciliation(manifest, t.landed_quotes)


def approx_distinct_ticker_days(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ticker-days and exact rows per month."""
    return approx.approx_distinct_ticker_days(raw_rows(spark, root))


def approx_change_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each ticker's daily change, first days and NULLs excluded."""
    changes = add_indicators(bars(spark, root)).where(F.col("dias_desde_inicio") != 0)
    return approx.approx_quantiles(changes, ["ticker"], "variacao_diaria_pct",
                                   [0.25, 0.5, 0.75], ["p25", "p50", "p75"], "n")
