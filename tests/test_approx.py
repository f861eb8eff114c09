"""Approximate queries stay inside their stated error bounds against exact answers."""

import math
from collections import defaultdict

from quotelake.plans import operations, quotes
from quotelake.plans.defaults import AS_OF


def _within_rank(values, got, q):
    ordered = sorted(values)
    n = len(ordered)
    slack = max(1, math.ceil(0.01 * n))
    target = q * n
    ranks = [i for i, v in enumerate(ordered) if v == got]
    return ranks and any(abs(r - target) <= slack + 1 for r in ranks)


def test_change_quartiles(spark, sf001):
    exact = defaultdict(list)
    for r in quotes.bar_indicators(spark, sf001).collect():
        if r.dias_desde_inicio != 0 and r.variacao_diaria_pct is not None:
            exact[r.ticker].append(r.variacao_diaria_pct)
    out = quotes.approx_change_quantiles(spark, sf001).collect()
    assert {r.ticker for r in out} == set(exact)
    for r in out:
        assert r.n == len(exact[r.ticker])
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _within_rank(exact[r.ticker], v, q), (r.ticker, q, v)


def test_distinct_ticker_days(spark, sf001):
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in quotes.raw_rows(spark, sf001).select("ticker", "trading_day").collect():
        key = (r.trading_day.year, r.trading_day.month)
        exact[key].add((r.ticker, r.trading_day))
        rows[key] += 1
    out = quotes.approx_distinct_ticker_days(spark, sf001).collect()
    assert {(r.ano, r.mes) for r in out} == set(exact)
    for r in out:
        want = len(exact[(r.ano, r.mes)])
        assert abs(r.ticker_days - want) <= 0.05 * want
        assert r.rows == rows[(r.ano, r.mes)]


def test_run_duration_quantiles(spark, sf001):
    exact = defaultdict(list)
    for r in operations.run_durations(spark, sf001, AS_OF).collect():
        if r.duration_s is not None:
            exact[(r.job, r.state)].append(r.duration_s)
    out = operations.approx_run_duration_quantiles(spark, sf001).collect()
    assert {(r.job, r.state) for r in out} == set(exact)
    for r in out:
        values = exact[(r.job, r.state)]
        assert r.runs == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values, v, q), (r.job, r.state, q, v)
