WITH periods AS (
  SELECT '1wk' AS interval, CAST(date_trunc('week', data_negociacao) AS DATE) AS period_start, * FROM daily_bars
  UNION ALL
  SELECT '1mo', CAST(date_trunc('month', data_negociacao) AS DATE), * FROM daily_bars
)
SELECT interval, ticker, period_start, arg_min_null(preco_abertura, data_negociacao) AS abertura, max(maxima_diaria) AS maxima,
       min(minima_diaria) AS minima, arg_max_null(preco_fechamento, data_negociacao) AS fechamento,
       CAST(sum(volume_financeiro_negociado) AS BIGINT) AS volume, count(*) AS sessions, count(*) < any_value(market) AS partial
FROM periods JOIN (SELECT interval, period_start, count(DISTINCT data_negociacao) AS market FROM periods GROUP BY ALL) USING (interval, period_start)
GROUP BY interval, ticker, period_start
