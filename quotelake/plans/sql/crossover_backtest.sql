WITH sides AS (
  SELECT ticker, data_negociacao, CASE WHEN media_movel_7d > media_movel_21d THEN 'up' ELSE 'down' END AS direction
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY data_negociacao) AS session FROM indicators)
  WHERE session >= 21 AND abs(media_movel_7d - media_movel_21d) > 1e-9 * abs(media_movel_21d)
), signals AS (
  SELECT ticker, data_negociacao, direction
  FROM (SELECT *, lag(direction) OVER (PARTITION BY ticker ORDER BY data_negociacao) AS before FROM sides) WHERE direction <> before
), days AS (
  SELECT ticker, s.direction, last_value(s.direction IGNORE NULLS) OVER earlier AS standing,
         coalesce(price / last_value(price IGNORE NULLS) OVER earlier, 1) AS growth
  FROM (SELECT ticker, data_negociacao, CASE WHEN preco_medio_ajustado > 0 THEN preco_medio_ajustado END AS price FROM indicators)
  LEFT JOIN signals s USING (ticker, data_negociacao)
  WINDOW earlier AS (PARTITION BY ticker ORDER BY data_negociacao ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ticker, count(direction) AS signals, count(standing) AS sessions, count(*) FILTER (standing = 'up') AS invested_sessions,
       coalesce(product(growth) FILTER (standing = 'up'), 1) AS strategy_growth, coalesce(product(growth) FILTER (standing IS NOT NULL), 1) AS hold_growth
FROM days
GROUP BY ticker
HAVING count(direction) > 0
