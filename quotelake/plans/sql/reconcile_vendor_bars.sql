WITH both_sides AS (
  SELECT i.ticker, date_trunc('millisecond', CAST(left(v.bar_time, 19) AS TIMESTAMP)) AS data, open_price AS o, high_price AS h, low_price AS l, close_price AS c,
         v.volume, 1 AS v, 0 AS s
  FROM vendor_history v JOIN instruments i ON v.simbolo = coalesce(i.simbolo, i.ticker)
  UNION ALL
  SELECT ticker, date_trunc('millisecond', data), abertura, maxima, minima, fechamento, volume, 0, 1 FROM current_landed
), bars AS (
  SELECT ticker, CAST(data AS DATE) AS trading_day, sum(v) AS v, sum(s) AS s
  FROM (SELECT ticker, data, volume, v, s, CASE WHEN CAST(o AS VARCHAR) NOT IN ('nan', '-nan') THEN o END AS o, CASE WHEN CAST(h AS VARCHAR) NOT IN ('nan', '-nan') THEN h END AS h,
               CASE WHEN CAST(l AS VARCHAR) NOT IN ('nan', '-nan') THEN l END AS l, CASE WHEN CAST(c AS VARCHAR) NOT IN ('nan', '-nan') THEN c END AS c FROM both_sides)
  GROUP BY ticker, data, o, h, l, c, volume
)
SELECT ticker, trading_day, CAST(sum(v) AS BIGINT) AS vendor_bars, CAST(sum(s) AS BIGINT) AS stored_bars, CAST(sum(least(v, s)) AS BIGINT) AS matched,
       CASE WHEN sum(s) = 0 THEN 'missing' WHEN bool_and(v = s) THEN 'equal' WHEN bool_and(v > 0 AND s > 0) THEN 'repeated' ELSE 'different' END AS verdict
FROM bars
GROUP BY ticker, trading_day
HAVING sum(v) > 0
