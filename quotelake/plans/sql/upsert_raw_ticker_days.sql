WITH batch AS (
  SELECT i.ticker, date_trunc('millisecond', CAST(left(v.bar_time, 19) AS TIMESTAMP)) AS data,
         CASE WHEN CAST(v.open_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v.open_price END AS abertura,
         CASE WHEN CAST(v.high_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v.high_price END AS maxima,
         CASE WHEN CAST(v.low_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v.low_price END AS minima,
         CASE WHEN CAST(v.close_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE v.close_price END AS fechamento,
         v.volume
  FROM vendor_history v JOIN instruments i ON v.simbolo = coalesce(i.simbolo, i.ticker)
), batch_days AS (
  SELECT *, CAST(data AS DATE) AS trading_day FROM batch
  WHERE CAST(data AS DATE) > DATE '2024-12-31' - INTERVAL 1 MONTH AND CAST(data AS DATE) <= DATE '2024-12-31'
)
SELECT ticker, data, abertura, maxima, minima, fechamento, volume, trading_day, 'batch' AS origin FROM batch_days
UNION ALL
SELECT ticker, data, abertura, maxima, minima, fechamento, volume, CAST(data AS DATE), 'layer'
FROM current_landed c
WHERE NOT EXISTS (SELECT 1 FROM batch_days b WHERE b.ticker = c.ticker AND b.trading_day = CAST(c.data AS DATE))
