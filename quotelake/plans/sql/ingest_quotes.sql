SELECT instant AS data,
       CASE WHEN CAST(open_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open_price END AS abertura,
       CASE WHEN CAST(high_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high_price END AS maxima,
       CASE WHEN CAST(low_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low_price END AS minima,
       CASE WHEN CAST(close_price AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close_price END AS fechamento,
       volume, ticker, simbolo
FROM (
  SELECT v.*, i.ticker, CAST(v.bar_time AS TIMESTAMPTZ) AS instant,
         CAST((CAST(v.bar_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE) AS trading_day
  FROM vendor_history v JOIN instruments i ON v.simbolo = coalesce(i.simbolo, i.ticker)
)
WHERE trading_day > DATE '2024-12-31' - INTERVAL 1 MONTH AND trading_day <= DATE '2024-12-31'
