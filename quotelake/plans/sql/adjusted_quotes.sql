WITH bars AS (
  SELECT *, TRY_CAST(left(bar_time, 10) AS DATE) AS trading_day FROM vendor_history WHERE TRY_CAST(left(bar_time, 19) AS TIMESTAMP) IS NOT NULL
), days AS (
  SELECT simbolo, trading_day,
         max(stock_splits) FILTER (stock_splits > 0 AND isfinite(stock_splits)) AS split,
         max(dividends) FILTER (dividends > 0 AND isfinite(dividends)) AS dividend,
         max(close_price) FILTER (close_price > 0 AND isfinite(close_price)) AS close
  FROM bars GROUP BY ALL
), paid AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY simbolo ORDER BY trading_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM days
), factors AS (
  SELECT simbolo, trading_day,
         coalesce(product(CASE WHEN dividend < previous THEN 1 - dividend / previous ELSE 1 END / coalesce(split, 1)) OVER later, 1) AS price_factor,
         coalesce(product(coalesce(split, 1)) OVER later, 1) AS splits
  FROM paid
  WINDOW later AS (PARTITION BY simbolo ORDER BY trading_day ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT simbolo, bar_time, trading_day,
       CASE WHEN CAST(open_price AS VARCHAR) NOT IN ('nan', '-nan') THEN open_price * price_factor END AS open_price,
       CASE WHEN CAST(high_price AS VARCHAR) NOT IN ('nan', '-nan') THEN high_price * price_factor END AS high_price,
       CASE WHEN CAST(low_price AS VARCHAR) NOT IN ('nan', '-nan') THEN low_price * price_factor END AS low_price,
       CASE WHEN CAST(close_price AS VARCHAR) NOT IN ('nan', '-nan') THEN close_price * price_factor END AS close_price,
       volume * splits AS volume, price_factor
FROM bars JOIN factors USING (simbolo, trading_day)
