-- Plain measures of each ticker-day with its first and last bar time.
SELECT ticker, trading_day, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n,
       avg(fechamento) AS mean_close, max(maxima) AS hi, min(minima) AS lo,
       min(data) AS t_first, max(data) AS t_last
FROM raw_rows
GROUP BY ticker, trading_day
