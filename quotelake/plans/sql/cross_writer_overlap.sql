SELECT ticker, trading_day, count(*) FILTER (WHERE writer = 'A') AS rows_a,
       count(*) FILTER (WHERE writer = 'B') AS rows_b,
       CAST(sum(volume) FILTER (WHERE writer = 'A') AS BIGINT) AS volume_a,
       CAST(sum(volume) FILTER (WHERE writer = 'B') AS BIGINT) AS volume_b
FROM raw_rows GROUP BY ticker, trading_day
HAVING count(*) FILTER (WHERE writer = 'A') > 0 AND count(*) FILTER (WHERE writer = 'B') > 0
