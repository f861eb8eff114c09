SELECT ticker, count(*) AS rows, count(DISTINCT file_key) AS files,
       count(DISTINCT trading_day) AS days, min(trading_day) AS first_day, max(trading_day) AS last_day
FROM raw_rows GROUP BY ticker
