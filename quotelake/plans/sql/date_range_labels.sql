SELECT ticker, strftime(min(trading_day), '%Y-%m-%d') || ' até ' || strftime(max(trading_day), '%Y-%m-%d') AS date_range,
       count(DISTINCT trading_day) AS days
FROM raw_rows GROUP BY ticker
