SELECT ticker, trading_day, count(*) AS rows FROM raw_rows GROUP BY ticker, trading_day
