SELECT ticker, trading_day,
       'raw/date=' || strftime(trading_day, '%Y-%m-%d') || '/' || ticker || '_' || strftime(trading_day, '%Y-%m-%d') || '.parquet' AS object_key,
       count(*) AS rows, count(DISTINCT file_key) AS stored_keys
FROM raw_rows GROUP BY ticker, trading_day
