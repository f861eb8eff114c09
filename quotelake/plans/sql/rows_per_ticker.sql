SELECT ticker, count(*) AS rows FROM raw_rows GROUP BY ticker
