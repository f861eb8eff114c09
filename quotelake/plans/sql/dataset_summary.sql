SELECT count(*) AS total_rows,
       (SELECT list(ticker ORDER BY ticker) FROM (SELECT DISTINCT ticker FROM raw_rows)) AS tickers,
       min(data) AS first_time, max(data) AS last_time
FROM raw_rows
