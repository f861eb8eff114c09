SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT ticker, trading_day FROM raw_rows)) AS BIGINT) AS refined_rows
FROM raw_rows
