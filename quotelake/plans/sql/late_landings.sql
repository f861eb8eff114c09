SELECT file_key, landed_at, partition_date, lag_days, rows
FROM (
  SELECT file_key, landed_at, rows, partition_date,
         CAST(CAST((landed_at AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE) - partition_date AS INTEGER) AS lag_days
  FROM (
    SELECT file_key, landed_at, count(*) AS rows,
           CASE WHEN regexp_extract(file_key, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                THEN CAST(try_strptime(regexp_extract(file_key, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END AS partition_date
    FROM landed_quotes GROUP BY file_key, landed_at
  )
  WHERE partition_date IS NOT NULL
)
WHERE lag_days > 2
