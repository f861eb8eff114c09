SELECT d AS partition_date, count(*) AS files
FROM (
  SELECT CASE WHEN regexp_extract(key, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
              THEN CAST(try_strptime(regexp_extract(key, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END AS d
  FROM listing_parts WHERE layer = 'raw'
)
WHERE d IS NOT NULL GROUP BY d
