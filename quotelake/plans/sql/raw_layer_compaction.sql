WITH unsettled AS (
  SELECT ticker FROM landed_quotes GROUP BY ticker HAVING max(landed_at) >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 720 HOUR
), kept AS (
  SELECT DISTINCT file_key FROM current_landed WHERE ticker IN (SELECT ticker FROM unsettled)
), dated AS (
  SELECT *, CASE WHEN regexp_extract(file_key, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                 THEN CAST(try_strptime(regexp_extract(file_key, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END AS date
  FROM current_landed
)
SELECT ticker, data, abertura, maxima, minima, fechamento, volume, file_key, landed_at, date,
       date IS NOT NULL AND file_key NOT IN (SELECT file_key FROM kept) AS merged
FROM dated
