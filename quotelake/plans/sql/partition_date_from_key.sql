SELECT path, coalesce(d, DATE '2025-01-01') AS partition_date, d IS NOT NULL AS from_key
FROM (
  SELECT path, CASE WHEN regexp_extract(k, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                    THEN CAST(try_strptime(regexp_extract(k, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END AS d
  FROM (SELECT path, url_decode(key) AS k FROM listing_parts)
)
