SELECT bucket, layer, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       count(DISTINCT nullif(array_to_string(list_filter(string_split(key, '/'), lambda s: contains(s, '=')), '/'), '')) AS partitions,
       min(d) AS first_date, max(d) AS last_date, max(modificationTime) AS latest_modified
FROM (
  SELECT *, CASE WHEN regexp_extract(key, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                 THEN CAST(try_strptime(regexp_extract(key, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END AS d
  FROM listing_parts
)
GROUP BY bucket, layer
