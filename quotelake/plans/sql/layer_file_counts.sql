SELECT bucket, count(*) FILTER (WHERE starts_with(key, 'raw/')) AS raw_files,
       count(*) FILTER (WHERE starts_with(key, 'refined/')) AS refined_files,
       count(*) FILTER (WHERE starts_with(key, 'raw/')) = 0 AS raw_empty,
       count(*) FILTER (WHERE starts_with(key, 'refined/')) = 0 AS refined_empty
FROM listing_parts GROUP BY bucket
