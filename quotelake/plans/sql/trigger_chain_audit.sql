WITH stored AS (
  SELECT DISTINCT bucket, url_decode(key) AS object_key FROM listing_parts
  WHERE starts_with(url_decode(key), 'raw/') AND ends_with(url_decode(key), '.parquet')
), told AS (
  SELECT bucket, object_key, max(received_at) AS received_at FROM receipts WHERE status_code = 200 GROUP BY ALL
), dates AS (
  SELECT bucket, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS partition_date, day,
         count_if(listed) AS objects, count_if(listed AND received_at IS NOT NULL) AS notified, max(received_at) AS last_notice
  FROM (SELECT bucket, day, k IS NOT NULL AS listed, received_at
        FROM (SELECT coalesce(s.bucket, t.bucket) AS bucket, s.object_key AS k, t.received_at,
                     regexp_extract(coalesce(s.object_key, t.object_key), '(?:^|/)date=([^/]*)', 1) AS day
              FROM stored s FULL JOIN told t ON s.bucket = t.bucket AND s.object_key = t.object_key))
  WHERE day SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
  GROUP BY bucket, day
), runs AS (
  SELECT arguments['--bucket'] AS bucket, arguments['--date'] AS day, state, started_on FROM job_runs WHERE job = 'quotes-refine-job'
)
SELECT bucket, partition_date, objects, notified, last_notice,
       (SELECT count(*) FROM runs r WHERE r.bucket = d.bucket AND r.day = d.day) AS runs,
       (SELECT min(started_on) FROM runs r WHERE r.bucket = d.bucket AND r.state = 'SUCCEEDED' AND r.started_on >= d.last_notice) AS refreshed_at
FROM dates d
