-- Arrival receipts: 500 per undecodable or empty notice, 200 per accepted record.
SELECT notice_id, received_at, CAST(NULL AS INTEGER) AS record_index, 500 AS status_code,
       CAST(NULL AS VARCHAR) AS bucket, CAST(NULL AS VARCHAR) AS object_key, CAST(NULL AS DATE) AS partition_date
FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN
              CASE WHEN json_type(payload, '$.Records') = 'ARRAY' THEN json_array_length(payload, '$.Records') ELSE 0 END
            ELSE 0 END AS n_records
  FROM arrival_notices
)
WHERE n_records = 0
UNION ALL
SELECT notice_id, received_at, record_index, 200, bucket, object_key,
       coalesce(CASE WHEN regexp_extract(object_key, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
                     THEN CAST(try_strptime(regexp_extract(object_key, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END,
                DATE '2025-01-01')
FROM (
  SELECT notice_id, received_at, CAST(i AS INTEGER) AS record_index,
         json_extract_string(payload, '$.Records[' || i || '].s3.bucket.name') AS bucket,
         url_decode(json_extract_string(payload, '$.Records[' || i || '].s3.object.key')) AS object_key
  FROM (
    SELECT notice_id, received_at, payload, unnest(range(CAST(n_records AS BIGINT))) AS i
    FROM (
      SELECT *, CASE WHEN json_valid(payload) THEN
                  CASE WHEN json_type(payload, '$.Records') = 'ARRAY' THEN json_array_length(payload, '$.Records') ELSE 0 END
                ELSE 0 END AS n_records
      FROM arrival_notices
    )
    WHERE n_records > 0
  )
)
WHERE starts_with(object_key, 'raw/') AND ends_with(object_key, '.parquet')
