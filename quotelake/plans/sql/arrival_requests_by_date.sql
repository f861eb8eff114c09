SELECT partition_date, count(DISTINCT notice_id) AS notices, count(*) AS records,
       count(DISTINCT (bucket, object_key)) AS objects, min(received_at) AS first_received, max(received_at) AS last_received
FROM receipts WHERE status_code = 200 GROUP BY partition_date
