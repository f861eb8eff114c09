-- Rows of the latest landing of each object key.
SELECT l.*
FROM landed_quotes l
JOIN (SELECT file_key, max(landed_at) AS landed_at FROM landed_quotes GROUP BY file_key) latest
  USING (file_key, landed_at)
