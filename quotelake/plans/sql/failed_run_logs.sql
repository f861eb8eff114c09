WITH logs AS (
  SELECT stream, timestamp_ms,
         regexp_replace(message, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS line,
         row_number() OVER (PARTITION BY stream ORDER BY timestamp_ms DESC, log_group DESC, message DESC) AS back
  FROM log_events
)
SELECT run_id, job, state, started_on, error, count(stream) AS events, make_timestamptz(max(timestamp_ms) * 1000) AS last_event,
       coalesce(list(line ORDER BY back DESC) FILTER (back <= 10), []) AS tail
FROM job_runs LEFT JOIN logs ON stream = run_id
WHERE state IN ('FAILED', 'TIMEOUT')
GROUP BY run_id, job, state, started_on, error
