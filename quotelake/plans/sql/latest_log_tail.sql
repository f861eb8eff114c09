SELECT stream, CAST(row_number() OVER (ORDER BY timestamp_ms, message) AS INTEGER) AS position, timestamp_ms,
       make_timestamptz(timestamp_ms * 1000) AS event_time,
       regexp_replace(message, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS message
FROM (
  SELECT * FROM log_events
  WHERE log_group = '/jobs/quotes-refine/output'
    AND stream = (SELECT stream FROM log_events WHERE log_group = '/jobs/quotes-refine/output'
                  GROUP BY stream ORDER BY max(timestamp_ms) DESC, stream LIMIT 1)
  ORDER BY timestamp_ms DESC, message DESC LIMIT 10
)
