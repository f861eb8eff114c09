SELECT log_group, stream, timestamp_ms, make_timestamptz(timestamp_ms * 1000) AS event_time,
       strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%d %H:%M:%S') AS time_text,
       regexp_replace(message, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS message
FROM log_events
