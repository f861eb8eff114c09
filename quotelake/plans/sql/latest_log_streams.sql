SELECT CAST(row_number() OVER (ORDER BY last_event_ms DESC, stream) AS INTEGER) AS position, stream, last_event_ms, events
FROM (SELECT stream, max(timestamp_ms) AS last_event_ms, count(*) AS events FROM log_events
      WHERE log_group = '/jobs/quotes-refine/output' GROUP BY stream)
ORDER BY last_event_ms DESC, stream LIMIT 5
