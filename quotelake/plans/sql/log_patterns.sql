WITH lines AS (
  SELECT *, list_aggregate(list_transform(
              list_filter(regexp_split_to_array(message, '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> ''),
              lambda w: CASE WHEN regexp_matches(w, '[0-9]') OR length(w) > 64 THEN '<*>' ELSE w END), 'string_agg', ' ') AS words
  FROM log_events
), patterns AS (SELECT *, coalesce(words, '') AS pattern FROM lines),
last AS (
  SELECT stream, arg_max(pattern, (timestamp_ms, log_group, message)) AS pattern
  FROM patterns WHERE stream IN (SELECT run_id FROM job_runs WHERE state IN ('FAILED', 'TIMEOUT')) GROUP BY stream
)
SELECT pattern, count(*) AS lines, count(DISTINCT run_id) AS runs, count(DISTINCT run_id) FILTER (state IN ('FAILED', 'TIMEOUT')) AS failed_runs,
       (SELECT count(*) FROM last WHERE last.pattern = patterns.pattern) AS last_line_runs,
       make_timestamptz(min(timestamp_ms) * 1000) AS first_seen, make_timestamptz(max(timestamp_ms) * 1000) AS last_seen
FROM patterns LEFT JOIN job_runs ON run_id = stream
GROUP BY pattern
