SELECT job, CAST(position AS INTEGER) AS position, run_id, state, started_on, completed_on, duration_s, error, arguments
FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY started_on DESC, run_id ASC) AS position FROM run_durations)
WHERE position <= 3
