SELECT run_id, job, state, started_on, error, arguments['--date'] AS date_argument, duration_s
FROM run_durations WHERE state IN ('FAILED', 'TIMEOUT')
