SELECT run_id, job, state, duration_s FROM run_durations
