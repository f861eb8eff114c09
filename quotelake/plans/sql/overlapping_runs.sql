WITH known AS (
  SELECT run_id, job, arguments['--bucket'] AS bucket, started_on, state,
         coalesce(completed_on, CASE WHEN state = 'RUNNING' THEN least(TIMESTAMPTZ '2025-01-01 00:00:00+00', started_on + INTERVAL 30 MINUTE) END) AS ended_on
  FROM job_runs
), runs AS (SELECT * FROM known WHERE bucket IS NOT NULL AND ended_on >= started_on)
SELECT a.run_id, a.job, a.bucket, a.started_on, a.ended_on, count(b.run_id) AS overlapping,
       coalesce(bool_or(a.state = 'SUCCEEDED' AND b.state = 'SUCCEEDED' AND b.started_on < a.started_on AND b.ended_on > a.ended_on), false) AS overwritten
FROM runs a LEFT JOIN runs b
  ON a.job = b.job AND a.bucket = b.bucket AND a.run_id <> b.run_id AND b.started_on < a.ended_on AND b.ended_on > a.started_on
GROUP BY ALL
