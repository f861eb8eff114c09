-- Seconds per run; a RUNNING run is measured up to 2025-01-01 00:00 UTC.
SELECT *,
       CASE WHEN completed_on IS NOT NULL
              THEN (epoch_us(completed_on) - epoch_us(started_on)) / 1e6
            WHEN state = 'RUNNING'
              THEN (epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(started_on)) / 1e6
       END AS duration_s
FROM job_runs
