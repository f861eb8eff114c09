WITH facts AS (
  SELECT CAST(modificationTime AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS files, 0.0 AS n, 0 AS runs, 0 AS ok FROM object_listing
  WHERE starts_with(path, 's3://quotes-lake-sandbox/raw/') AND ends_with(path, '.parquet')
  UNION ALL
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), 0, n, 0, 0 FROM invocation_metrics WHERE function_name = 'quotes-arrival-trigger'
  UNION ALL
  SELECT CAST(started_on AT TIME ZONE 'UTC' AS DATE), 0, 0, 1, CAST(state = 'SUCCEEDED' AS INTEGER) FROM job_runs WHERE job = 'quotes-refine-job'
)
SELECT day, CAST(sum(files) AS BIGINT) AS raw_files, CAST(sum(n) AS DOUBLE) AS invocations, sum(n) = 0 AS not_invoked,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(ok) AS BIGINT) AS succeeded_runs, sum(n) = 0 AND sum(files) > 0 AS problem
FROM facts
GROUP BY day
