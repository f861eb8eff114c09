SELECT g.hour_start, coalesce(s.invocations, 0.0) AS invocations
FROM (SELECT TIMESTAMPTZ '2024-12-31 00:00:00+00' + i * INTERVAL 1 HOUR AS hour_start FROM range(24) t(i)) g
LEFT JOIN (
  SELECT make_timestamptz(CAST(floor(epoch(ts) / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start, sum(n) AS invocations
  FROM invocation_metrics
  WHERE function_name = 'quotes-arrival-trigger'
    AND ts >= TIMESTAMPTZ '2024-12-31 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY 1
) s ON g.hour_start = s.hour_start
