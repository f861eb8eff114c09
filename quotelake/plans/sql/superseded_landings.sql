SELECT file_key, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(arg_max(rows, landed_at) AS BIGINT) AS current_rows, CAST(sum(rows) - arg_max(rows, landed_at) AS BIGINT) AS superseded_rows
FROM (SELECT file_key, landed_at, count(*) AS rows FROM landed_quotes GROUP BY file_key, landed_at)
GROUP BY file_key HAVING count(*) >= 2
