-- Both raw writers on the exchange wall clock (UTC-03:00), NaN prices as NULL.
SELECT ticker, date_trunc('millisecond', data) AS data,
       CASE WHEN (CAST(abertura AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE abertura END AS abertura,
       CASE WHEN (CAST(maxima AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE maxima END AS maxima,
       CASE WHEN (CAST(minima AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE minima END AS minima,
       CASE WHEN (CAST(fechamento AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE fechamento END AS fechamento,
       volume, CAST(NULL AS VARCHAR) AS simbolo, 'B' AS writer, file_key,
       CAST(data AS DATE) AS trading_day
FROM current_landed
UNION ALL
SELECT ticker, date_trunc('millisecond', (data AT TIME ZONE 'UTC') - INTERVAL 3 HOUR) AS data,
       CASE WHEN (CAST(abertura AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE abertura END,
       CASE WHEN (CAST(maxima AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE maxima END,
       CASE WHEN (CAST(minima AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE minima END,
       CASE WHEN (CAST(fechamento AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE fechamento END,
       volume, simbolo, 'A', file_key,
       CAST((data AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE)
FROM extract_quotes
