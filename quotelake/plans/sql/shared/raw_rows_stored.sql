-- Both raw writers on the exchange wall clock, prices as stored (NaN kept).
SELECT ticker, date_trunc('millisecond', data) AS data, abertura, maxima, minima, fechamento,
       volume, 'B' AS writer, file_key, CAST(data AS DATE) AS trading_day
FROM current_landed
UNION ALL
SELECT ticker, date_trunc('millisecond', (data AT TIME ZONE 'UTC') - INTERVAL 3 HOUR),
       abertura, maxima, minima, fechamento, volume, 'A', file_key,
       CAST((data AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE)
FROM extract_quotes
