SELECT ticker, trading_day, utc_day, count(*) AS rows
FROM (SELECT ticker, CAST((data AT TIME ZONE 'UTC') - INTERVAL 3 HOUR AS DATE) AS trading_day,
             CAST(data AT TIME ZONE 'UTC' AS DATE) AS utc_day FROM extract_quotes)
WHERE trading_day <> utc_day
GROUP BY ticker, trading_day, utc_day
