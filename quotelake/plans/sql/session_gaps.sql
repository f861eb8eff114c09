SELECT p.ticker, p.previous_day, s1.trading_day AS gap_start, s2.trading_day AS gap_end, p.next_day,
       CAST(p.next_session - p.session - 1 AS BIGINT) AS missing_sessions
FROM (
  SELECT ticker, trading_day AS previous_day, session,
         lead(trading_day) OVER (PARTITION BY ticker ORDER BY session) AS next_day,
         lead(session) OVER (PARTITION BY ticker ORDER BY session) AS next_session
  FROM (SELECT DISTINCT ticker, trading_day FROM raw_rows) d
  JOIN (SELECT trading_day, row_number() OVER (ORDER BY trading_day) AS session
        FROM (SELECT DISTINCT trading_day FROM raw_rows)) s USING (trading_day)
) p
JOIN (SELECT trading_day, row_number() OVER (ORDER BY trading_day) AS session
      FROM (SELECT DISTINCT trading_day FROM raw_rows)) s1 ON s1.session = p.session + 1
JOIN (SELECT trading_day, row_number() OVER (ORDER BY trading_day) AS session
      FROM (SELECT DISTINCT trading_day FROM raw_rows)) s2 ON s2.session = p.next_session - 1
WHERE p.next_session - p.session > 1
