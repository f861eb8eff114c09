SELECT ticker, data_negociacao, direction, preco_medio_ajustado, media_movel_7d, media_movel_21d,
       CAST(session - lag(session) OVER (PARTITION BY ticker ORDER BY session) AS INTEGER) AS sessions_since
FROM (
  SELECT *, lag(direction) OVER (PARTITION BY ticker ORDER BY session) AS before
  FROM (
    SELECT *, CASE WHEN media_movel_7d > media_movel_21d THEN 'up' ELSE 'down' END AS direction
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY data_negociacao) AS session FROM indicators)
    WHERE session >= 21 AND abs(media_movel_7d - media_movel_21d) > 1e-9 * abs(media_movel_21d)
  )
)
WHERE direction <> before
