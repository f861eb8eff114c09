SELECT i.ticker, date_trunc('millisecond', CAST(left(v.bar_time, 19) AS TIMESTAMP)) AS data,
       CASE WHEN (CAST(v.open_price AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.open_price END AS abertura,
       CASE WHEN (CAST(v.high_price AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.high_price END AS maxima,
       CASE WHEN (CAST(v.low_price AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.low_price END AS minima,
       CASE WHEN (CAST(v.close_price AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE v.close_price END AS fechamento,
       v.volume, v.simbolo
FROM vendor_history v LEFT JOIN instruments i ON v.simbolo = coalesce(i.simbolo, i.ticker)
