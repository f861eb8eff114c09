SELECT coalesce(e.ano, l.ano) AS ano, coalesce(e.mes, l.mes) AS mes, coalesce(e.ticker, l.ticker) AS ticker,
       e.ticker IS NOT NULL AS expected, l.ticker IS NOT NULL AS listed, coalesce(l.files, 0) AS files
FROM (SELECT DISTINCT CAST(year(trading_day) AS INTEGER) AS ano, CAST(month(trading_day) AS INTEGER) AS mes, ticker FROM raw_rows) e
FULL OUTER JOIN (
  SELECT TRY_CAST(regexp_extract(key, '^refined/ano=([0-9]+)/mes=([0-9]+)/ticker=([^/]+)/', 1) AS INTEGER) AS ano,
         TRY_CAST(regexp_extract(key, '^refined/ano=([0-9]+)/mes=([0-9]+)/ticker=([^/]+)/', 2) AS INTEGER) AS mes,
         regexp_extract(key, '^refined/ano=([0-9]+)/mes=([0-9]+)/ticker=([^/]+)/', 3) AS ticker, count(*) AS files
  FROM listing_parts WHERE regexp_matches(key, '^refined/ano=([0-9]+)/mes=([0-9]+)/ticker=([^/]+)/')
  GROUP BY ALL
) l ON e.ano = l.ano AND e.mes = l.mes AND e.ticker = l.ticker
