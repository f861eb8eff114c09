WITH landed AS (
  SELECT *, max(landed_at) OVER (PARTITION BY version, file_key) AS latest
  FROM landed_quotes JOIN (VALUES (1, TIMESTAMPTZ '2024-12-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-01-01 00:00:00+00')) v(version, instant) ON landed_at < instant
), stacked AS (
  SELECT version, ticker, data, abertura, maxima, minima, fechamento, volume FROM landed WHERE landed_at = latest
  UNION ALL
  SELECT version, ticker, (data AT TIME ZONE 'UTC') - INTERVAL 3 HOUR, abertura, maxima, minima, fechamento, volume FROM extract_quotes, (VALUES (1), (2)) v(version)
), clean AS (
  SELECT version, ticker, date_trunc('millisecond', data) AS data, volume, CASE WHEN CAST(abertura AS VARCHAR) NOT IN ('nan', '-nan') THEN abertura END AS o,
         CASE WHEN CAST(maxima AS VARCHAR) NOT IN ('nan', '-nan') THEN maxima END AS h, CASE WHEN CAST(minima AS VARCHAR) NOT IN ('nan', '-nan') THEN minima END AS l, CASE WHEN CAST(fechamento AS VARCHAR) NOT IN ('nan', '-nan') THEN fechamento END AS c
  FROM stacked
), timed AS (
  SELECT *, CAST(data AS DATE) AS day, min(data) OVER same_day AS opened, max(data) OVER same_day AS closed FROM clean
  WINDOW same_day AS (PARTITION BY version, ticker, CAST(data AS DATE))
), bars AS (
  SELECT version, ticker, day, sum(volume) AS volume_financeiro_negociado, count(*) AS qtd_operacoes, avg(c) AS preco_medio_ajustado, max(h) AS maxima_diaria,
         min(l) AS minima_diaria, min(o) FILTER (data = opened) AS preco_abertura, min(c) FILTER (data = closed) AS preco_fechamento
  FROM timed GROUP BY version, ticker, day
), full_rows AS (
  SELECT *, avg(preco_medio_ajustado) OVER (by_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS media_movel_7d,
         avg(preco_medio_ajustado) OVER (by_day ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS media_movel_21d,
         lag(preco_medio_ajustado) OVER by_day AS preco_dia_anterior, day - min(day) OVER (PARTITION BY version, ticker) AS dias_desde_inicio
  FROM bars WINDOW by_day AS (PARTITION BY version, ticker ORDER BY day)
), facts AS (
  FROM (SELECT version, ticker, day, CAST(volume_financeiro_negociado AS DOUBLE) AS volume_financeiro_negociado, CAST(qtd_operacoes AS DOUBLE) AS qtd_operacoes,
               preco_medio_ajustado, maxima_diaria, minima_diaria, preco_abertura, preco_fechamento, media_movel_7d, media_movel_21d, preco_dia_anterior,
               CAST(dias_desde_inicio AS DOUBLE) AS dias_desde_inicio FROM full_rows)
  UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (version, ticker, day)))
), compared AS (
  SELECT ticker, day, coalesce(a.name, b.name) AS name, a.version AS a, b.version AS b, a.value AS old, b.value AS new,
         list_position(['volume_financeiro_negociado', 'qtd_operacoes', 'preco_medio_ajustado', 'maxima_diaria', 'minima_diaria', 'preco_abertura', 'preco_fechamento',
                        'media_movel_7d', 'media_movel_21d', 'preco_dia_anterior', 'dias_desde_inicio'], coalesce(a.name, b.name)) AS place,
         a.value IS DISTINCT FROM b.value AND coalesce(abs(a.value - b.value) > 1e-9 * greatest(abs(a.value), abs(b.value)), true) AS differs
  FROM (FROM facts WHERE version = 1) a FULL JOIN (FROM facts WHERE version = 2) b USING (ticker, day, name)
)
SELECT ticker, day AS data_negociacao, CASE WHEN any_value(a) IS NULL THEN 'added' WHEN any_value(b) IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN any_value(a) IS NULL OR any_value(b) IS NULL THEN [] ELSE list(name ORDER BY place) FILTER (differs) END AS changed_columns,
       max(old) FILTER (name = 'preco_medio_ajustado') AS price_before, max(new) FILTER (name = 'preco_medio_ajustado') AS price_after
FROM compared
GROUP BY ticker, day
HAVING any_value(a) IS NULL OR any_value(b) IS NULL OR bool_or(differs)
