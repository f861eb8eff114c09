-- Daily bars with row-based moving averages, previous price, change and days since start.
SELECT *,
       CASE WHEN preco_dia_anterior IS NULL THEN 0.0
            ELSE (preco_medio_ajustado - preco_dia_anterior) / nullif(preco_dia_anterior, 0) * 100
       END AS variacao_diaria_pct
FROM (
  SELECT *,
         avg(preco_medio_ajustado) OVER (PARTITION BY ticker ORDER BY data_negociacao
                                         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS media_movel_7d,
         avg(preco_medio_ajustado) OVER (PARTITION BY ticker ORDER BY data_negociacao
                                         ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS media_movel_21d,
         lag(preco_medio_ajustado) OVER (PARTITION BY ticker ORDER BY data_negociacao) AS preco_dia_anterior,
         CAST(data_negociacao - min(data_negociacao) OVER (PARTITION BY ticker) AS INTEGER) AS dias_desde_inicio,
         CAST(year(data_negociacao) AS INTEGER) AS ano,
         CAST(month(data_negociacao) AS INTEGER) AS mes
  FROM daily_bars
)
