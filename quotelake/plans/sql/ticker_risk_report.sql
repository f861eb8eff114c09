WITH changes AS (
  SELECT ticker, data_negociacao, preco_medio_ajustado AS price,
         CASE WHEN preco_medio_ajustado IS NOT NULL AND preco_dia_anterior <> 0 THEN variacao_diaria_pct END AS change,
         max(preco_medio_ajustado) OVER (PARTITION BY ticker ORDER BY data_negociacao) AS peak
  FROM indicators
)
SELECT c.ticker, count(c.change) AS changes, stddev_samp(c.change) AS volatility,
       max(CASE WHEN peak > 0 THEN (peak - price) / peak * 100 END) AS max_drawdown_pct,
       count(c.change + i.change) AS common_days,
       covar_samp(c.change, i.change) / nullif(var_samp(CASE WHEN c.change IS NOT NULL THEN i.change END), 0) AS beta
FROM changes c LEFT JOIN (SELECT data_negociacao, change FROM changes WHERE ticker = 'QZIX') i USING (data_negociacao)
GROUP BY c.ticker
