SELECT data_negociacao,
       count(*) FILTER (ticker <> 'QZIX') AS tickers,
       count(*) FILTER (ticker <> 'QZIX' AND preco_medio_ajustado > preco_dia_anterior
                        AND preco_medio_ajustado - preco_dia_anterior > 1e-9 * greatest(abs(preco_medio_ajustado), abs(preco_dia_anterior))) AS advancing,
       count(*) FILTER (ticker <> 'QZIX' AND preco_dia_anterior - preco_medio_ajustado > 1e-9 * greatest(abs(preco_medio_ajustado), abs(preco_dia_anterior))) AS declining,
       count(*) FILTER (ticker <> 'QZIX' AND preco_medio_ajustado - media_movel_21d > 1e-9 * greatest(abs(preco_medio_ajustado), abs(media_movel_21d))) AS above_average,
       median(variacao_diaria_pct) FILTER (ticker <> 'QZIX' AND preco_medio_ajustado IS NOT NULL AND preco_dia_anterior <> 0) AS median_change_pct,
       max(variacao_diaria_pct) FILTER (ticker = 'QZIX') AS index_change_pct
FROM indicators
GROUP BY data_negociacao
