SELECT ticker, data_negociacao, preco_medio_ajustado, media_movel_7d, media_movel_21d,
       preco_dia_anterior, variacao_diaria_pct, dias_desde_inicio, ano, mes
FROM indicators
