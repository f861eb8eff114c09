SELECT ticker, side, CAST(position AS INTEGER) AS position, data_negociacao,
       preco_abertura, preco_fechamento, volume_financeiro_negociado
FROM (
  SELECT *, 'first' AS side, row_number() OVER (PARTITION BY ticker ORDER BY data_negociacao) AS position FROM daily_bars
  UNION ALL
  SELECT *, 'last' AS side, row_number() OVER (PARTITION BY ticker ORDER BY data_negociacao DESC) AS position FROM daily_bars
)
WHERE position <= 3
