-- One bar per ticker-day; open of the earliest and close of the latest row,
-- the smallest non-NULL value among rows sharing that time.
SELECT a.ticker, a.trading_day AS data_negociacao, a.volume AS volume_financeiro_negociado,
       a.n AS qtd_operacoes, a.mean_close AS preco_medio_ajustado, a.hi AS maxima_diaria,
       a.lo AS minima_diaria,
       (SELECT min(r.abertura) FROM raw_rows r
         WHERE r.ticker = a.ticker AND r.trading_day = a.trading_day AND r.data = a.t_first) AS preco_abertura,
       (SELECT min(r.fechamento) FROM raw_rows r
         WHERE r.ticker = a.ticker AND r.trading_day = a.trading_day AND r.data = a.t_last) AS preco_fechamento
FROM daily_agg a
