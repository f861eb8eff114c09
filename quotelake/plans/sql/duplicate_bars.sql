SELECT ticker, data, abertura, maxima, minima, fechamento, volume, file_key, landed_at, count(*) AS copies
FROM current_landed
GROUP BY ALL HAVING count(*) >= 2
