SELECT ticker, data, abertura, maxima, minima, fechamento, volume, simbolo, writer, file_key,
       min(writer) OVER (PARTITION BY file_key) < max(writer) OVER (PARTITION BY file_key) AS contested
FROM raw_rows
