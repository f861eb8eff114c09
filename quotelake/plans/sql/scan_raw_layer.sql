SELECT ticker, data, abertura, maxima, minima, fechamento, volume, file_key, landed_at,
       CASE WHEN regexp_extract(file_key, '(?:^|/)date=([^/]*)', 1) SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
            THEN CAST(try_strptime(regexp_extract(file_key, '(?:^|/)date=([^/]*)', 1), '%Y-%m-%d') AS DATE) END AS date
FROM current_landed
