SELECT batch_id, count(*) AS requested, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed, count(*) FILTER (WHERE status = 'EMPTY') AS empty,
       CAST(coalesce(sum(records) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS total_records,
       CAST(coalesce(sum(files) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS total_files,
       avg(download_time) FILTER (WHERE status = 'SUCCESS') AS mean_download,
       avg(upload_time) FILTER (WHERE status = 'SUCCESS') AS mean_upload,
       coalesce(list(ticker ORDER BY ticker) FILTER (WHERE status = 'FAILED'), []) AS failed_tickers
FROM ingest_results GROUP BY batch_id
