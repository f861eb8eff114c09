SELECT path, length, CAST(round(CAST(length AS DECIMAL(38, 10)) / 1024, 2) AS DOUBLE) AS kb,
       CAST(round(CAST(length AS DECIMAL(38, 20)) / 1048576, 2) AS DOUBLE) AS mb
FROM object_listing
