SELECT DISTINCT ticker FROM raw_rows
