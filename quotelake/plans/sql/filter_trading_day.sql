SELECT * FROM raw_rows WHERE trading_day = DATE '2024-03-04'
