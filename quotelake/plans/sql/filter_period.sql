SELECT * FROM raw_rows
WHERE trading_day > DATE '2024-12-31' - INTERVAL 1 MONTH AND trading_day <= DATE '2024-12-31'
