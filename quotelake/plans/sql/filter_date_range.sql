SELECT * FROM raw_rows
WHERE trading_day >= DATE '2024-10-01' AND trading_day < DATE '2025-01-01'
