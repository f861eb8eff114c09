SELECT *, CAST(left(bar_time, 10) AS DATE) AS trading_day FROM vendor_history
WHERE CAST(left(bar_time, 10) AS DATE) > DATE '2024-12-31' - INTERVAL 1 MONTH AND CAST(left(bar_time, 10) AS DATE) <= DATE '2024-12-31'
