SELECT ticker, coalesce(simbolo, ticker) AS simbolo FROM instruments
WHERE coalesce(simbolo, ticker) NOT IN (SELECT simbolo FROM vendor_history WHERE simbolo IS NOT NULL)
