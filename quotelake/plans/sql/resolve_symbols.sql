SELECT a.alias, coalesce(i.simbolo, a.alias) AS simbolo, i.ticker IS NOT NULL AS listed
FROM (SELECT DISTINCT ticker AS alias FROM instruments) a LEFT JOIN instruments i ON i.ticker = a.alias
