SELECT bucket, layer, side, CAST(position AS INTEGER) AS position, path, length, modificationTime
FROM (
  SELECT *, 'first' AS side, row_number() OVER (PARTITION BY bucket, layer ORDER BY path) AS position FROM listing_parts
  UNION ALL
  SELECT *, 'last' AS side, row_number() OVER (PARTITION BY bucket, layer ORDER BY path DESC) AS position FROM listing_parts
)
WHERE position <= 10
