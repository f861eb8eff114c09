SELECT path, length, modificationTime FROM listing_parts
WHERE starts_with(key, 'raw/') AND ends_with(key, '.parquet')
  AND modificationTime > TIMESTAMPTZ '2024-12-31 00:00:00+00' AND modificationTime <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
