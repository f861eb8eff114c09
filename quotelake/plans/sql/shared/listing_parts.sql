-- Listing with bucket, key and layer split out of s3://bucket/key.
SELECT *, regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)/(.*)$', 1) AS bucket,
       regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)/(.*)$', 2) AS key,
       split_part(regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)/(.*)$', 2), '/', 1) AS layer
FROM object_listing
