SELECT coalesce(m.file_key, s.file_key) AS file_key, m.file_key IS NOT NULL AS in_manifest,
       m.records AS claimed, coalesce(s.stored, 0) AS stored,
       coalesce(m.file_key IS NOT NULL AND m.records = coalesce(s.stored, 0), false) AS matches
FROM (SELECT regexp_extract(path, '^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)/(.*)$', 2) AS file_key, records FROM file_manifest) m
FULL OUTER JOIN (SELECT file_key, count(*) AS stored FROM current_landed GROUP BY file_key) s
  ON m.file_key = s.file_key
