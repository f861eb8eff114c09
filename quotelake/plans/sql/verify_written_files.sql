SELECT m.path, m.ticker, m.records, l.path IS NOT NULL AS present, l.length, l.modificationTime AS modified
FROM file_manifest m LEFT JOIN object_listing l ON m.path = l.path
