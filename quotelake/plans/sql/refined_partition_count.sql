SELECT bucket,
       count(DISTINCT bucket || '/' || array_to_string(list_filter(string_split(key, '/'), lambda s: contains(s, '=')), '/')) AS partitions,
       count(*) AS files
FROM listing_parts WHERE contains(key, 'ticker=') GROUP BY bucket
