SELECT path, nullif(array_to_string(list_filter(string_split(key, '/'), lambda s: contains(s, '=')), '/'), '') AS partition_path
FROM listing_parts
