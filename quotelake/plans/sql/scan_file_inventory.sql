SELECT path, length, modificationTime FROM object_listing
