"""Jobs and named queries over a folder of the lake's tables.

Every named query is a function ``(spark, tables_root, **parameters) ->
DataFrame`` whose parameters default to the values in ``defaults``.
"""
