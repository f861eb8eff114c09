"""quotelake: a Spark-native lake for daily stock quotes and other keyed time series.

The package lands open/high/low/close/volume bars as partitioned Parquet, rolls
them up into daily bars with moving averages and day-over-day change, publishes
the result as a SQL table, keeps it current with Structured Streaming, and
reports on coverage, files, arrivals and job runs.

Layout:

- ``functions``: column expressions (time zones, object keys, prices, text).
- ``sources``: table readers with explicit schemas and the raw-layer views.
- ``operators``: DataFrame -> DataFrame transformations.
- ``sinks``: partitioned writers, snapshots, manifests and the table catalog.
- ``plans``: end-to-end jobs and the named queries over a folder of tables.
- ``streaming``: incremental versions of the arrival and refresh jobs.
"""

__version__ = "0.1.0"
