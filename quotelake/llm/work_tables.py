"""Session settings for tables of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_small_batches(frame: DataFrame) -> DataFrame:
    """Let the session hand Python workers about 4 MB of rows at a time.

    Spark's default of 10,000 rows is hundreds of megabytes where texts are long. The
    setting stays, as Spark reads it when the frame is run.
    """
    conf = frame.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return frame
