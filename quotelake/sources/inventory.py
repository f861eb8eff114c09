"""File inventories: what objects a folder holds, with sizes and modification times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` with its path, length and modification time.

    The ``binaryFile`` source lists files without reading them when the
    ``content`` column is not selected; the listing is distributed, so it
    scales with the number of files rather than running on the driver.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select("path", "length", "modificationTime")
