"""Read the lake's tables from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import TABLES
from quotelake.session import path_exists


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a file or a dataset folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; never infer types."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def stored_index(self) -> DataFrame | None:
        """The landing index, if the folder has one; the stream that keeps it must have seen every landing."""
        return self.landing_index if path_exists(self.spark, table_path(self.root, "landing_index")) else None

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
