"""Choose one row for each content digest that a stored table does not know yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.session import stored



def known_rows(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)


def one_row_each(rows: DataFrame, digest: str, row_id: str, known: DataFrame | None) -> DataFrame:
    """``digest`` and ``first_<row_id>``: the least row id of every digest that ``known`` lacks.

    Counts are reduced in each task before the shuffle, so a digest that a third of
    the rows share costs one row per task.
    """
    firsts = rows.groupBy(digest).agg(F.min(row_id).alias(f"first_{row_id}"))
    if known is not None:
        firsts = firsts.join(known.select(digest), digest, "left_anti")
    return stored(firsts, "unseen")
