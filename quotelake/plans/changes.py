"""What a stretch of landings changed in the refined table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.timecols import instant_literal
from quotelake.plans import defaults
from quotelake.plans.refine import VERSION_PARTITIONS, published, refine_layer
from quotelake.schemas import REFINED_COLUMNS
from quotelake.session import new_work_dir
from quotelake.sinks.catalog import version_table
from quotelake.sources.raw_layer import unify_raw
from quotelake.sources.tables import Tables

KEY = ["ticker", "data_negociacao"]
#: Columns that follow from others, or from the time of the run.
NOT_COMPARED = ["variacao_diaria_pct", "ano", "mes", "data_processamento"]
#: Numbers that differ by at most this share of the larger one are equal.
SAME_NUMBER = 1e-9


def same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= SAME_NUMBER * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ticker-days ``added``, ``removed`` or ``changed`` between two versions of the refined table."""
    compared = [c for c in REFINED_COLUMNS if c not in [*KEY, *NOT_COMPARED]]
    old, new = before.select(*KEY, *compared).alias("old"), after.select(*KEY, *compared).alias("new")
    joined = old.join(new, [F.col(f"old.{k}") == F.col(f"new.{k}") for k in KEY], "full_outer")
    change = F.when(F.col("old.ticker").isNull(), "added").when(F.col("new.ticker").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~same(F.col(f"old.{c}"), F.col(f"new.{c}")), F.lit(c)) for c in compared]))
    price = "preco_medio_ajustado"
    return joined.select(
        *[F.coalesce(f"old.{k}", f"new.{k}").alias(k) for k in KEY], change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col(f"old.{price}").alias("price_before"), F.col(f"new.{price}").alias("price_after"),
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def publish_as_of(spark: SparkSession, landed: DataFrame, extract: DataFrame, instant: dt.datetime, layer: str, table: str) -> str:
    """Refine what had landed before ``instant`` and publish it as ``table``; return the name under which this version stays readable.

    Without any rows nothing is published.
    """
    location = f"{layer}/{instant:%Y%m%dT%H%M%S%f}"
    raw = unify_raw(landed.where(F.col("landed_at") < instant_literal(instant)), extract)
    report = refine_layer(spark, raw, location, instant, table=table, partition_by=VERSION_PARTITIONS)
    if report.warning:
        raise RuntimeError(report.warning)
    return version_table(table, location)


def refined_changes(spark: SparkSession, root: str, before: dt.datetime = defaults.CHANGES_SINCE, after: dt.datetime = defaults.AS_OF,
                    table: str = "quotes_lake.refined_as_landed") -> DataFrame:
    """Publish the refined table as of two instants, and list the ticker-days that differ between both versions."""
    t = Tables(spark, root)
    layer = new_work_dir(spark, "refined-versions")
    versions = [published(spark, publish_as_of(spark, t.landed_quotes, t.extract_quotes, instant, layer, table)) for instant in (before, after)]
    return compare_versions(*versions)
