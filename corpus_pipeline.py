"""Prepare a corpus of documents for training: filter, remove near copies, mask secrets, pack.

Each stage takes (spark, docs, folder of tables) and returns what it keeps; its
result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import order_minhash, quality_rules, secret_scan
from quotelake.llm.corpus import packed_texts, table
from quotelake.llm.id_filter import marked
from quotelake.session import new_work_dir, scratch_folder, stored

MASK = "[secret]"
#: Document ids are below this number.
ABOVE_IDS = 1 << 62


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject. Rows without an id stay."""
    judged, _ = quality_rules.judge(docs, "doc_id", "text", table(spark, folder, "labels"))
    return docs.join(stored(judged.where("not kept").select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies, whatever their ids: of equal texts one row stays.

    Rows whose id is missing or repeated get a number from their id and text that is above all ids, so of a
    class with other rows one of the others stays.
    """
    shared = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("_shared")), "repeated-ids")
    unnamed = F.col("doc_id").isNull() | F.col("_shared").isNotNull()
    number = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(ABOVE_IDS)
    named = docs.join(shared, F.col("doc_id") == F.col("_shared"), "left").withColumn("_row", F.when(unnamed, number).otherwise(F.col("doc_id")))
    classes = order_minhash.near_copies(named, "_row", "text")
    rows = stored(classes.groupBy("_row").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows")), "near-copies")
    # Most rows stay and have a number of their own. They skip the join, which saves shuffling their texts.
    others = stored(rows.where("not kept or rows > 1").select("_row", "kept"), "dropped-or-repeated")
    split = marked(named, others, "_row", "_checked")
    once = split.where("_checked").join(others.where("not kept"), "_row", "left_anti").dropDuplicates(["_row"])
    return split.where("not _checked").select(docs.columns).unionByName(once.select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows the new text. NULL texts stay NULL."""
    found = secret_scan.scan(docs, "doc_id", "text", new_work_dir(spark, "secret-ledger"))
    found = stored(found.where(F.size("spans") > 0).dropDuplicates(["blob"]).select(
        F.col("blob").alias("_blob"), F.col("spans").alias("_spans")), "secrets")
    # Joined by content, so that rows with equal or missing ids get their own text's spans. Most texts
    # match no rule and skip the join, which saves shuffling them.
    suspect, held = secret_scan.may_hold_secrets(F.col("text")), F.col("_spans").isNotNull()
    joined = (docs.where(suspect).withColumn("_blob", F.sha2("text", 256)).join(found, "_blob", "left")
              .withColumn("text", F.when(held, secret_scan.masked(F.col("text"), F.col("_spans"), MASK)).otherwise(F.col("text")))
              .withColumn("n_chars", F.when(held, F.length("text").cast("long")).otherwise(F.col("n_chars")))
              .select(docs.columns))
    return joined.unionByName(docs.where(~suspect))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packed_texts(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table. Only the last one's result is left in the shared folder."""
    result = new_work_dir(spark, "prepared-corpus")
    with scratch_folder(spark):
        docs = table(spark, folder, "documents")
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        packed = STAGES[-1][1](spark, docs, folder)
        packed.write.parquet(result)
    return spark.read.schema(packed.schema).parquet(result)
