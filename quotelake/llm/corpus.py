"""The corpus operators, each applied to its whole table under a folder of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import binary_codes, bpe_codec, collocations, common_lines, order_minhash, packing, page_archive, quality_rules
from quotelake.llm import secret_scan, sharding, token_counts, url_filter
from quotelake.llm.token_units import library_encoder
from quotelake.llm.work_tables import with_small_batches
from quotelake.session import new_work_dir

#: Host and path prefixes that are decided by hand.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SHARDS = 40
#: Ends a document in a packed sequence.
DOCUMENT_END = 2
#: Documents with more tokens are marked as over the limit.
TOKEN_LIMIT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return with_small_batches(spark.read.parquet(f"{folder}/{name}.parquet"))


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both."""
    tokenizer = tokenizer_file().decode()
    ids = table(spark, folder, "documents").select("doc_id", bpe_codec.encode(tokenizer)("text").alias("ids"))
    return ids.withColumn("decoded", bpe_codec.decode(tokenizer)("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return order_minhash.near_copies(table(spark, folder, "documents"), "doc_id", "text")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9."""
    return binary_codes.link_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")


def archived_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    archives = new_work_dir(spark, "archives")
    pages = table(spark, folder, "pages")
    page_archive.archive_pages(pages, "page_id", "url", "html", archives)
    kind = pages.schema["page_id"].dataType
    return page_archive.archived_pages(spark, archives).withColumns(
        {"page_id": F.col("page_id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})


def packed_texts(documents: DataFrame) -> DataFrame:
    """Tokenize documents and pack them into sequences of 4096 tokens; a document ends with its own mark."""
    encode = bpe_codec.ended_rows(library_encoder, "json", tokenizer_file(), end=DOCUMENT_END)
    return packing.pack(with_small_batches(documents), "doc_id", "text", encode=encode).withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"})


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return packed_texts(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    return sharding.deal(table(spark, folder, "documents").select("doc_id", "text"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document, by rules learned from the labels."""
    judged, _ = quality_rules.judge(table(spark, folder, "documents"), "doc_id", "text", table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans."""
    found = secret_scan.scan(table(spark, folder, "documents"), "doc_id", "text", new_work_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), "doc_id", "text", "json", tokenizer_file(),
                                       new_work_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"), "lang", "text")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines found and dropped in every document, and the digest of the text that is left."""
    return common_lines.drop_common_lines(table(spark, folder, "documents"), "doc_id", "text").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
