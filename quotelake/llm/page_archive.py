"""Archive web pages as WARC records, storing each repeated payload once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.warc_source import register
from quotelake.session import stored

#: Payloads below this size are stored every time; a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
LISTED_COLUMNS = "record_id string, record_type string, refers_to string, payload_digest string, payload binary"
PAGE_URN = "urn:page:"
DIGEST_LABEL = "sha256:"


def page_of(record: Column) -> Column:
    """The page id in a record id."""
    return F.substring_index(F.rtrim(record, F.lit(">")), ":", -1)


def archive_pages(pages: DataFrame, page_id: str, url: str, html: str, folder: str) -> None:
    """Write one record per row: a response with its payload, or a revisit of an earlier response.

    Of equal payloads of at least 100 bytes, the one with the least page id is the response.
    NULL html is an empty payload; a NULL url has no target header. Rows that repeat
    the least page id are all responses.
    """
    register(pages.sparkSession)
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("target_uri"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = stored(rows.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("page_id").alias("first_id"), F.count("*").alias("rows")).where("rows > 1")
                      .select("digest", "first_id"), "repeated-payloads")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    urn = lambda column: F.concat(F.lit(f"<{PAGE_URN}"), column.cast("string"), F.lit(">"))
    (rows.join(repeated, "digest", "left").select(
        urn(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(revisit, urn(F.col("first_id"))).alias("refers_to"),
        F.concat(F.lit(DIGEST_LABEL), "digest").alias("payload_digest"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(folder))


def archived_pages(spark, folder: str) -> DataFrame:
    """Every page in the archives, with the size and digest of its payload as it is stored.

    A revisit has those of the response it refers to, or NULL if that is missing.
    """
    register(spark)
    records = spark.read.format("warc").schema(LISTED_COLUMNS).load(folder)
    records = stored(records.select(
        "record_id", "record_type", "refers_to", F.col("payload_digest").alias("label"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "archived-payloads")
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    # Responses of one page id can differ; the digest in the header tells which is meant.
    sources = (responses.groupBy(F.col("record_id").alias("refers_to"), "label")
               .agg(F.min(F.struct("payload_bytes", "payload_digest")).alias("source")))
    revisits = revisits.drop("payload_bytes", "payload_digest").join(sources, ["refers_to", "label"], "left").select(
        "record_id", "record_type", "refers_to", "label", "source.*")
    return responses.unionByName(revisits).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"))
