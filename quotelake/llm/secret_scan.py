"""Find credentials in texts, scanning each distinct text once per version of the rules.

Texts are content-addressed. A ledger table keeps the findings of every pair of
blob and rule version; a run scans only the pairs that are missing, appends
them, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from quotelake.llm.digest_tables import known_rows, one_row_each
from quotelake.session import path_exists, stored

#: Kinds of credential in report order: pattern, the group whose length counts, and its least length.
RULES = [
    ("assign", r"""(?=[pstaPSTA])(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
]
FINDINGS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))
LEDGER = StructType([StructField("blob", StringType()), StructField("rules", StringType()), StructField("spans", FINDINGS)])


def rules_version() -> str:
    """Names the rules by their content, so that any change to them is a new version."""
    return hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]


def spans_in(text: str, rules: list) -> list[dict]:
    """Leftmost matches of each kind, by start and then by kind; positions count code points."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


@F.arrow_udf(FINDINGS)
def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    rules = [(kind, re.compile(pattern), group, least) for kind, pattern, group, least in RULES]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for texts in batches:
        for first in range(0, len(texts), 500):
            yield pa.array([spans_in(text, rules) if text else [] for text in texts.slice(first, 500).to_pylist()], kind)


def scan(files: DataFrame, path: str, text: str, ledger: str) -> DataFrame:
    """``path``, ``blob`` (the text's SHA-256) and ``spans`` (kind, start, end) of every row of ``files``.

    ``path`` names the column that identifies a row, for example a file at a
    commit; ``ledger`` is the folder of the ledger table, made if missing. A NULL
    text counts as empty. Rows with equal paths each get their own text's findings.
    """
    spark, version = files.sparkSession, rules_version()
    blobs = stored(files.select(F.col(path).alias("path"),
                                F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob")), "blobs")
    known = known_rows(spark, ledger, LEDGER).where(F.col("rules") == version) if path_exists(spark, ledger) else None
    unseen = one_row_each(blobs, "blob", "path", known)
    texts = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    (texts.join(unseen, F.col("path").eqNullSafe(F.col("first_path")))
     .where(F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("blob"))
     .select("blob", F.lit(version).alias("rules"), find_secrets("text").alias("spans"))
     .dropDuplicates(["blob"])  # rows with equal paths
     .write.mode("append").parquet(ledger))
    # Blobs without findings need no join; equal entries appear twice only if two runs scanned at once.
    findings = (spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0))
                .dropDuplicates(["blob"]).select("blob", "spans"))
    return (blobs.join(stored(findings, "findings"), "blob", "left")
            .select("path", "blob", F.coalesce("spans", F.array().cast(FINDINGS)).alias("spans")))


def may_hold_secrets(text: Column) -> Column:
    """Whether any rule's pattern occurs in ``text``, whatever its length. Without one a text has no findings; NULL has none."""
    # Java's (?i) is ASCII-only by itself and knows no flag for it.
    found = [text.rlike(pattern.replace("(?ai:", "(?i:")) for _, pattern, _, _ in RULES]
    return F.coalesce(reduce(Column.__or__, found), F.lit(False))


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap become one mask. NULL texts stay NULL."""
    return mask_spans(text, spans, F.lit(mask))


def without_spans(text: str, spans: list[dict], mask: str) -> str:
    parts, at = [], 0
    for span in spans:  # in order of their starts
        if span["start"] >= at:
            parts += [text[at:span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


@F.arrow_udf(StringType())
def mask_spans(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans, masks in batches:
        yield pa.array([text.as_py() if not text.is_valid or not found.is_valid else without_spans(text.as_py(), found.as_py(), mask.as_py())
                        for text, found, mask in zip(texts, spans, masks)], pa.string())
