"""Remove lines that many documents share, such as menus, notices and licence texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.ascii_text import SPACE, lower_ascii
from quotelake.session import stored


def line_key(line: Column) -> Column:
    """What makes two lines the same: the line without white space at its ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(SPACE)))


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body's inner functions use it."""
    return F.transform(F.array(value), body)[0]


def without_positions(lines: Column, dropped: Column) -> Column:
    """The ``lines`` whose position (from 0) isn't in the sorted list ``dropped``, in time linear in the lines."""
    gap = lambda at, i: at - F.when(i > 0, dropped[i - 1]).otherwise(-1) - 1
    flags = F.flatten(F.transform(dropped, lambda at, i: F.concat(F.array_repeat(F.lit(False), gap(at, i).cast("int")), F.array(F.lit(True)))))
    return let(flags, lambda flag: F.filter(lines, lambda line, i: ~F.coalesce(F.get(flag, i), F.lit(False))))


def drop_common_lines(docs: DataFrame, doc_id: str, text: str, documents: int = 10) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept`` (the text without its common lines) of every row.

    Lines end at a line feed. A line is common if lines of the same key (see ``line_key``) are found in
    ``documents`` documents or more; it then goes from every document, each time it occurs. Lines of white space
    alone stay. A NULL or empty text is one empty line. A document is an id with its text, so repeated rows count once,
    while rows that share an id, or have none, but differ in text count separately.

    Only digests and positions of lines are shuffled for counting. A line found in a third of all documents is
    counted in each task first, and joined against a written table, so that Spark knows its size.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    lines = stored(rows.select("id", "content", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
                   .withColumn("key", line_key(F.col("line"))).where("key != ''")
                   .select("id", "content", "position", F.unhex(F.md5("key")).alias("line")), "line-digests")
    common = stored(lines.select("line", "id", "content").distinct().groupBy("line").count()
                    .where(F.col("count") >= documents).select("line"), "common-lines")
    dropped = stored(lines.join(common, "line").groupBy("id", "content").agg(F.sort_array(F.collect_set("position")).alias("dropped")),
                     "dropped-lines").select(F.col("id").alias("_id"), F.col("content").alias("_content"), "dropped")
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left")
    split = F.split("text", "\n", -1)
    kept = let(F.struct(split.alias("lines"), F.col("dropped").alias("dropped")),
               lambda doc: F.array_join(without_positions(doc.lines, doc.dropped), "\n"))
    return joined.select(F.col("id").alias(doc_id), F.size(split).cast("long").alias("n_lines"),
                         F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                         F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept"))
