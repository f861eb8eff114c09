"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

A word's letters form a binary vector with one place for each letter and occurrence. One edit
changes at most two places, so vectors that are cut into parts agree outside two of them. Words
are joined on the exact content of the other parts, and a comparison of the words decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.ascii_text import lower_ascii
from quotelake.session import stored

#: Parts that the letters are cut into. More parts make fewer false candidates and more signatures.
PARTS = 7


def words_of(texts: DataFrame, text: str) -> DataFrame:
    """One row for each run of Latin letters in ``text``, A-Z lower-cased, in column ``word`` after the other columns."""
    runs = F.regexp_extract_all(text, F.lit("([A-Za-z\\u00C0-\\u00FF]+)"), F.lit(1))
    return texts.select(*[F.col(c) for c in texts.columns if c != text], F.explode(runs).alias("word")).withColumn("word", lower_ascii("word"))


def letter_parts(word: Column) -> list[Column]:
    """The sorted letters of each part; a letter always falls into the same part."""
    letters = F.array_sort(F.split(word, ""))
    return [F.array_join(F.filter(letters, lambda letter: F.ascii(letter) % PARTS == part), "") for part in range(PARTS)]


def signatures(parts: list[str], left_out: int, length: Column) -> Column:
    """The word length with the letters of all parts but ``left_out`` of them, for every choice of these."""
    return F.array(*[F.concat_ws("|", F.lit(",".join(map(str, out))), length, *[p for i, p in enumerate(parts) if i not in out])
                     for out in combinations(range(PARTS), left_out)])


def on_signature(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of both sides with one signature. The hint keeps Spark from sending a side to the driver and all
    executors: it takes the rows for as few as there are words, though each word has many signatures."""
    return a.join(b.hint("merge"), "signature")


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``a`` and ``b`` with their counts for every two words of ``vocabulary`` (``word``, ``n``) that are one edit apart."""
    names = [f"part{i}" for i in range(PARTS)]
    length = F.length("word")
    words = stored(vocabulary.select("word", "n", length.alias("length"), *[p.alias(name) for p, name in zip(letter_parts(F.col("word")), names)]),
                   "letter-parts")

    def side(name: str, left_out: int, length: Column) -> DataFrame:
        return words.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"), F.explode(signatures(names, left_out, length)).alias("signature"))

    one_edit = F.levenshtein("a", "b", 1) == 1
    # A replaced letter changes up to two parts of words of one length.
    replaced = on_signature(side("a", 2, F.col("length")), side("b", 2, F.col("length"))).where(F.col("a") < F.col("b"))
    # An inserted letter changes one part; the longer word looks among those that are shorter by one.
    inserted = on_signature(side("a", 1, F.col("length")), side("b", 1, F.col("length") - 1))
    return stored(replaced.where(one_edit).unionByName(inserted.where(one_edit)).drop("signature").distinct(), "near-words")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every row of ``forms`` (``word``, ``form``): where following the forms ends.

    Each round doubles the steps taken. Forms must lead to ever more frequent words, so they end.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def variants(words: DataFrame, word: str, letters: int = 6, count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with its more usual form.

    ``words`` has a row for each occurrence in column ``word``; NULLs are left out. Words of at least
    ``letters`` code points and ``count`` occurrences (``n``) are compared. ``n_near`` counts those one edit
    away. The most frequent of them (of equal ones the first in code-point order) is the word's ``form``, with
    ``form_n`` occurrences, if it is at least ``ratio`` times as frequent; otherwise both are NULL.
    ``root`` is where following the forms ends: the word itself if it has none.

    Occurrences are counted in each task before the shuffle, so a very frequent word costs a row per task.
    """
    vocabulary = stored(words.select(F.col(word).alias("word")).where(F.length("word") >= letters)
                        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count), "vocabulary")
    pairs = near_pairs(vocabulary)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(pairs.select("b", "a", "n_a"))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    best = -F.col("_best.less")
    formed = F.col("n") * ratio <= best
    judged = stored(vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.when(formed, F.col("_best.near")).alias("form"), F.when(formed, best).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")), "forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
