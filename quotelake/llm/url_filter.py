"""Allow or block URLs: curated host and path rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the character n-grams, and the number of hashed features.
GRAM = 3
FEATURES = 1 << 15
#: Most labelled URLs that a classifier is trained on, chosen by hash.
TRAINING_URLS = 20_000


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty without a URL."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_fits(rule: str, host: Column, path: Column) -> Column:
    """Whether a rule such as ``example.org/en/`` covers the host or a parent domain of it, and the start of the path."""
    domain, slash, prefix = rule.partition("/")
    return ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(slash + prefix))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or NULLs. ``rules`` is a short curated list."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        fits = rule_fits(text, host, path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def grams(name: str, text: Column) -> Column:
    """Character n-grams with their part's name; a mark on each side makes starts and ends visible."""
    letters = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
    cut = lambda c: F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(c) - GRAM + 1)),
                                lambda at: F.concat(F.lit(f"{name}:"), F.array_join(F.slice(c, at, GRAM), "")))
    # A lambda's argument is computed once for the row, not once for each n-gram.
    return F.transform(F.array(letters), cut)[0]


def with_grams(urls: DataFrame, host: str, path: str) -> DataFrame:
    return urls.withColumn("_grams", F.concat(grams("host", F.col(host)), grams("path", F.col(path))))


def train(labelled: DataFrame, host: str, path: str, blocked: str, training_urls: int = TRAINING_URLS) -> PipelineModel | None:
    """Fit the classifier on labelled URLs; ``blocked`` is 1 for URLs to block, 0 for others, NULL for no label.

    At most ``training_urls`` distinct URLs are used, the first by hash. Returns None when
    the labels hold fewer than two classes.
    """
    sample = (labelled.select(host, path, F.col(blocked).cast("double").alias("label")).where("label is not null")
              .distinct().withColumn("_order", F.xxhash64(host, path)).orderBy("_order", host, path, "label")
              .limit(training_urls))
    rows = with_grams(sample, host, path).select("_grams", "label")
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    features = hashing.transform(rows).select("_features", "label").persist()
    try:
        if features.select("label").distinct().count() < 2:
            return None
        regression = LogisticRegression(featuresCol="_features", labelCol="label", predictionCol="_blocked",
                                        regParam=0.001, maxIter=40, standardization=False)
        return PipelineModel([hashing, regression.fit(features)])
    finally:
        features.unpersist()


def judge(urls: DataFrame, url: str, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every row.

    ``labelled`` (columns ``url``, ``blocked``) trains the classifier. Without it, the
    URLs that a rule decides are the labelled table, so that the classifier carries the
    rules over to hosts they don't name. URLs are allowed where no classifier can be
    trained. NULL and malformed URLs have an empty host and path and are judged alike.
    Existing columns named host, path, rule or verdict are replaced.
    """
    parts = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rule, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    parts = parts.withColumns({"rule": rule, "_ruled": verdict})
    if labelled is None:
        examples = parts.select("host", "path", (F.col("_ruled") == "block").cast("int").alias("blocked"))
    else:
        examples = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")
    model = train(examples, "host", "path", "blocked")
    if model is None:
        return parts.withColumn("verdict", F.coalesce("_ruled", F.lit("allow"))).drop("_ruled")
    scored = model.transform(with_grams(parts, "host", "path"))
    return scored.withColumn("verdict", F.coalesce("_ruled", F.when(F.col("_blocked") == 1, "block").otherwise("allow"))).drop(
        "_ruled", "_grams", "_features", "_blocked", "rawPrediction", "probability")
