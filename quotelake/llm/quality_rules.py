"""Text statistics and a learned, readable list of quality rules.

Rules are learned by sequential covering: each is grown by adding the threshold
that best separates labelled bad texts from good ones, pruned on texts set aside,
and its texts are taken out before the next is sought. The list becomes one ordered
Spark conditional. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.session import stored


#: White space between words, as a character class and as plain characters.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Least words of a text, and most percent of its words in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 50

#: What rules may test: shares, so that they mean the same for short and long texts.
FEATURES = {
    "words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: ratio("word_chars", "n_words"),
    "symbols_per_word": lambda: ratio("n_symbols", "n_words"),
    "repeated_lines": lambda: ratio("n_dup_lines", "n_lines"),
    "repeated_words": lambda: ratio("n_repeat_words", "n_words"),
    "words_per_line": lambda: ratio("n_words", "n_lines"),
}


def ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more, the first one included.

    Each window becomes its hash and position. Sorted, equal windows are neighbours.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.struct(F.xxhash64(word, words[at + 1], words[at + 2]).alias("hash"), at.alias("at")))

    def covered(ordered: Column) -> Column:
        same = lambda x, other: F.get(ordered, other)["hash"] == x["hash"]
        twice = F.filter(ordered, lambda x, at: same(x, at + 1) | same(x, at - 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    return let(F.sort_array(windows), covered)


def text_statistics(texts: DataFrame, text: str) -> DataFrame:
    """Add word, symbol, line and repetition counts (long). A NULL text has none of anything."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, f"{SPACE_CLASS}+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE_CHARS))) > 0)
    from_words = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    from_lines = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counts = texts.withColumns({
        "_words": from_words, "_lines": from_lines,
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long")})
    return counts.select(*[c for c in counts.columns if c not in ("_words", "_lines")], "_words.*", "_lines.*")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above a threshold, or at most it."""

    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & condition.holds()
    return holds


def decision_list(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a text, or 0 if none does. Needs the columns of FEATURES."""
    number = F.lit(0)
    for at in reversed(range(len(rules))):
        number = F.when(matches(rules[at]), at + 1).otherwise(number)
    return number


def bin_of(value: Column, cuts: list[float]) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value)) if cuts else F.lit(0)


def learn_rules(examples: DataFrame, bad: str, features: list[str], most_rules: int = 8, most_conditions: int = 3,
                thresholds: int = 32, precision: float = 0.9) -> list[Rule]:
    """Learn rejecting rules from all labelled rows; ``bad`` is 1, 0 or NULL (no label).

    A rule is kept if at least ``precision`` of the set-aside rows that it rejects are
    bad. No labels of one of the classes: no rules. Each step reads one aggregated histogram.
    """
    rows = examples.where(F.col(bad).isNotNull()).select(*features, F.col(bad).cast("int").alias("bad"))
    steps = [at / thresholds for at in range(1, thresholds)]
    cuts = rows.agg(*[F.percentile_approx(f, steps, 2000).alias(f) for f in features]).first()
    cuts = {f: sorted({*(cuts[f] or [])}) for f in features}
    # Bins keep the steps small: rows that fall between the same thresholds are counted together.
    bins = rows.select("bad", (F.pmod(F.xxhash64(*features), F.lit(3)) == 0).alias("aside"),
                       *[bin_of(F.col(f), cuts[f]).alias(f) for f in features])
    left = stored(bins.groupBy(*bins.columns).agg(F.count("*").alias("n")), "quality-bins")
    totals = (F.coalesce(F.sum(F.col("n") * F.col("bad")), F.lit(0)).alias("bad"),
              F.coalesce(F.sum(F.col("n") * (1 - F.col("bad"))), F.lit(0)).alias("good"))

    def grown() -> Rule:
        rule: Rule = ()
        while len(rule) < most_conditions:
            covered = left.where(~F.col("aside") & matches(rule))
            counts = (covered.select("bad", "n", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin"))
                                                                     for f in features])).alias("at"))
                      .groupBy("at.feature", "at.bin").agg(*totals).collect())
            bad_all = sum(c.bad for c in counts) // len(features)
            good_all = sum(c.good for c in counts) // len(features)
            if not bad_all or not good_all:
                break
            best, choice = 0.0, None
            for feature in features:
                own = sorted((c.bin, c.bad, c.good) for c in counts if c.feature == feature)
                bad_low = good_low = 0
                for at, n_bad, n_good in own[:-1]:
                    bad_low, good_low = bad_low + n_bad, good_low + n_good
                    for above, p, n in ((False, bad_low, good_low), (True, bad_all - bad_low, good_all - good_low)):
                        gain = p * (math.log2(p / (p + n)) - math.log2(bad_all / (bad_all + good_all))) if p else 0.0
                        if gain > best:
                            best, choice = gain, Condition(feature, above, at)
            if choice is None:
                break
            rule += (choice,)
        return rule

    rules: list[Rule] = []
    while len(rules) < most_rules and (rule := grown()):
        prefixes = [rule[:size] for size in range(1, len(rule) + 1)]
        aside = left.where("aside").agg(*[F.struct(*[F.coalesce(F.sum(F.when(matches(p), F.col("n") * side)), F.lit(0)).alias(name)
                                                     for name, side in (("bad", F.col("bad")), ("good", 1 - F.col("bad")))])
                                          .alias(str(at)) for at, p in enumerate(prefixes)]).first()
        worth = [(c.bad - c.good) / (c.bad + c.good) if c.bad + c.good else -1.0 for c in aside]
        pruned = prefixes[worth.index(max(worth))]
        if max(worth) < 2 * precision - 1:
            break
        rules.append(pruned)
        left = left.where(~matches(pruned))
    found = [Condition(c.feature, c.above, cuts[c.feature][int(c.threshold)]) for rule in rules for c in rule]
    if not found:
        return []
    # Between the nearest labelled values on either side, a threshold lies in the middle.
    value = [F.col(c.feature) for c in found]
    gaps = rows.agg(*[F.struct(F.max(F.when(v <= c.threshold, v)).alias("below"), F.min(F.when(v > c.threshold, v)).alias("over"))
                      .alias(str(at)) for at, (c, v) in enumerate(zip(found, value, strict=True))]).first()
    middle = iter([Condition(c.feature, c.above, (gap.below + gap.over) / 2) for c, gap in zip(found, gaps, strict=True)])
    return [tuple(next(middle) for _ in rule) for rule in rules]


def judge(texts: DataFrame, text_id: str, text: str, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """Statistics, ``base_failed`` and ``kept`` of every row, and the rules that were learned.

    ``labels`` has ``text_id`` and ``quality`` (1 good, 0 bad). Texts that fail the
    base limits are rejected; the learned list judges the others.
    """
    counts = stored(text_statistics(texts.select(F.col(text_id).alias("text_id"), F.col(text).alias("text")), "text")
                    .drop("text"), "text-statistics")
    counts = counts.withColumn("base_failed", base_failed())
    features = counts.withColumns({name: value() for name, value in FEATURES.items()})
    labelled = (features.join(labels.select(F.col(text_id).alias("text_id"), (F.col("quality") == 0).cast("int").alias("bad")), "text_id")
                .where("not base_failed"))
    rules = learn_rules(labelled, "bad", list(FEATURES))
    judged = features.withColumn("kept", ~F.col("base_failed") & (decision_list(rules) == 0))
    return judged.drop(*FEATURES).withColumnRenamed("text_id", text_id), rules
