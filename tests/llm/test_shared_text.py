"""Phrases, common lines and spelling variants against plain Python versions, on made-up texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm import collocations, common_lines, corpus, spelling_variants
from quotelake.llm.phrase_index import PhraseIndex


@pytest.fixture(scope="module")
def documents():
    """Few words, so that phrases repeat; a licence line in many texts; empty, NULL and long texts; repeated rows."""
    rng = random.Random(3)
    words = ["the", "The", "of", "old", "Straße", "STRASSE", "É", "sea", "ship", "re-do", "1812", " x", "été"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", ";", "\v"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    rows = [(i, text(rng.randrange(120)) + rng.choice(["\n All rights RESERVED \t", "\nAll rights reserved", "", "\n\n"]), rng.choice(["en", "fr", None]))
            for i in range(90)]
    rows += [(100, None, "en"), (101, "", None), (102, "\n", "de"), (103, text(30_000), "en"), (104, "new york " * 40, "de"), (None, "a b", "en")]
    return rows + [(i, "exactly nine\nexactly ten" if i < 209 else "Exactly Ten\n\nexactly ten", "de") for i in range(200, 210)]


def frame(spark, rows, schema="doc_id long, text string, lang string"):
    return spark.createDataFrame(rows, schema)


def plain_collocations(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        found = []
        for phrase, a in n.items():
            if len(phrase) < 2 or a < 10:
                continue
            around = [m for longer, m in n.items() if m >= 10 and len(phrase) == 2 and len(longer) == 3 and phrase in (longer[:2], longer[1:])]
            if any(100 * m >= 50 * a for m in around):
                continue
            score, _, l, r = min((10**6 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k, n[phrase[:k]], n[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_a_plain_count(spark, documents, top):
    found = collocations.collocations(frame(spark, documents), "lang", "text", top=top)
    wanted = plain_collocations(documents, top)
    assert sorted(tuple(r) for r in found.collect()) == wanted and len(wanted) > 15


def test_scores_are_exact_beyond_64_bits(spark):
    found = collocations.collocations(frame(spark, [(1, "x y " * 150_000 + "y", "en")]), "lang", "text", most_words=2).collect()
    n = 150_000
    assert (found[0].phrase, found[0].a, found[0].score) == ("x y", n, 10**6 * n * n // (n * (n + 1)))


def test_phrase_index_equals_sliding_windows():
    rng = np.random.default_rng(5)
    for size in (1, 2, 50, 3000):
        words = rng.integers(0, 6, size)
        for length, found in enumerate(PhraseIndex(words, 4).phrases(), 1):
            windows = Counter(w for w in zip(*[words[i:].tolist() for i in range(length)]) if 0 not in w)
            assert dict(zip(map(tuple, found.words.tolist()), found.count.tolist())) == windows


def test_long_texts_are_cut_between_passages(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(collocations, "SHARD_BYTES", 50)
    texts = pa.array(["one two. " * 40, "no end " * 40, None, "a, b"])
    whole = b"".join(bytes(data) for data, _, _ in collocations.shards(texts))
    assert whole.decode() == "".join(t or "" for t in texts.to_pylist())
    assert all(data.tobytes().strip()[:1] in b".o" or rows[0] for data, _, rows in collocations.shards(texts))


def plain_lines(rows, least=10):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc, text))
    common = {k for k, docs in holders.items() if k and len(docs) >= least}
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out, common


def test_common_lines_equal_a_plain_version(spark, documents):
    wanted, common = plain_lines(documents)
    found = common_lines.drop_common_lines(frame(spark, documents), "doc_id", "text").collect()
    assert Counter(map(tuple, found)) == Counter(wanted)
    assert "exactly ten" in common and "exactly nine" not in common and "all rights reserved" in common


def test_repeated_rows_are_one_document_for_line_counts(spark):
    rows = [(1, "said once\nrest", "x")] * 20 + [(None, "left\nsaid twice", "x"), (None, "right\nsaid twice", "y")]
    found = common_lines.drop_common_lines(frame(spark, rows, "id long, text string, position string"), "id", "text", documents=2).collect()
    assert Counter(r.kept for r in found) == {"said once\nrest": 20, "left": 1, "right": 1}


def test_a_very_long_text_loses_its_common_lines(spark):
    lines = [f"line {i}" if i % 2 else "menu" for i in range(200_000)]
    found = common_lines.drop_common_lines(frame(spark, [(1, "\n".join(lines), ""), (2, "Menu", "")]), "doc_id", "text", documents=2).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in found} == {
        1: (200_000, 100_000, "\n".join(lines[1::2])), 2: (1, 1, "")}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_spelling_variants_equal_a_search_of_all_pairs(spark):
    rng = random.Random(8)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("aeinrstéß", k=rng.randrange(5, 11)))
        count = rng.choice([700, 3000])
        while count >= 4:
            words += [word] * count
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "a", "é", word[at] * 2]) + word[at + 1:]
            count //= rng.choice([2, 5, 6])
    words += [None, "", "banana"] + ["nabana"] * 5 + ["triple"] * 5 + ["tripel"] * 25 + ["tripla"] * 25 + ["triplb"] * 25
    found = spelling_variants.variants(spark.createDataFrame([(w, 1) for w in words], "token string, n int"), "token").collect()
    wanted = plain_variants(words)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert sum(form is not None and root != form for _, form, root, *_ in wanted) > 10


def test_signatures_are_not_sent_to_the_driver(spark):
    side = spark.range(10).select(F.col("id").cast("string").alias("signature"))
    joined = spelling_variants.on_signature(side, side)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 10


def test_words_are_runs_of_latin_letters(spark):
    texts = frame(spark, [(1, "Don't STOP Été-x ÉTÉ ŁódŹ 日本 a1b", ""), (2, None, ""), (3, "", "")])
    found = spelling_variants.words_of(texts.select("doc_id", "text"), "text").collect()
    assert [(r.doc_id, r.word) for r in found] == [(1, w) for w in ["don", "t", "stop", "Été".replace("T", "t"), "x", "ÉtÉ", "ód", "a", "b"]]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert collocations.collocations(none, "lang", "text").count() == 0
    assert common_lines.drop_common_lines(none, "doc_id", "text").count() == 0
    assert spelling_variants.variants(spelling_variants.words_of(none, "text"), "word").count() == 0


def test_corpus_tables(spark, documents, tmp_path):
    frame(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus.documents_without_common_lines(spark, str(tmp_path)).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert Counter(map(tuple, found)) == Counter((doc, n, dropped, digest(kept)) for doc, n, dropped, kept in plain_lines(documents)[0])
    assert sorted(map(tuple, corpus.document_phrases(spark, str(tmp_path)).collect())) == plain_collocations(documents, 2000)
