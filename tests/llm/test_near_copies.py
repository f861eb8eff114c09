"""Near copies of texts and vectors against all-pairs comparisons."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from quotelake.llm import binary_codes, order_minhash
from quotelake.llm.components import components


def roots(nodes, links):
    """Least reachable node of each node."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(200, 300)] + [(7, 7), (8, 9), (9, 8), (8, 9)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    rng.shuffle(links)
    found = components(spark.createDataFrame(links, "x long, y long")).collect()
    joined = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in found} == roots(joined, [(a, b) for a, b in links if a != b]) and len(found) == len(joined)
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def grams(text):
    """Occurrence-numbered five-grams of lower-cased words."""
    words, seen, out = (text or "").lower().split(), Counter(), []
    for at in range(max(len(words) - 4, min(len(words), 1))):
        gram = tuple(words[at:at + 5])
        out.append((gram, seen[gram]))
        seen[gram] += 1
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a base with edited copies at many distances, exact copies, a shared passage, odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base = [word() for _ in range(250)]
    passage = " ".join(word() for _ in range(60))
    rows = [" ".join(base)]
    for edits in [*range(1, 12)] * 12:
        copy = base[:]
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    rows += [" ".join(base)] * 40 + [" ".join(base).upper().replace(" ", "\n ")]
    rows += [f"{' '.join(word() for _ in range(90))} {passage}" for _ in range(30)]
    rows += [" ".join(base[125:] + base[:125])]  # the same five-grams in another order
    rows += [None, "", "  ", "one", "one", "two words", "same line here again now\n" * 3000, "same line here again now\n" * 3100]
    return list(enumerate(rows))


def test_near_copies_equal_an_all_pairs_search(spark, texts):
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc long, body string, id int, entry string")
    found = order_minhash.near_copies(frame, "doc", "body").collect()
    assert len(found) == len(texts) and all(r.kept == (r.doc == r.class_id) for r in found)
    sets = {i: grams(t) for i, t in texts}
    counts = {i: set(g) for i, g in sets.items()}
    swapped = next(i for i, t in texts if t and i > 140 and t.split()[:1] == texts[0][1].split()[125:126])
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if counts[a] and swapped not in (a, b)
             and len(counts[a] & counts[b]) >= 0.8 * len(counts[a] | counts[b])]
    wanted = roots(sets, links)
    assert {r.doc: r.class_id for r in found} == wanted
    assert wanted[swapped] == swapped


def test_near_copies_among_short_texts(spark):
    """Pairs at or just above the threshold, made up for the test: words are added or replaced at the ends."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=7))
    pairs = []
    for size, dropped, other_size in [(8, 0, 9), (9, 0, 10), (13, 1, 13), (31, 3, 31)] * 60:
        words = [word() for _ in range(dropped + other_size)]
        pairs.append((words[:size], words[dropped:]))
    # One phrase in many texts that are no near copies.
    phrase = [word() for _ in range(7)]
    alone = [phrase + [word() for _ in range(3)] for _ in range(200)]
    rows = [(i, " ".join(words)) for i, words in enumerate([w for pair in pairs for w in pair] + alone)]
    classes = {r.doc: r.class_id for r in order_minhash.near_copies(spark.createDataFrame(rows, "doc long, body string"), "doc", "body").collect()}
    sets = {i: set(grams(t)) for i, t in rows}
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert all(near(a, a + 1) for a in range(0, 2 * len(pairs), 2))
    assert classes == {i: i - i % 2 if i < 2 * len(pairs) else i for i, _ in rows}


def test_near_copies_of_nothing_and_of_repeated_rows(spark):
    schema = "doc long, body string"
    assert order_minhash.near_copies(spark.createDataFrame([], schema), "doc", "body").count() == 0
    twice = order_minhash.near_copies(spark.createDataFrame([(5, "a b c d e f")] * 3 + [(6, None)] * 2, schema), "doc", "body")
    assert Counter((r.doc, r.class_id) for r in twice.collect()) == {(5, 5): 3, (6, 6): 2}


def test_alignment_similarity():
    a = np.arange(100, dtype="<u4")
    assert order_minhash.aligned_similarity(a, a) == 1.0
    assert order_minhash.aligned_similarity(a, a[5:]) == 0.95
    assert order_minhash.aligned_similarity(a, np.concatenate([a[10:], a[:10]])) == 90 / 110


def test_vector_links_equal_an_all_pairs_search(spark):
    random_ = np.random.default_rng(2)
    far = random_.standard_normal((600, 64))
    centre = random_.standard_normal(64)
    spread = centre + random_.standard_normal((150, 64)) * random_.uniform(0.05, 0.6, (150, 1))
    vectors = [*far.tolist(), *spread.tolist(), *[spread[0].tolist()] * 50, (spread[1] * 1e200).tolist(), *(far[:5] * -1).tolist()]
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] + [1.0] * 63, [None] + [1.0] * 63, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    found = {r.key: r for r in binary_codes.link_vectors(
        spark.createDataFrame(rows, "key long, v array<double>, id string"), "key", "v").collect()}
    units = binary_codes.unit(np.array(vectors))
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    links = [(a, b) for a, b in np.argwhere(close).tolist() if a < b]
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.95 * close.sum()
    assert all(found[i].n_links <= close[i].sum() for i in range(len(vectors)))
    wanted = roots(range(len(rows)), links)
    assert np.mean([found[i].component_id == wanted[i] for i in range(len(rows))]) > 0.98
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(rows)))


def test_vector_links_without_usable_vectors(spark):
    schema = "key long, v array<float>"
    assert binary_codes.link_vectors(spark.createDataFrame([], schema), "key", "v").count() == 0
    assert [tuple(r) for r in binary_codes.link_vectors(spark.createDataFrame([(1, None)], schema), "key", "v").collect()] == [(1, 0, 1, True)]
    pair = binary_codes.link_vectors(spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [-1.0])], schema), "key", "v")
    assert {r.key: (r.n_links, r.component_id) for r in pair.collect()} == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_vectors_of_every_length_are_linked(spark):
    random_ = np.random.default_rng(3)
    rows = [[2.0] * 3] * 5 + [[1.0, 2.0], [2.0, 4.0], [1.0], [-1.0]] + [(np.ones(20) + random_.normal(0, 0.2, 20)).tolist() for _ in range(30)]
    found = {r.key: (r.n_links, r.component_id) for r in binary_codes.link_vectors(
        spark.createDataFrame(list(enumerate(rows)), "key long, v array<double>"), "key", "v").collect()}
    close = lambda a, b: len(a) == len(b) and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)
    links = [(a, b) for a, b in itertools.combinations(range(len(rows)), 2) if close(rows[a], rows[b])]
    wanted, ends = roots(range(len(rows)), links), Counter(n for pair in links for n in pair)
    assert {k: component for k, (_, component) in found.items()} == wanted
    assert sum(n for n, _ in found.values()) >= 0.95 * 2 * len(links) and found[5] == found[6] == (1, 5)
    assert all(n <= ends[k] for k, (n, _) in found.items())


def test_pages_with_a_common_frame_meet_by_their_own_text(spark, monkeypatch):
    """Made-up pages: a frame of 90 words and 40 of their own; every tenth is a near copy of the one before."""
    monkeypatch.setattr(order_minhash, "CROWD", 20)
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    frame, pages = [word() for _ in range(90)], []
    for page in range(1200):
        own = [word() for _ in range(40)] if page % 10 else pages[-1][20:60][:-1] + ["changed"] if pages else [word() for _ in range(40)]
        pages.append(frame[:20] + own + frame[20:])
    found = order_minhash.near_copies(spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc long, body string"), "doc", "body")
    assert {r.doc: r.class_id for r in found.collect()} == {i: i - 1 if i and i % 10 == 0 else i for i in range(1200)}


def test_full_table_entries_are_compared_in_blocks(spark, monkeypatch):
    """A large group of near but unequal vectors, made up for the test, beside others; some are repeated."""
    random_ = np.random.default_rng(4)
    centre = random_.standard_normal(32)
    rows = [*(centre + random_.normal(0, 0.3, (500, 32))).tolist(), *random_.standard_normal((300, 32)).tolist()]
    frame = spark.createDataFrame(list(enumerate([*rows, *rows[:20] * 3])), "key long, v array<double>")
    found = []
    for pairs, block in ((10**9, 1000), (50, 70)):
        monkeypatch.setattr(binary_codes, "JOINED_PAIRS", pairs)
        monkeypatch.setattr(binary_codes, "BLOCK", block)
        found.append({r.key: tuple(r)[1:] for r in binary_codes.link_vectors(frame, "key", "v").collect()})
    joined, blocked = (sum(n for n, *_ in rows.values()) for rows in found)
    units = binary_codes.unit(np.array([*rows, *rows[:20] * 3]))
    links = int((units @ units.T >= 0.9).sum()) - len(units)
    assert 0.95 * links <= joined <= blocked <= links
    assert {k: r[1] for k, r in found[0].items()} == {k: r[1] for k, r in found[1].items()}
