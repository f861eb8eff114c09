"""Every corpus query over whole tables, against plain Python versions of what it returns."""

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotelake.llm import corpus
from tests.llm.test_near_copies import grams, roots


@pytest.fixture(scope="module")
def texts(spark, table_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_str(corpus.tokenizer_file().decode())
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc: e.ids for doc, e in zip(texts, encoded)}, lambda found: tokenizer.decode(found, skip_special_tokens=False)


def by_first(frame):
    rows = frame.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def little_endian(found):
    return np.array(found, "<u4").tobytes()


def test_token_queries(spark, table_dir, texts, ids):
    encoded, decode = ids
    assert by_first(corpus.encoded_documents(spark, table_dir)) == {
        doc: (len(i), sha(little_endian(i)), sha(decode(i))) for doc, i in encoded.items()}
    assert by_first(corpus.document_tokens(spark, table_dir)) == {
        doc: (len(texts[doc].encode()), len(i), len(i) > 2048) for doc, i in encoded.items()}


def test_packed_documents_hold_every_id_once(spark, table_dir, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in corpus.packed_documents(spark, table_dir).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids[0])
    for doc, found in ids[0].items():
        whole, at = [*found, corpus.DOCUMENT_END], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(whole), zlib.crc32(little_endian(whole[at:at + r.length])))
            at += r.length
        assert at == len(whole)
    padding = total = 0
    for parts in sequences.values():
        used = 0
        for offset, length in sorted(parts):
            assert offset == used and length > 0
            used += length
        assert used <= 4096
        total += used
        padding += 0 if used & (used - 1) == 0 else 4096 - used
    assert padding <= 0.02 * total


def test_url_verdicts(spark, table_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "url").collect()}
    found = by_first(corpus.url_verdicts(spark, table_dir))
    assert set(found) == set(urls)
    for page, url in urls.items():
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in corpus.URL_RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert found[page][:3] == (host, path, rule) and found[page][3] in ({corpus.URL_RULES[rule]} if rule else {"allow", "block"})


def test_near_copy_classes(spark, table_dir, texts):
    sets = {doc: set(grams(text)) for doc, text in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert {doc: r[0] for doc, r in by_first(corpus.near_copy_classes(spark, table_dir)).items()} == roots(sets, links)


def test_linked_vectors(spark, table_dir):
    rows = spark.read.parquet(f"{table_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    units = np.array([r.embedding for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    names = [r.vec_id for r in rows]
    wanted = roots(names, [(names[a], names[b]) for a, b in np.argwhere(close) if a < b])
    found = by_first(corpus.linked_vectors(spark, table_dir))
    assert all(found[name][0] <= n for name, n in zip(names, close.sum(1))) and sum(f[0] for f in found.values()) >= 0.9 * close.sum()
    assert np.mean([found[name][1:] == (wanted[name], wanted[name] == name) for name in names]) >= 0.9


def test_archived_web_pages(spark, table_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{table_dir}/pages.parquet").select("page_id", "html").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    source = {page: first[html] if len(html) >= 100 else page for page, html in pages.items()}
    assert by_first(corpus.archived_web_pages(spark, table_dir)) == {
        page: (len(html), sha(html), "response" if source[page] == page else "revisit", None if source[page] == page else source[page]) for page, html in pages.items()}


def test_document_secrets(spark, table_dir, texts):
    kinds = {"assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
             "access": ("AKIA[A-Z0-9]+", 0, 18), "hex": ("[0-9a-f]+", 0, 16)}
    found = by_first(corpus.document_secrets(spark, table_dir))
    for doc, text in texts.items():
        spans = sorted((m.start(), at, f"{kind}:{m.start()}:{m.end()}") for at, (kind, (pattern, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        joined, counts = ",".join(s for *_, s in spans), Counter(at for _, at, _ in spans)
        assert found[doc] == (counts[0], counts[1], counts[2], sha(joined), joined)


def test_document_quality(spark, table_dir, texts):
    found = by_first(corpus.document_quality(spark, table_dir))
    for doc, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + i for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert found[doc][:6] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and found[doc][6])
