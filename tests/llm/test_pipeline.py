"""The corpus pipeline on made-up documents."""

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from quotelake.llm.id_filter import marked, rows_with
from quotelake.session import checkpoint_root


def test_stages_keep_clean_documents_and_act_on_the_others(spark, table_dir):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    clean = [words(80) for _ in range(12)]
    copy = clean[0].rsplit(" ", 1)[0] + " changed"
    secret = f"{words(70)} password=made0up0for0the0test end"  # a credential made up for the test
    texts = [*clean, copy, clean[1], secret, secret, "too short", "the same words " * 100, None, ""]
    rows = [(1000 + i, t, "en", "s", len(t or ""), "x") for i, t in enumerate(texts)] + [(None, clean[5], None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string"
    docs = spark.createDataFrame(rows, schema)
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality rules"](spark, docs, table_dir).cache()
    assert good.columns == docs.columns
    assert {r.doc_id for r in good.collect()} == {*range(1000, 1016), None}
    single = stages["near copies"](spark, good, table_dir).cache()
    # The row without an id is a copy of document 1005.
    assert sorted(r.doc_id for r in single.collect()) == [*range(1000, 1012), 1014]
    masked = stages["secrets"](spark, single, table_dir).cache()
    texts_now = {r.doc_id: r for r in masked.collect()}
    assert texts_now[1014].text == secret.replace("password=made0up0for0the0test", "[secret]")
    assert texts_now[1014].n_chars == len(texts_now[1014].text) and texts_now[1003].text == clean[3]
    packed = stages["packing"](spark, masked, table_dir)
    assert {r.doc_id for r in packed.collect()} == set(texts_now)
    for stage in stages.values():
        assert stage(spark, docs.limit(0), table_dir).count() == 0


def test_one_of_equal_texts_stays_whatever_the_ids(spark, table_dir):
    """Rows made up for the test: ids that repeat or are missing."""
    text, other = "one two three four five six seven eight", "nine ten eleven twelve thirteen fourteen fifteen"
    rows = [(1, text), (1, text), (None, text), (2, text + " nine"), (3, other), (3, "another text " * 9), (None, other), (None, None), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter(r.text for r in dict(corpus_pipeline.STAGES)["near copies"](spark, docs, table_dir).collect())
    assert kept == Counter([text + " nine", other, "another text " * 9, None, ""])


def test_a_finished_run_leaves_only_its_result(spark, table_dir):
    folder = Path(checkpoint_root(spark).removeprefix("file:")) / "quotelake"
    before = {f.name for f in folder.iterdir()} if folder.exists() else set()
    packed = corpus_pipeline.run(spark, table_dir)
    assert packed.count() > 0
    left = {f.name for f in folder.iterdir()} - before
    assert len(left) == 1 and left.pop().startswith("prepared-corpus")


def test_rows_that_skip_the_join_by_ids_are_others(spark):
    """Every row with a listed id is marked, nearly no other one is, and rows without an id never match."""
    rows = spark.range(20000).selectExpr("if(id % 1000 = 7, null, id) as id", "id as was").unionByName(spark.range(50).selectExpr("id", "id as was"))
    ids = rows.where("id % 100 = 3").select("id")
    marks = Counter((r.listed, r.may) for r in marked(rows, ids, "id", "may").selectExpr("coalesce(id % 100 = 3, false) as listed", "may").collect())
    assert marks[True, True] == 201 and marks[True, False] == 0 and marks[False, True] < 50
    assert sum(marks.values()) == 20050
    found = rows_with(rows, ids, "id")
    assert found.columns == rows.columns
    assert Counter(r.was for r in found.collect()) == Counter([*range(3, 20000, 100), 3])
    assert rows_with(rows, ids.limit(0), "id").isEmpty()
