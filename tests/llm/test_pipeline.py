"""Each stage of the corpus pipeline against a plain version, on made-up documents."""

import random

import pytest
from plain_versions import similar

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _text string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    known = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(500)]
    return lambda n: " ".join(rng.choices(known, k=n))


def run(spark, stage, texts):
    rows = [(i, t, "en", "s", len(t or ""), "own") for i, t in texts]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    kept = stage(spark, docs, "").select(docs.columns).collect()
    assert all((r.lang, r.source, r._text) == ("en", "s", "own") for r in kept)
    return sorted([(r.doc_id, r.text) for r in kept], key=repr), kept


def test_quality_rules_reject_junk_alone(spark, words):
    clean = [(i, words(80)) for i in range(20)]
    junk = [(100, "### $$$ %%% " * 30), (101, "SHOUTING WORDS " * 40), (102, "same line of text\n" * 40), (103, None)]
    assert run(spark, pipeline.quality_rules, clean + junk)[0] == sorted(clean, key=repr)


def test_exact_copies_leave_the_largest_id(spark, words):
    a, b = words(30), words(30)
    texts = [(1, a), (2, a), (2, a), (3, b), (None, b), (4, ""), (5, None), (6, a + " ")]
    assert run(spark, pipeline.exact_copies, texts)[0] == sorted([(2, a), (3, b), (5, None), (6, a + " ")], key=repr)


def test_near_copies_leave_one_of_each_group(spark, words):
    base = [words(200) for _ in range(4)]
    texts = [(10 * g + i, f"{text} {words(i)}".strip()) for g, text in enumerate(base) for i in range(5)]
    groups = {i: component for i, _, component in similar(texts, 5, 80)}
    kept = [i for i, _ in run(spark, pipeline.near_copies, texts)[0]]
    assert sorted(groups[i] for i in kept) == sorted(set(groups.values())) and len(kept) < len(texts)


def test_passages_go_once_and_half_characters_with_them(spark, words):
    passage = words(40)
    # The two letters after the passage share their first byte, so the cut goes through the second one.
    texts = [(1, f"first � {passage}é"), (2, f"{passage}è second �\x01b"), (3, None), (4, words(9))]
    found, kept = run(spark, pipeline.repeated_passages, texts)
    assert found == [(1, texts[0][1]), (2, " second �\x01b"), (3, ""), (4, texts[3][1])]
    assert all(r.n_chars == len(r.text) for r in kept)


def test_all_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
