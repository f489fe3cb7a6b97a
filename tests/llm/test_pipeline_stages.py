"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars int, slot int, _block int, _window int"
WORDS = "the loan was paid in full by a new owner of this house and that car before they had to call our bank for more time".split()


def docs(spark, texts):
    """Made-up documents; the last three columns bear names that the stages use inside."""
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, len(t or ""), i, i, i) for i, t in enumerate(texts)], COLUMNS)


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def test_near_duplicates_leave_one_of_each_group(spark):
    rng = random.Random(2)
    a, b = prose(rng, 80), prose(rng, 80)
    table = docs(spark, [a, b, a, a + " Really so", None, "", None, "two words", "two words"])
    kept = corpus_pipeline.near_duplicates(spark, table, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 4, 5, 6, 7] and all(r.slot == r.doc_id for r in kept)


def test_line_dedup_drops_a_shared_passage_and_counts_anew(spark):
    rng = random.Random(3)
    shared, own = prose(rng, 60), [prose(rng, 90) for _ in range(3)]
    table = docs(spark, [f"{own[0]}\n{shared}", f"{shared}\n{own[1]}", own[2], None, ""])
    rows = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.line_dedup(spark, table, "").collect()}
    assert rows == {0: (own[0], len(own[0])), 1: (own[1], len(own[1])), 2: (own[2], len(own[2])), 3: (None, 0), 4: ("", 0)}


def test_quality_rules_reject_what_is_no_text(spark):
    rng = random.Random(4)
    good = [" ".join(prose(rng, 12) for _ in range(12)) for _ in range(30)]
    bad = [None, "", "a b c", "# $ % " * 60, "win now " * 100]
    kept = {r.doc_id for r in corpus_pipeline.quality_rules(spark, docs(spark, good + bad), "").collect()}
    assert kept == set(range(30))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_every_stage_keeps_the_columns_and_takes_an_empty_table(spark, name, stage):
    table = docs(spark, ["x"]).limit(0)
    out = stage(spark, table, "")
    assert out.count() == 0 and (out.columns == table.columns or name == "best-fit packing")
