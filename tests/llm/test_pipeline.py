"""The order of the source mix in packed sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from loanbook.llm import queries


def test_sources_hold_their_weights_over_the_sequences(spark, monkeypatch):
    monkeypatch.setattr(queries, "MIX_BLOCK_BYTES", 8000)
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choices(["loan", "rate", "bank", "term", "note"], k=n))
    # Made-up sources of equal size: one of long texts with a very long one, and one of short texts.
    texts = [(i, words(1500), "long") for i in range(180)] + [(999, words(30_000), "long")] + [(1000 + i, words(100), "short") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    rows = corpus_pipeline.packed_sequences(spark, corpus_pipeline.source_mix(spark, docs, ""), "").collect()
    last = max(r.sequence_id for r in rows)
    assert {r.sequence_id for r in rows} == set(range(last + 1)) and {r.doc_id for r in rows} == {t[0] for t in texts}
    for part in range(1, 5):
        ids = {kind: sum(r.length for r in rows if r.sequence_id <= part * last / 5 and (r.doc_id < 1000) == kind) for kind in (True, False)}
        assert abs(ids[True] / sum(ids.values()) - 0.5) < 0.08
