"""Near-duplicates, quality, boilerplate lines, licences and the source mix on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import jaccard_join, licences, line_templates, mixing, quality
from loanbook.llm.components import components

COLUMNS = "doc_id long, text string, source string, slot string, n_dropped string"


def table(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, (sources or {}).get(i, "web"), "x", "y") for i, t in enumerate(texts)], COLUMNS)


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_brute_force(texts) -> list[tuple[int, int]]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.fixture(scope="module")
def near_copies() -> list[str | None]:
    """Made-up texts: a group of edited copies, a shared passage, short texts and odd rows."""
    rng = random.Random(11)
    base, passage, texts = prose(rng, 160), prose(rng, 60), []
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12] * 4:
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
        texts.append(" ".join(words))
    texts += [" ".join(prose(rng, 20) + passage + prose(rng, 20)) for _ in range(20)]
    for n in range(1, 14):
        words = prose(rng, n)
        texts += [" ".join(words), "\t".join(words).upper(), " ".join([*words, "more"]), " ".join(words[1:])]
    return [*texts, None, "", " \n", "a b c d e f " * 400]


def test_near_duplicates_equal_brute_force(spark, near_copies, monkeypatch):
    want = groups_by_brute_force(near_copies)
    for block in (1000, 7):  # also with families that span several blocks
        monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
        rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(table(spark, near_copies)).collect()}
        assert [rows[i] for i in range(len(near_copies))] == want


def test_signatures_of_one_smallest_owner_link_in_one_place_unless_they_are_many():
    owners, codes = np.repeat(np.arange(50), 40), np.arange(2000, dtype=np.uint64)
    few = jaccard_join.link_buckets(owners, np.full(2000, 2), codes, 16)
    assert all(len(set(few[owners == i])) == 1 for i in range(50)) and len(set(few)) > 8
    many = jaccard_join.link_buckets(np.zeros(2000, np.int64), np.full(2000, 50_000), codes, 16)
    assert len(set(many)) == 16


def test_size_bands_hold_every_similar_pair():
    bands = jaccard_join.size_bands(0.75, 3000)
    for a in range(1, 2000):
        assert any(low <= a and int(a / 0.75) <= high for low, high in bands)


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(-3, 7), (7, 7)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: -3 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def brute_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    sentence = lambda: " ".join(prose(rng, 9)).capitalize() + "."
    good = [" ".join(sentence() for _ in range(12)) for _ in range(60)]
    loud = [re.sub(r"\.? ", "!! ", g.upper()) for g in good[:8]]
    signs = [re.sub(r"\.? ", "*** ", g) for g in good[8:16]]
    odd = [None, "", "\n \n", "a\na\n a\né é", "x y " * 40, "one two " * 3 + "\n" + "one two " * 3]
    texts = good + loud + signs + odd
    rows = {r.doc_id: r for r in quality.score_documents(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:6] == brute_counts(text)
        assert rows[i].base_failed == (rows[i].n_words < 20 or 100 * rows[i].n_repeat_words > 30 * rows[i].n_words)
    assert [rows[i].kept for i in range(len(texts))] == [True] * len(good) + [False] * (len(texts) - len(good))
    kept = quality.keep_good_documents(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(good))) and kept.columns == table(spark, []).columns


def test_quality_against_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    both = quality.score_documents(docs).join(labels.withColumnRenamed("quality", "label"), "doc_id").where("not base_failed")
    right = both.groupBy("label").agg(F.avg(F.when(F.col("kept") == (F.col("label") == 1), 1.0).otherwise(0.0)).alias("share"))
    assert all(r.share > 0.95 for r in right.collect())


def test_recurring_lines_go_and_copies_stay(spark, monkeypatch):
    rng = random.Random(4)
    own = [" ".join(prose(rng, 30)) for _ in range(12)]
    long = " ".join(prose(rng, 55))
    texts = [f"{t}\nPosted on 2024-01-{i + 10} by the site team\n{' '.join(prose(rng, 40))}\n{long}" for i, t in enumerate(own)]
    copies, odd = [" ".join(prose(rng, 25)) + "\n" + own[0][:40]] * 9, [None, "", "\n\n", "two words"] * 3
    whole = [*texts, *copies, *odd]
    want = ["\n".join(t.split("\n")[i] for i in (0, 2)) for t in texts] + copies + odd
    for limit in (1000, 0):  # sent to all tasks, and joined
        monkeypatch.setattr(line_templates, "BROADCAST_PARTS", limit)
        rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(table(spark, whole)).collect()}
        assert [rows[i].text for i in range(len(whole))] == want
        assert [rows[i].n_dropped for i in range(len(whole))] == [2] * len(texts) + [0] * (len(copies) + len(odd))


def test_a_long_passage_of_two_documents_goes(spark):
    rng = random.Random(10)
    passage, short = " ".join(prose(rng, 60)), " ".join(prose(rng, 40))
    own = [" ".join(prose(rng, 90)) + "\n" + short for _ in range(2)]
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, [f"{t}\n{passage}" for t in own])).collect()}
    assert [rows[i] for i in range(2)] == own


def test_short_pages_lose_their_boilerplate_and_edited_copies_keep_their_text(spark):
    rng = random.Random(9)
    shared = " ".join(prose(rng, 45))
    own = [" ".join(prose(rng, 30)) for _ in range(6)]
    lines = [" ".join(prose(rng, 40)) for _ in range(6)]
    copies = ["\n".join([*lines[:i], lines[i] + " edited", *lines[i + 1 :]]) for i in range(6)]
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, [f"{t}\n{shared}" for t in own] + [f"{t}\n{shared}" for t in copies])).collect()}
    assert [rows[i] for i in range(12)] == own + copies


def test_rows_of_numbers_stay_and_fields_between_words_go(spark):
    rng = random.Random(8)
    number = lambda: str(rng.randint(100, 99_999))
    own = [" ".join(prose(rng, 30)) + f"\n{number()} {number()} {number()}\nTotal {number()} {number()} {number()}" for _ in range(8)]
    texts = [f"{t}\nPrinted for the file on 2024 10 {i + 10}\nTotal 1 2 3" for i, t in enumerate(own)]
    rows = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(table(spark, texts)).collect()}
    assert [rows[i] for i in range(8)] == own


def test_licence_rules(spark):
    texts = [
        "Intro.\nLicensed under the Apache License, Version 2.0.\nText.", "This work is licensed under the GNU General Public License, version 3.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright notice and this permission notice shall be included in all copies.",
        "Released under the MIT License.\nAll rights reserved.", "We talked about a driving license.", None, "", "ALL RIGHTS RESERVED " * 2,
    ]
    rows = sorted((r.doc_id, r.licence) for r in licences.recognise_licences(table(spark, texts)).collect())
    assert rows == [(0, "Apache-2.0"), (1, "GPL-3.0"), (2, "MIT"), (3, "MIT"), (3, "all-rights-reserved")]


def test_wrapped_licence_texts(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted."""
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
    comment = "/*\n" + "\n".join(f" * {line}".rstrip() for line in mit.split("\n")) + "\n */"
    texts = [mit, bsd, isc, gpl, comment, "A page\nAll rights reserved\nMore text"]
    rows = sorted((r.doc_id, r.licence) for r in licences.recognise_licences(table(spark, texts)).collect())
    assert rows == [(0, "MIT"), (1, "BSD-2-Clause"), (2, "ISC"), (3, "GPL-2.0-or-later"), (4, "MIT"), (5, "all-rights-reserved")]


def test_common_licence_notices(spark):
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    want = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This library is licensed under the BSD license.": ["BSD"],
        "This library is licensed under the Apache License, Version 2.0 (the \"License\");": ["Apache-2.0"],
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0\nimport os": ["Apache-2.0", "GPL-2.0-only"],
        gpl.format(""): ["GPL-3.0-or-later"],
        gpl.format("Lesser "): ["LGPL-3.0-or-later"],
        gpl.format("Affero "): ["AGPL-3.0-or-later"],
        "Released under the GNU Lesser General Public License, version 2.1.": ["LGPL-2.1"],
    }
    rows = licences.recognise_licences(table(spark, list(want))).collect()
    assert [sorted(r.licence for r in rows if r.doc_id == i) for i in range(len(want))] == list(want.values())


def test_schedule_stays_within_a_block_of_the_weights():
    slots = {"a": 500, "b": 333, "c": 166, None: 1}
    order = mixing.one_period(slots)
    assert Counter(order) == slots
    for name, n in slots.items():
        served = np.cumsum([s == name for s in order])
        assert np.abs(served - np.arange(1, 1001) * n / 1000).max() < 1


def test_every_block_has_its_own_slot():
    blocks = {"a": 700, "b": 3, "c": 41}
    taken = []
    for _, first, last, start, period, at in mixing.schedule(blocks, {"a": 1.0, "b": 2.0, "c": 1.0}):
        taken += [start + period * (i // len(at)) + at[i % len(at)] for i in range(last - first)]
    assert sorted(taken) == list(range(744))


def test_mix_keeps_all_rows(spark):
    sources = {i: [None, "a", "b"][min(2, i % 7)] for i in range(300)}
    docs = table(spark, [None, "", *("word " * (i % 40) for i in range(298))], sources).drop("slot")
    mixed = mixing.interleave(docs, 500)
    assert mixed.drop("slot").exceptAll(docs).count() == 0 and mixed.count() == 300
    assert mixed.groupBy("slot").agg(F.count_distinct(F.coalesce("source", F.lit("-"))).alias("n")).where("n > 1").count() == 0
    assert mixing.interleave(docs.limit(0), 500).count() == 0
    with pytest.raises(ValueError, match="no weight"):
        mixing.interleave(docs, 500, {"a": 1.0})


def test_mix_with_columns_of_its_own_names_and_a_source_of_empty_texts(spark):
    docs = spark.createDataFrame([(i, "" if i % 2 else "word " * 20, "none" if i % 2 else "some", i, i) for i in range(2000)], "doc_id long, text string, source string, slot long, _block long")
    rows = mixing.interleave(docs, 100).collect()
    assert sorted((r.doc_id, r._block) for r in rows) == [(i, i) for i in range(2000)]
    per_slot = Counter(r.slot for r in rows)
    assert max(per_slot.values()) <= 100 and len(per_slot) > 1000
    assert {tuple(r) for r in mixing.in_mixed_order(docs, 100).select("doc.*").collect()} == {tuple(r) for r in docs.collect()}


def test_mix_holds_the_weights_in_bytes_around_a_very_long_document(spark):
    texts = ["x" * 100_000, *("y" * (50 + i % 100) for i in range(4000))]
    docs = table(spark, texts, {0: "a"} | {i: "ab"[i % 2] for i in range(1, 4001)}).drop("slot")
    rows = mixing.interleave(docs, 1000, {"a": 1.0, "b": 1.0}).select("source", "slot", F.length("text").alias("n")).collect()
    size = {s: sum(r.n for r in rows if r.source == s) for s in "ab"}
    long = next(r.slot for r in rows if r.n == 100_000)
    for slot in range(0, 2 * size["b"] // 1000, 10):
        inside = long < slot < long + 200  # the long document fills its slots only by their end
        a, b = (sum(r.n for r in rows if r.source == s and r.slot < slot) for s in "ab")
        assert inside or abs(a - b) <= 2500


def test_empty_and_nameless_tables(spark):
    none = table(spark, [])
    for run in (jaccard_join.near_duplicates, quality.score_documents, quality.keep_good_documents, line_templates.drop_recurring_lines, licences.recognise_licences):
        assert run(none).count() == 0
    nameless = spark.createDataFrame([(None, "some words that are here twice"), (None, None), (1, "some words that are here twice")], "doc_id long, text string")
    for run in (jaccard_join.near_duplicates, quality.score_documents, line_templates.drop_recurring_lines):
        assert run(nameless).count() == 3
