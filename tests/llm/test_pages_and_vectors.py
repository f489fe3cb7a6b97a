"""WARC archives as an exact round trip, and nearest neighbours against an exhaustive search."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest

from loanbook.llm import nearest, warc
from loanbook.llm.scratch import new_folder, saved, store_of


def test_archives_round_trip(spark):
    big, other = "<p>é</p>" * 400, "x\r\n\r\ny" * 300
    html = {1: big, 2: big, 3: "short", 4: "short", 5: None, 6: "", 7: other, 9: big}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/é {i}", h, "z") for i, h in html.items()], "page_id long, url string, html string, digest string").repartition(3)
    crawl = saved(warc.write_archives(pages, new_folder(spark, "crawl"), "2025-01-01T00:00:00Z"), "list")
    archives = saved(warc.normalise(crawl, new_folder(spark, "warc")), "list")
    rows = {r.page_id: r for r in warc.read_pages(spark, archives, with_payload=True).collect()}
    assert rows.keys() == html.keys()
    for i, text in html.items():
        payload, refers_to = (text or "").encode(), {1: 9, 2: 9}.get(i)
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert bytes(rows[i].payload) == (b"" if refers_to else payload)
    for path, index in archives.collect():
        store, at = store_of(path)
        raw = store.open_input_file(at).read()
        for line in store.open_input_file(store_of(index)[1]).read().splitlines():
            offset, length = map(int, line.split())
            assert gzip.decompress(raw[offset : offset + length]).startswith(b"WARC/1.1\r\n")


def test_pages_that_share_an_id_keep_their_own_payload(spark):
    pages = spark.createDataFrame([(1, "u", "a" * 50), (1, "u", "b" * 50), (2, "v", "a" * 50)], "page_id long, url string, html string")
    rows = {(r.page_id, r.html[0]): r.refers_to for r in warc.with_originals(pages, 10).collect()}
    assert rows == {(1, "a"): 2, (1, "b"): None, (2, "a"): None}


def test_a_cut_archive_is_reported():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert list(warc.split_records(iter([record[:9], record[9:] + record]))) == [record, record]
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.split_records(iter([record + record[:-5]])))


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archives = saved(warc.normalise(saved(warc.write_archives(none, new_folder(spark, "crawl"), ""), "list"), new_folder(spark, "warc")), "list")
    assert warc.read_pages(spark, archives).count() == 0


def test_neighbours_reach_the_recall(spark, monkeypatch, request):
    monkeypatch.setattr(nearest, "INDEX_BLOCK", 900)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 40)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # blocks meet in different tasks
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((40, 24))[rng.integers(0, 40, 3000)] + 0.4 * rng.standard_normal((3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    points[5:60] = points[4]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(3000 + i * 20, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert found.keys() == set(range(0, 3000, 20))
    hits = 0
    for query, got in found.items():
        got.sort()
        assert [rank for rank, _, _ in got] == list(range(1, 21))
        assert np.allclose([s for _, _, s in got], points[[v for _, v, _ in got]] @ points[query])
        scores = (points * points[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        hits += len({v for _, v, _ in got} & set(best))
    assert hits >= 0.9 * 20 * len(found)


def test_fewer_candidates_than_wanted(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = nearest.nearest_neighbours(vectors, vectors.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in rows) == [(1, 1, 1.0), (2, 2, 1.0)]
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
