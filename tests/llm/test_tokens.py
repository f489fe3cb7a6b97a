"""Token encoders, id files and packing against the tokenizers library and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanbook.llm import byte_bpe, id_files, packing, queries
from loanbook.llm.elias_fano import EliasFano
from loanbook.llm.ragged import text_batches
from loanbook.llm.scratch import new_folder
from loanbook.llm.token_counts import token_counts

ODD_TEXTS = [None, "", " ", "a", "it's 'tis don't 'LL we'll", "a" * 3000, " \n\t x  y", "<|endoftext|>x<|endoftext|>", "été 日本 🙂 ²Ⅷ  x", "same", "same"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return queries.byte_bpe_file()


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def expected(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_library_on_random_strings(vocabulary, library):
    rng = random.Random(5)
    bits = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "a", "aaaa", "é", "日本", "1", "23", "!", "##", "<|endoftext|>", "<|end", "\x1c", "🙂", "The "]
    texts = ODD_TEXTS + ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(3000)]
    encoder = byte_bpe.load(vocabulary)
    for rows, data, offsets in text_batches(iter([pa.record_batch({"text": pa.array(texts, pa.string())})])):
        ids, counts = encoder.encode(data, offsets)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [expected(library, t) for t in rows.column("text").to_pylist()]
        assert (encoder.count(data, offsets) == counts).all()


def documents(spark, texts):
    return spark.createDataFrame([(3 * i - 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_token_counts_with_odd_rows_and_a_clashing_column(spark, vocabulary, library):
    got = {r.doc_id: r for r in token_counts(documents(spark, ODD_TEXTS), vocabulary, 2).collect()}
    for i, text in enumerate(ODD_TEXTS):
        n = len(expected(library, text))
        assert tuple(got[3 * i - 5])[1:] == (len((text or "").encode()), n, n > 2)


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [7], [-5, -5, 0, 9], np.sort(rng.integers(-(1 << 40), 1 << 50, 5000)), np.repeat(3, 2000), np.arange(1500)):
        values = np.array(values, np.int64)
        code = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
        assert (code.select(np.arange(len(values))) == values).all()
        assert (code.select(np.arange(len(values))[::-7]) == values[::-7]).all()


def test_elias_fano_is_smaller_than_a_table():
    ends = np.cumsum(np.random.default_rng(2).integers(1, 2000, 100_000))
    assert len(EliasFano.encode(ends).to_bytes()) < 100_000 * 8 / 4


def test_id_files_round_trip(spark, vocabulary, library):
    docs = documents(spark, ODD_TEXTS).union(spark.createDataFrame([(None, "nameless", "")], "doc_id long, text string, n_tokens string"))
    rows = id_files.read_ids(spark, id_files.write_ids(docs, vocabulary, new_folder(spark, "ids")), with_ids=True).collect()
    at = 0
    texts = ["nameless", *ODD_TEXTS]
    for row, name, text in zip(sorted(rows, key=lambda r: r.start), [None, *(3 * i - 5 for i in range(len(ODD_TEXTS)))], texts, strict=True):
        ids = [*expected(library, text), 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (name, at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_empty_tables(spark, vocabulary):
    none = documents(spark, [])
    assert token_counts(none, vocabulary, 5).count() == 0
    assert packing.pack_documents(none, vocabulary, 16).count() == 0
    assert id_files.read_ids(spark, id_files.write_ids(none, vocabulary, new_folder(spark, "ids"))).count() == 0


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        gap = min(fits) if fits else capacity
        if fits:
            gaps.remove(gap)
        gaps.append(gap - n)
    return len(gaps)


def test_packing_equals_one_by_one_best_fit(spark):
    rng = random.Random(3)
    for capacity, lengths in ((50, [rng.randint(1, 50) for _ in range(700)]), (64, [20] * 300 + [9] * 50), (10, [10] * 5), (10, [1] * 33)):
        pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
        rows = packing.pack(pieces, capacity).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
        filled: dict[int, int] = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == filled.get(r.sequence_id, 0)
            filled[r.sequence_id] = r.offset + r.length
        assert max(filled.values()) <= capacity
        assert len(filled) == best_fit_decreasing(lengths, capacity)


def test_only_long_documents_are_cut(spark, vocabulary, library):
    texts = [*ODD_TEXTS, "one two three four five six seven eight nine ten eleven"]
    rows = packing.pack_documents(documents(spark, texts), vocabulary, 8).collect()
    for i, text in enumerate(texts):
        ids = [*expected(library, text), 0]
        own = sorted((r for r in rows if r.doc_id == 3 * i - 5), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // 8)
        assert all(r.length == 8 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


def test_tokenizer_folder_is_a_parameter():
    assert queries.byte_bpe_file().startswith(os.environ["TOKENIZER_DIR"])
