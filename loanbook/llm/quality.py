"""Document quality by weak supervision.

Each rule votes for or against a document, or abstains.  No rule must be right always: expectation-maximisation over
the votes of the whole corpus estimates how often each rule votes which way on good and on bad documents, and
with that the probability that a document is good.  Documents with the same votes are alike to the model, so it
is fitted on counts per pattern of votes, of which there are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.ragged import mix, span_hashes, sums_per_row, text_batches, word_bounds
from loanbook.llm.scratch import saved

WINDOW = 8
_SYMBOLS, _ENDS, _CAPITALS, _LETTERS = (np.isin(np.arange(256), list(c)) for c in (b"#*$%&|<>", b".!?", range(65, 91), [*range(65, 91), *range(97, 123)]))
_SIGNS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_WORDLIKE = _LETTERS | (np.arange(256) >= 0x80)
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: A share of the document per rule, and the limits of its votes: (name, good from, good to, bad below, bad above).
RULES = [
    ("repeated words", 0.0, 0.10, -1.0, 0.25),
    ("symbols per word", 0.0, 0.02, -1.0, 0.10),
    ("capital letters", 0.0, 0.15, -1.0, 0.40),
    ("distinct words", 0.40, 1.0, 0.15, 2.0),
    ("exclamations per word", 0.0, 0.02, -1.0, 0.20),
    ("sentence ends per word", 0.02, 0.35, 0.005, 0.60),
    ("repeated lines", 0.0, 0.10, -1.0, 0.40),
    ("characters per word", 3.0, 10.0, 2.0, 15.0),
    ("punctuation per character", 0.0, 0.06, -1.0, 0.10),
    ("words without a letter", 0.0, 0.08, -1.0, 0.25),
    ("characters in runs of one sign", 0.0, 0.01, -1.0, 0.05),
]


def _repeats(keys: np.ndarray, rows: np.ndarray, keep: str | bool) -> np.ndarray:
    """Whether a key occurs again in the same row; ``keep`` as in pandas."""
    return np.asarray(pd.Index(mix(keys + rows.astype(np.uint64) * _STEP)).duplicated(keep=keep))


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text over words (runs of non-white characters), lines and 8-word windows."""
    n = len(offsets) - 1
    starts, ends, words = word_bounds(data, offsets)
    row = np.repeat(np.arange(n), np.diff(words))
    codes = span_hashes(data, starts, ends)
    out = {"n_words": np.diff(words)}
    per_byte = lambda flags: sums_per_row(flags, offsets)
    out["word_chars"] = per_byte(((data & 0xC0) != 0x80) & ~_WHITE[data])
    out["n_symbols"] = per_byte(_SYMBOLS[data])
    out["n_capitals"], out["n_letters"] = per_byte(_CAPITALS[data]), per_byte(_LETTERS[data])
    out["n_exclamations"] = per_byte(data == ord("!"))
    signs = _SIGNS[data]
    out["n_signs"] = per_byte(signs)
    same = np.zeros(len(data), bool)
    same[1:] = signs[1:] & (data[1:] == data[:-1])
    out["n_same_signs"] = per_byte(same)
    wordlike = np.concatenate([[0], np.cumsum(_WORDLIKE[data], dtype=np.int32)])
    out["n_letterless"] = sums_per_row(wordlike[ends] == wordlike[starts], words)
    out["n_ends"] = sums_per_row(_ENDS[data[ends - 1]], words)
    out["n_distinct"] = out["n_words"] - np.bincount(row[_repeats(codes, row, "first")], minlength=n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([offsets[1:], breaks]))
    solid = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[solid], line_ends[solid]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    again = _repeats(span_hashes(data, line_starts, line_ends), line_row, "first")
    out["n_lines"], out["n_dup_lines"] = np.bincount(line_row, minlength=n), np.bincount(line_row[again], minlength=n)

    first = np.arange(max(0, len(row) - WINDOW + 1))
    first = first[row[first] == row[first + WINDOW - 1]]
    window, power = np.zeros(len(first), np.uint64), 1
    for i in range(WINDOW):
        window += codes[first + i] * np.uint64(power)
        power = power * 0xD6E8FEB86659FD93 % (1 << 64)
    first = first[_repeats(window, row[first], False)]
    cover = np.zeros(len(row) + 1, np.int64)
    cover[first] += 1
    cover[first + WINDOW] -= 1
    out["n_repeat_words"] = sums_per_row(np.cumsum(cover)[:-1] > 0, words)
    return out


def vote(m: dict[str, np.ndarray]) -> np.ndarray:
    """The votes of all rules as one number in base 3: 0 abstains, 1 is for and 2 against the document."""
    words = np.maximum(m["n_words"], 1)
    shares = [
        m["n_repeat_words"] / words, m["n_symbols"] / words, m["n_capitals"] / np.maximum(m["n_letters"], 1), m["n_distinct"] / words,
        m["n_exclamations"] / words, m["n_ends"] / words, m["n_dup_lines"] / np.maximum(m["n_lines"], 1), m["word_chars"] / words,
        m["n_signs"] / np.maximum(m["word_chars"], 1), m["n_letterless"] / words, m["n_same_signs"] / np.maximum(m["word_chars"], 1),
    ]
    pattern = np.zeros(len(words), np.int64)
    for share, (_, low, high, below, above) in zip(shares, RULES):
        pattern = pattern * 3 + np.where((share < below) | (share > above), 2, np.where((share >= low) & (share <= high), 1, 0))
    return pattern


def fit(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """Probability that a document with a given pattern of votes is good, from documents per pattern.

    Rules vote against a document only at extremes, so the first guess is that any such vote is right.  A few
    counted-on right votes keep each rule better than chance.
    """
    if not counts:
        return {}
    patterns, n = np.array(list(counts)), np.array(list(counts.values()), float)
    votes = np.stack([patterns // 3**i % 3 for i in reversed(range(len(RULES)))], axis=1)
    cast = np.eye(3)[votes]
    good = np.where((votes == 2).any(axis=1), 0.05, 0.95)
    prior = np.array([[1.0, 2.0, 0.1], [1.0, 0.5, 1.5]]) * max(1.0, 0.001 * n.sum())
    for _ in range(rounds):
        classes = np.stack([good, 1 - good]) * n
        share = np.einsum("cp,prv->crv", classes, cast) + prior[:, None]
        share /= share.sum(axis=2, keepdims=True)
        size = (classes.sum(axis=1) + 1) / (n.sum() + 2)
        belief = np.log(size)[:, None] + np.einsum("prv,crv->cp", cast, np.log(share))
        new = 1 / (1 + np.exp(np.clip(belief[1] - belief[0], -500, 500)))
        done, good = np.abs(new - good).max() < 1e-6, new
        if done:
            break
    return dict(zip(patterns.tolist(), good.tolist()))


def _base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measured(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches):
            m = measure(data, offsets)
            yield pa.record_batch([rows.column("doc_id"), *(m[c] for c in _COUNTS), _base_failed(m), vote(m)], ["doc_id", *_COUNTS, "base_failed", "votes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, votes long")


def _fitted(measured: DataFrame) -> dict[int, float]:
    return fit({r[0]: r[1] for r in measured.groupBy("votes").count().collect()})  # at most 3 ** len(RULES) rows


def score_documents(docs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Counts, the probability of good quality and the verdict for every document.

    A document fails outright with fewer than 20 words, or with over 30 % of its words in repeated
    8-word windows; null and empty texts have no words.  Repeated rows and null ids are kept.
    """
    measured = saved(_measured(docs), "quality-measures")
    good = _fitted(measured)
    table = docs.sparkSession.createDataFrame(list(good.items()), "votes long, quality double")
    kept = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return measured.join(F.broadcast(table), "votes").select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"), "quality")


def keep_good_documents(docs: DataFrame, threshold: float = 0.2) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` keeps, with all their columns."""
    good = _fitted(_measured(docs))
    fine = np.array(sorted(pattern for pattern, quality in good.items() if quality >= threshold), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_batches(batches):
            m = measure(data, offsets)
            yield rows.filter(pa.array(np.isin(vote(m), fine) & ~_base_failed(m)))

    return docs.mapInArrow(run, docs.schema)
