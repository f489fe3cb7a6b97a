"""Drop lines that recur across documents, with their variable fields generalised.

Lines are sorted into a template tree of fixed depth: by number of words, then by the two leading words, where any word
with a digit counts as a variable field.  Below a leaf the rest of a line is compared in up to four parts.
A part that stands in enough documents is a fixed part of a template; one that doesn't is a variable field.
A line belongs to a recurring template when at least three quarters of its parts are fixed; parts of
variable fields alone don't count.  Lines that are mostly figures, such as rows of tables, are compared figure by figure,
and those without any word always stay.

Near-duplicates count as one document, so text that only copies of each other share stays in all of them, for
near-duplicate removal to decide on.  Boilerplate goes from every page, however short the rest is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.jaccard_join import near_duplicates
from loanbook.llm.ragged import mix, span_hashes, text_batches, word_bounds
from loanbook.llm.scratch import saved

#: More recurring parts than this are joined to the documents instead of being sent to every task (8 bytes each).
BROADCAST_PARTS = 4_000_000
#: Lines of more words than this are passages, which recur from LONG_DOCS documents on.
LONG_WORDS, LONG_DOCS = 50, 2
_ODD = 0xD1342543DE82EF95
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


class Lines:
    """The lines with at least ``min_words`` words of a batch of texts, and the keys of their parts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_words: int):
        starts, ends, _ = word_bounds(data, offsets)
        codes = span_hashes(data, starts, ends)
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data], dtype=np.int32)])
        variable = digits[ends] > digits[starts]
        fixed = np.concatenate([[0], np.cumsum(~variable)])
        edges = np.sort(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        row = np.searchsorted(offsets, edges, "right") - 1
        # Empty texts share their offset with the next text; only the last of those has the line.
        self.first_line = np.searchsorted(edges, offsets[:-1], "right") - 1
        first = np.searchsorted(starts, edges)
        size = np.diff(np.append(first, len(starts)))
        n_fixed = fixed[first + size] - fixed[first]
        figures = 2 * n_fixed < size
        codes[variable & ~np.repeat(figures, size)] = 0
        self.line = np.flatnonzero((size >= max(2, min_words)) & (n_fixed > 0))
        self.row, first, self.size = row[self.line], first[self.line], size[self.line]

        ahead, back = (np.full(len(codes) + 1, step, np.uint64) for step in (_ODD, pow(_ODD, -1, 1 << 64)))
        ahead[0] = back[0] = 1
        ahead, back = np.cumprod(ahead), np.cumprod(back)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * ahead[:-1])])
        span = lambda a, b: (sums[b] - sums[a]) * back[a]
        leaf = mix(span(first, first + 2) + self.size.astype(np.uint64))
        parts = np.clip(self.size // 3, 1, 4)
        of = np.repeat(np.arange(len(self.line)), parts)
        part = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        n, count, at = self.size[of], parts[of], first[of]
        begin, end = at + part * n // count, at + (part + 1) * n // count
        worded = (fixed[end] > fixed[begin]) | figures[self.line][of]
        self.of, part, begin, end = of[worded], part[worded], begin[worded], end[worded]
        self.parts = np.bincount(self.of, minlength=len(self.line))
        keys = mix(span(begin, end) + leaf[self.of] * np.uint64(3) + part.astype(np.uint64)).view(np.int64)
        self.keys = keys & ~1 | (self.size[self.of] > LONG_WORDS)  # odd keys are those of long lines

    def keys_per_document(self) -> np.ndarray:
        """Every part once per document."""
        tagged = mix(self.keys.view(np.uint64) + self.row[self.of].astype(np.uint64) * np.uint64(_ODD))
        return np.flatnonzero(~np.asarray(pd.Index(tagged).duplicated()))

    def recurring(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of each line to drop, given the sorted keys of recurring parts."""
        known = np.zeros(len(self.keys), bool)
        if len(keys):
            known = keys[np.minimum(np.searchsorted(keys, self.keys), len(keys) - 1)] == self.keys
        drop = 4 * np.bincount(self.of[known], minlength=len(self.line)) >= 3 * self.parts
        return self.row[drop], self.line[drop] - self.first_line[self.row[drop]]


def recurring_parts(docs: DataFrame, min_docs: int, min_words: int) -> DataFrame:
    """Keys of line parts that stand in enough documents that are no near-duplicates of each other.

    Those are ``min_docs``, or ``LONG_DOCS`` for parts of long lines.
    """
    groups = near_duplicates(docs).where("doc_id is not null").groupBy(F.col("doc_id").alias("_doc")).agg(F.min("component_id").alias("_first"))
    group = F.xxhash64(F.coalesce(F.col("_first").cast("string"), "text"))
    grouped = docs.select("doc_id", "text").join(groups, F.col("doc_id") == F.col("_doc"), "left").select("text", group.alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            lines = Lines(data, offsets, min_words)
            once = lines.keys_per_document()
            yield pa.record_batch([lines.keys[once], batch.column("group").take(pa.array(lines.row[lines.of[once]]))], ["key", "group"])

    enough = F.when(F.col("key").bitwiseAND(1) == 1, min(min_docs, LONG_DOCS)).otherwise(min_docs)
    return grouped.mapInArrow(run, "key long, group long").distinct().groupBy("key").count().where(F.col("count") >= enough).select("key")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 5, min_words: int = 3) -> DataFrame:
    """All rows of ``docs`` with recurring lines taken out of text, and their number as n_dropped.

    A line goes when its template stands in at least ``min_docs`` documents, where near-duplicates count as one;
    for lines of over 50 words two are enough.
    Lines with fewer than ``min_words`` words stay.  Null and empty texts stay as they are.  An existing column n_dropped is replaced.
    """
    docs = docs.drop("n_dropped")
    found = saved(recurring_parts(docs, min_docs, min_words), "recurring-parts")
    small = found.count() <= BROADCAST_PARTS
    if small:
        everywhere = docs.sparkSession.sparkContext.broadcast(np.sort(found.toPandas()["key"].to_numpy(np.int64)))
        rows = docs
    else:
        rows = docs.join(_parts_by_document(docs, found, min_words), docs["doc_id"].eqNullSafe(F.col("_doc")), "left").drop("_doc")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            keys = everywhere.value if small else np.unique(batch.column("_keys").flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            row, line = Lines(data, offsets, min_words).recurring(keys)
            texts = batch.column(at)
            if len(row):
                cuts = np.flatnonzero(np.diff(row, prepend=-1))
                changed = {int(row[a]): set(part.tolist()) for a, part in zip(cuts, np.split(line, cuts[1:]))}
                new = texts.to_pylist()
                for i, gone in changed.items():
                    new[i] = "\n".join(x for k, x in enumerate(new[i].split("\n")) if k not in gone)
                texts = pa.array(new, texts.type)
            columns = [texts if i == at else batch.column(i) for i in range(len(names))]
            yield pa.record_batch([*columns, np.bincount(row, minlength=batch.num_rows)], [*names, "n_dropped"])

    names = docs.columns
    return rows.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_dropped", T.LongType())]))


def _parts_by_document(docs: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """The recurring parts of each document, for more of them than every task can hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            lines = Lines(data, offsets, min_words)
            once = lines.keys_per_document()
            yield pa.record_batch([batch.column("doc_id").take(pa.array(lines.row[lines.of[once]])), lines.keys[once]], ["_doc", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = docs.select("doc_id", "text").mapInArrow(run, f"_doc {kind}, key long")
    return pairs.join(found, "key").groupBy("_doc").agg(F.collect_set("key").alias("_keys"))
