"""Exact Jaccard join of documents on word shingles, by PartEnum signatures.

Two sets of sizes a and b with a similarity of at least t differ in at most (1 - t) / (1 + t) * (a + b)
shingles.  Sizes are covered by overlapping bands, so that any two similar sets lie in one band together.  A
band divides the domain of shingles into a fixed number of parts; the shingles of a set in one part make up one
signature.  A difference spoils one signature at most.  So if a set may have k differences, any k + 1 of its
signatures hold one that a similar set shares, as long as all sets prefer signatures in the same order.

That order is by frequency over the whole corpus, the rarest first.  A set thus leaves out as many of its most
common signatures as it has more than k + 1, and a passage that many documents share brings none of them
together.  Sets that still share a signature form families, within which similarity is computed exactly, in blocks.

Signatures travel as packed arrays, one row per batch of documents and bucket of signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.components import components, forest
from loanbook.llm.ragged import mix, ranges, text_batches
from loanbook.llm.scratch import saved
from loanbook.llm.shingles import shingle_sets

#: Text per bucket of signatures, and the sets and shingles of one block of a family; memory of a task follows from them.
BUCKET_BYTES, BLOCK_SETS, BLOCK_SHINGLES = 10 << 20, 1000, 1 << 20
_PER_PART = 2.75
#: The spare signatures that fit a packed 32-bit number beside the band; a set with more keeps the rest, which loses no link.
MOST_SPARE = (1 << 23) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)


def size_bands(similarity: float, largest: int) -> list[tuple[int, int]]:
    """Bands of set sizes; any sizes a <= b <= a / similarity lie in one of them together."""
    bands, low = [], 1
    while low <= largest:
        high = max(low + 2, 2 * low)
        bands.append((low, high))
        low = max(low + 1, int(similarity * high))
    return bands


def set_ids(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One id for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + _ODD))])
    return mix(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)


def signatures(hashes: np.ndarray, edges: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """Signatures of each set in each of its bands: set, band, spare and the signature.

    ``spare`` is the number of signatures that the set can leave out.  A set with too few of them in a band also has
    every shingle as a signature there, as two such sets may share no whole part.
    """
    size, out = np.diff(edges), []
    for band, (low, high) in enumerate(size_bands(similarity, int(size.max(initial=0)))):
        sets = np.flatnonzero((size >= low) & (size <= high))
        if not len(sets):
            continue
        own, values = np.repeat(sets, size[sets]), hashes[ranges(edges[sets], size[sets])]
        partner = np.minimum(high, size / similarity)
        needed = np.floor((1 - similarity) / (1 + similarity) * (size + partner) + 1e-9).astype(np.int64) + 1
        part = ((values >> np.uint64(32)) * np.uint64(max(1, int(high / _PER_PART)))) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (part[1:] != part[:-1])]))
        content = np.add.reduceat(mix(values), first) + part[first] * _ODD
        spare = np.bincount(own[first], minlength=len(size)) - needed
        out.append((own[first], np.full(len(first), 2 * band), spare[own[first]], mix(content + np.uint64(2 * band))))
        few = spare[own] < 0
        out.append((own[few], np.full(few.sum(), 2 * band + 1), (size - needed)[own[few]], mix(values[few] + np.uint64(2 * band + 1))))
    if not out:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(column) for column in zip(*out))


# -- packed rows: a bucket number and arrays as bytes -------------------------------------------------

_PACKED = "bucket long, signature binary, owner binary, detail binary, frequency binary, target binary"
_TYPES = {"signature": np.uint64, "owner": np.int64, "detail": np.int32, "frequency": np.int32, "target": np.int32}


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes.astype(np.uint64, copy=False) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    cuts = np.append(first, len(bucket)).tolist()
    table = {"bucket": bucket[first]}
    for name, kind in _TYPES.items():
        values = columns[name][order].astype(kind, copy=False) if name in columns else np.zeros(0, kind)
        table[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.table(table)


def _unpack(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), _TYPES[name])


def link_buckets(owners: np.ndarray, frequency: np.ndarray, codes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which each signature links its sets: one for all signatures with the same smallest owner.

    A set then gets one link for each smallest owner that its signatures name, however many buckets there are.  Where
    one owner stands for more than a bucket can hold, its signatures spread over several; the signatures at hand are
    an even share, one of ``buckets``, of all.
    """
    _, at = np.unique(owners, return_inverse=True)
    load = np.bincount(at, frequency) * buckets * 16 / BUCKET_BYTES
    pieces = 2 ** np.ceil(np.log2(np.maximum(load, 1))).astype(np.uint64)
    return _bucket(mix(owners.view(np.uint64) + codes % pieces[at] * _ODD), buckets)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins, in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _families(docs: DataFrame, similarity: float, words: int, buckets: int) -> DataFrame:
    """Links (a, b) between sets that share a signature which both of them need."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_batches(batches):
            hashes, edges = shingle_sets(data, offsets, words)
            ids = set_ids(hashes, edges)
            _, once = np.unique(ids, return_index=True)
            own, band, spare, code = signatures(hashes, edges, similarity)
            first = np.zeros(len(ids), bool)
            first[once] = True
            keep = first[own]
            own, band, spare, code = own[keep], band[keep], spare[keep], code[keep]
            yield from _pack(_bucket(code, buckets), {"signature": code, "owner": ids[own], "detail": np.clip(spare, 0, MOST_SPARE) * 256 + band}).to_batches()

    def shared(table: pa.Table) -> pa.Table:
        code, owner, detail = (_unpack(table, c) for c in ("signature", "owner", "detail"))
        order = np.lexsort((owner, code))
        order = order[_runs(code[order], owner[order])]
        code, owner, detail = code[order], owner[order], detail[order]
        first = _runs(code)
        size = np.diff(np.append(first, len(code)))
        target = np.repeat(link_buckets(owner[first], np.where(size > 1, size, 0), code[first], buckets), size)
        frequency = np.repeat(size, size)
        more = frequency > 1
        columns = {"signature": code, "owner": owner, "detail": detail, "frequency": frequency, "target": target}
        return _pack(_bucket(owner[more].view(np.uint64), buckets), {name: values[more] for name, values in columns.items()})

    def needed(table: pa.Table) -> pa.Table:
        code, owner, detail, frequency, target = (_unpack(table, c) for c in _TYPES)
        order = np.lexsort((code, frequency, detail, owner))
        code, owner, detail, target = code[order], owner[order], detail[order], target[order]
        first = _runs(owner, detail)
        size = np.diff(np.append(first, len(owner)))
        place = np.arange(len(owner)) - np.repeat(first, size)
        keep = place < np.repeat(size, size) - detail // 256
        return _pack(target[keep].astype(np.int64), {"signature": code[keep], "owner": owner[keep]})

    def link(table: pa.Table) -> pa.Table:
        code, owner = _unpack(table, "signature"), _unpack(table, "owner")
        order = np.lexsort((owner, code))
        code, owner = code[order], owner[order]
        first = _runs(code)
        a, b = forest(np.repeat(owner[first], np.diff(np.append(first, len(owner)))), owner)
        return pa.table({"a": a, "b": b})

    packed = docs.select("text").mapInArrow(sign, _PACKED)
    for step in (shared, needed):
        packed = packed.groupBy("bucket").applyInArrow(step, _PACKED)
    return packed.groupBy("bucket").applyInArrow(link, "a long, b long")


def similar_pairs(rows: list[np.ndarray], split: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets: all of them if ``split`` is 0, else only of one before with one after it."""
    size = np.array([len(r) for r in rows])
    _, column, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    common = count[column] > 1
    row, column = np.repeat(np.arange(len(rows)), size)[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    both = np.zeros((len(size[left]), len(size[right])), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        holds = np.zeros((len(rows), width), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        both += holds[left] @ holds[right].T
    total = size[left][:, None] + size[right][None, :]
    i, j = np.nonzero((1 + similarity) * both.astype(np.float64) >= similarity * total - 1e-9)
    return i, j + split


def _verified(members: DataFrame, docs: DataFrame, similarity: float, words: int) -> DataFrame:
    """Links (a, b) that connect the sets of each family which are similar, directly or over others."""
    extent = members.groupBy("family").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("total") / BLOCK_SHINGLES))
    placed = members.join(extent.select("family", blocks.cast("int").alias("blocks")), "family").select("family", "set_id", "doc_id", "blocks")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            hashes, edges = shingle_sets(data, offsets, words)
            cuts = edges.tolist()
            sets = pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
            same = pa.array(set_ids(hashes, edges) == batch.column("set_id").to_numpy())
            yield pa.record_batch([batch.column("family"), batch.column("set_id"), batch.column("blocks"), sets], ["family", "set_id", "blocks", "shingles"]).filter(same)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("block", "ascending"), ("set_id", "ascending")])
        family, block, ids = (table.column(c).to_numpy() for c in ("family", "block", "set_id"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        found, cuts = [], np.append(_runs(family), len(family)).tolist()
        crossing = table.column("first")[0].as_py() != table.column("second")[0].as_py()
        for a, b in zip(cuts, cuts[1:]):
            split = int(np.searchsorted(block[a:b], block[a], "right")) if crossing else 0
            if b - a > 1 and split < b - a:
                i, j = similar_pairs(sets[a:b], split, similarity)
                found.append(forest(ids[a:b][i], ids[a:b][j]))
        none = np.zeros(0, np.int64)
        return pa.table({"a": np.concatenate([none, *(x for x, _ in found)]), "b": np.concatenate([none, *(y for _, y in found)])})

    texts = placed.join(docs.select(F.col("doc_id").alias("_doc"), "text"), F.col("doc_id").eqNullSafe(F.col("_doc")))
    sets = texts.select("family", "set_id", "blocks", "text").mapInArrow(shingle, "family long, set_id long, blocks int, shingles binary").dropDuplicates(["set_id"])
    # Small families share a task; a large one is compared block by block.
    own = F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("set_id"), F.col("blocks"))).otherwise(0)
    pairs = sets.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.when(F.col("blocks") > 1, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(509)))
    pairs = pairs.select(task.alias("task"), (F.col("blocks") > 1).alias("large"), F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "family", "block", "set_id", "shingles")
    return pairs.groupBy("task", "large", "first", "second").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = 0.75, words: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id that links reach.  A null or empty text
    and one without words has an empty set and links to nothing.  Repeated rows are kept and link to each other.  No
    two different sets that are similar are missed.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_batches(batches):
            hashes, edges = shingle_sets(data, offsets, words)
            size = np.diff(edges)
            yield pa.record_batch([batch.column("doc_id"), size, pa.array(set_ids(hashes, edges), mask=size == 0)], ["doc_id", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = saved(docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, set_id long"), "shingle-sets")
    shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(8, -(-6 * shingles // BUCKET_BYTES))
    families = components(_families(docs, similarity, words, buckets))
    families = families.union(families.select("root", "root").distinct()).toDF("set_id", "family")
    sets = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies"))
    links = components(_verified(families.join(sets, "set_id"), docs, similarity, words))
    grouped = sets.join(links, sets["set_id"] == links["id"], "left").select("set_id", "doc_id", "copies", F.coalesce("root", "set_id").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.sum("copies").alias("n")).where("n > 1")
    joined = saved(grouped.join(lowest, "root").select("set_id", "component_id"), "components")
    return described.join(joined, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
