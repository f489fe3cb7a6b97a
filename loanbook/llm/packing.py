"""Best-fit packing of documents into sequences of a fixed number of tokens.

Documents are range-sorted by length, longest first, and matched with the gaps of sequences in
bulk rounds.  In a round all documents of one length look for a place at once: a sweep over the
sorted gaps finds the successor, the smallest gap that holds them.  Many documents want the same
gap; the rank in the sorted order decides: the first ones get the first sequences with that gap, those
left over move on to the next larger gap, or open new sequences.  Then the gaps are updated, and the
next length follows.  The outcome is that of best-fit decreasing, one document after the other.

Lengths and gaps are whole numbers up to the capacity, so equal ones form runs and a round moves
whole runs.  The sweep sees one row per length, however many documents there are; the documents
themselves are sorted, ranked and given their places by Spark.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm import byte_bpe
from loanbook.llm.id_files import with_end_ids
from loanbook.llm.ragged import text_batches
from loanbook.llm.scratch import saved

#: Windows whose sequences are counted together.
WINDOW_GROUP = 4096


def cut_into_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut what is longer than ``capacity``.

    All pieces of a cut document have ``capacity`` ids but for the first, which takes the rest.  A null
    or empty text is the end id alone.  Returns doc_id, piece, start, length and ids_crc32.
    Columns of ``docs`` named in ``keep`` follow, and then share_before, the share of the document's ids before the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.load(tokenizer)
        for rows, data, offsets in text_batches(batches):
            ids, counts = with_end_ids(*encoder.encode(data, offsets), end_id)
            ids = ids.astype("<u4")
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * capacity
            length = np.where(piece == 0, first[row], capacity)
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            at = (start + (np.cumsum(counts) - counts)[row]).tolist()
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(at, length.tolist())]
            columns = [rows.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length, pa.array(crc, pa.int64())]
            if keep:
                columns += [*(rows.column(c).take(pa.array(row)) for c in keep), start / counts[row]]
            yield pa.record_batch(columns, names)

    kind = lambda column: docs.schema[column].dataType.simpleString()
    schema = f"doc_id {kind('doc_id')}, piece int, start long, length long, ids_crc32 long"
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if keep:
        schema += "".join(f", {c} {kind(c)}" for c in keep) + ", share_before double"
        names += [*keep, "share_before"]
    return docs.select("doc_id", "text", *keep).mapInArrow(cut, schema)


def match_runs(lengths: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The rounds, over (length, number of documents) from the longest down.

    Returns moves (rank, length, sequence, per_sequence, offset): documents from that rank on, up to
    the next move's, fill the sequences from that number on, so many in each, from that offset on.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), sorted
    moves, rank, opened = [], 0, 0
    for length, left in lengths:
        while left:
            successor = bisect_left(gaps, (length, -1, -1))
            if successor < len(gaps):
                gap, sequence, width = gaps.pop(successor)
            else:
                each = capacity // length
                gap, sequence, width = capacity, opened, -(-left // each)
                opened += width
            each = gap // length
            full, rest = divmod(min(left, each * width), each)
            moves.append((rank, length, sequence, each, capacity - gap))
            rank, left = rank + full * each + rest, left - full * each - rest
            for new_gap, at, n in ((gap - each * length, sequence, full), (gap - rest * length, sequence + full, int(rest > 0)), (gap, sequence + full + (rest > 0), width - full - (rest > 0))):
                if n and new_gap:
                    insort(gaps, (new_gap, at, n))
    return moves


def places(moves: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the documents with these ranks."""
    first, length, sequence, each, offset = moves[np.searchsorted(moves[:, 0], rank, "right") - 1].T
    steps = rank - first
    return sequence + steps // each, offset + steps % each * length


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a sequence_id and an offset in it; sequences have no holes.

    ``length`` must be from 1 to ``capacity``; all other columns are kept as they are.  An empty table
    gives an empty one.
    """
    order = [F.col("length").desc(), *(F.col(c) for c in pieces.columns if c != "length")]
    place = F.monotonically_increasing_id()
    ranked = saved(pieces.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "ranked-pieces")
    lengths = sorted(((r[0], r[1]) for r in ranked.groupBy("length").count().collect()), reverse=True)  # at most capacity rows
    if lengths and not 1 <= lengths[-1][0] <= lengths[0][0] <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    part = F.shiftright("_place", 33)
    sizes = sorted((r[0], r[1]) for r in ranked.groupBy(part.alias("part")).count().collect())  # one row a partition
    parts = np.array([p for p, _ in sizes], np.int64)
    before = np.cumsum([0, *(n for _, n in sizes)])
    moves = np.array(match_runs(lengths, capacity), np.int64).reshape(-1, 5)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_place").to_numpy()
            rank = before[np.searchsorted(parts, at >> 33)] + (at & (1 << 33) - 1)
            kept = [batch.column(c) for c in names]
            yield pa.record_batch([*kept, *places(moves, rank)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(assign, schema)


def pack_in_order(pieces: DataFrame, capacity: int, window: int) -> DataFrame:
    """Pack pieces so that the numbers of the sequences follow the column ``slot``, which is left out of the result.

    Best-fit packing joins pieces from anywhere, which would undo any order.  So it runs over ``window`` slots at a
    time: the first sequences hold exactly the pieces of the first window, and so on.  Within a window
    sequences are numbered by the mean slot of their ids.  Each window may end with sequences that are not full.
    """
    names = [c for c in pieces.columns if c != "slot"]
    kept = pieces.select(*names).schema

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("slot", "ascending"), *((c, "ascending") for c in names if c != "length")])
        length, slot = rows.column("length").to_numpy(), rows.column("slot").to_numpy()
        runs = [(int(n), int(times)) for n, times in zip(*np.unique(length, return_counts=True))][::-1]
        sequence, offset = places(np.array(match_runs(runs, capacity), np.int64), np.arange(len(length)))
        mean = np.bincount(sequence, slot * length) / np.bincount(sequence, length)
        number = np.argsort(np.argsort(mean, kind="stable"), kind="stable")
        return pa.table([*(rows.column(c) for c in names), number[sequence], offset, rows.column("_window")], [*names, "sequence_id", "offset", "_window"])

    schema = T.StructType([*kept.fields]).add("sequence_id", "long").add("offset", "long")
    windows = pieces.withColumn("_window", F.floor(F.col("slot") / window)).groupBy("_window")
    packed = saved(windows.applyInArrow(fill, T.StructType([*schema.fields]).add("_window", "long")), "packed-windows")
    return packed.join(_first_numbers(packed), "_window").withColumn("sequence_id", F.col("sequence_id") + F.col("_first")).select(*schema.names)


def _first_numbers(packed: DataFrame) -> DataFrame:
    """How many sequences stand before each window: running totals within groups of windows, and over the groups."""
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    sizes = packed.groupBy("_window").agg((F.max("sequence_id") + 1).alias("_n")).withColumn("_group", F.floor(F.col("_window") / WINDOW_GROUP))
    groups = sizes.groupBy("_group").agg(F.sum("_n").alias("_n"))  # one row for some 16 GB of text, so one task may add them up
    groups = groups.select("_group", F.coalesce(F.sum("_n").over(before(Window.orderBy("_group"))), F.lit(0)).alias("_earlier"))
    inside = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_group").orderBy("_window"))), F.lit(0))
    return sizes.withColumn("_inside", inside).join(groups, "_group").select("_window", (F.col("_earlier") + F.col("_inside")).alias("_first"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Encode, cut and pack whole documents: one row per piece with its sequence_id and offset."""
    return pack(saved(cut_into_pieces(docs, tokenizer, capacity), "pieces"), capacity)
