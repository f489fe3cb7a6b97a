"""Interleave sources so that every stretch of the corpus holds them in their target weights.

The documents of a source are put in random order and cut into blocks of equal size.  Blocks are scheduled
like tasks on one processor under proportionate fairness: block i of a source with weight w is released at
slot floor((i - 1) / w) and due at slot ceil(i / w), and each slot goes to the released block that is
due first.  So after any number of slots each source is less than one block away from its share.

Weights are counted in shares of one period, after which the schedule repeats: any block's slot follows from
its number, and no task walks through the corpus.  When a source runs out, the others go on in
proportion to their weights, so that no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD = 1000
#: Running sums of a source are taken over 2 ** RANGE_BITS ranges of the hash.
RANGE_BITS = 12


def tempered_weights(sizes: Mapping[str | None, int], power: float) -> dict[str | None, float]:
    """Weights in proportion to size ** power: 1 keeps the natural mix, 0 treats all sources alike."""
    return {source: float(size) ** power for source, size in sizes.items()}


def shares(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Whole slots per period for each source, at least one each, in all ``period``."""
    total = sum(weights.values())
    out = {source: max(1, int(period * w / total)) for source, w in weights.items()}
    off = lambda source: out[source] - period * weights[source] / total
    order = sorted(out, key=lambda s: (off(s), str(s)))
    at = 0
    while (missing := period - sum(out.values())) != 0:
        source = order[at % len(order)] if missing > 0 else max((s for s in out if out[s] > 1), key=off)
        out[source] += 1 if missing > 0 else -1
        at += 1
    return out


def one_period(slots: Mapping[str | None, int]) -> list[str | None]:
    """The source of each slot: of the blocks released by then, the one that is due first."""
    period, names = sum(slots.values()), sorted(slots, key=str)
    waiting = [(0, i, 1) for i in range(len(names))]  # (release, source, number)
    released, order = [], []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, i, number = heapq.heappop(waiting)
            n = slots[names[i]]
            heapq.heappush(released, (-(-number * period // n), i, number))
        _, i, number = heapq.heappop(released)
        order.append(names[i])
        if number < slots[names[i]]:
            heapq.heappush(waiting, (max(now + 1, number * period // slots[names[i]]), i, number + 1))
    return order


def schedule(blocks: Mapping[str | None, int], weights: Mapping[str | None, float]) -> list[tuple[str | None, int, int, int, int, list[int]]]:
    """When the blocks of each source are due, in phases that end as a source runs out.

    Rows of (source, first block, last block + 1, first slot, period, slots): block b of those has slot
    first slot + period * (i // n) + slots[i % n] with i = b - first block and n = len(slots).
    """
    done, start, rows = dict.fromkeys(blocks, 0), 0, []
    while active := {s: weights[s] for s in blocks if done[s] < blocks[s]}:
        period = max(PERIOD, 10 * len(active))
        places: dict[str | None, list[int]] = {s: [] for s in active}
        for slot, source in enumerate(one_period(shares(active, period))):
            places[source].append(slot)
        when = lambda s, i: period * (i // len(places[s])) + places[s][i % len(places[s])]
        length = min(when(s, blocks[s] - done[s] - 1) for s in active) + 1
        for s, at in places.items():
            whole, rest = divmod(length, period)
            n = whole * len(at) + sum(p < rest for p in at)
            if n:
                rows.append((s, done[s], done[s] + n, start, period, at))
                done[s] += n
        start += length
    return rows


def place(docs: DataFrame, block_bytes: int, weights: Mapping[str | None, float] | None = None, power: float = 0.5, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` as ``doc``, with source, _place, _size and _from, and the phases that ``with_slot`` takes.

    The documents of a source stand in the order of a hash (_place); _from counts the bytes of the source before a document.
    A document has a byte more than its text, so that empty texts spread over blocks too.
    Running sums are taken over small ranges of the hash, which start from the totals of the ranges before them.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sized = docs.select(F.struct("*").alias("doc"), "source", size.alias("_size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_place")).withColumn("_range", F.shiftrightunsigned("_place", 64 - RANGE_BITS))
    sizes: dict[str | None, int] = {}
    starts = []
    for source, part, n in sorted(sized.groupBy("source", "_range").agg(F.sum("_size")).collect(), key=lambda r: r[1]):  # a bounded number for each source
        starts.append((source, part, sizes.get(source, 0)))
        sizes[source] = sizes.get(source, 0) + n
    weights = weights or tempered_weights(sizes, power)
    if missing := [s for s in sizes if weights.get(s, 0) <= 0]:
        raise ValueError(f"no weight above 0 for {missing}")
    blocks = {s: -(-n // block_bytes) for s, n in sizes.items()}
    phases = docs.sparkSession.createDataFrame(schedule(blocks, weights), "_name string, _first long, _last long, _start long, _period long, _slots array<long>")
    before = docs.sparkSession.createDataFrame(starts, "_source string, _part long, _before long")
    so_far = F.sum("_size").over(Window.partitionBy("source", "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    placed = (
        sized.withColumn("_so_far", so_far)
        .join(F.broadcast(before), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_part")))
        .withColumn("_from", F.col("_before") + F.col("_so_far"))
    )
    return placed.select("doc", "source", "_place", "_size", "_from"), phases


def with_slot(rows: DataFrame, phases: DataFrame, block_bytes: int, byte: Column) -> DataFrame:
    """Add the slot in which the given byte of each row's source is due."""
    i, n = F.col("_block") - F.col("_first"), F.size("_slots")
    slot = F.col("_start") + F.col("_period") * F.floor(i / n) + F.get("_slots", (i % n).cast("int"))
    return (
        rows.withColumn("_block", F.floor(byte / block_bytes))
        .join(F.broadcast(phases), F.col("source").eqNullSafe(F.col("_name")) & (F.col("_block") >= F.col("_first")) & (F.col("_block") < F.col("_last")))
        .withColumn("slot", slot.cast("long"))
        .drop("_block", *phases.columns)
    )


def in_mixed_order(docs: DataFrame, block_bytes: int, weights: Mapping[str | None, float] | None = None, power: float = 0.5, seed: int = 11) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with its slot in the mix, ordered by slot."""
    placed, phases = place(docs, block_bytes, weights, power, seed)
    order = ("slot", "_from", "_place")
    return with_slot(placed, phases, block_bytes, F.col("_from")).repartitionByRange(*order).sortWithinPartitions(*order).select("doc", "slot")


def interleave(docs: DataFrame, block_bytes: int, weights: Mapping[str | None, float] | None = None, power: float = 0.5, seed: int = 11) -> DataFrame:
    """All rows of ``docs`` with their slot in the mix, ordered by slot; other columns are kept.

    ``weights`` maps each source to its target weight; by default it is the size of the source to the
    given power.  A null source counts as a source of its own, and a null text as empty.  Documents have a place by their
    doc_id and text, so the result is the same on every run.  A document has the slot of its first byte; a long one leaves the
    slots of all blocks that it fills to itself.  A column ``slot`` of ``docs`` gives way to the new one.
    """
    return in_mixed_order(docs, block_bytes, weights, power, seed).select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "slot"), "slot")
