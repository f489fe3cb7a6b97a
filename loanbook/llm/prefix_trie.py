"""Prefix trie of conversations: which turns are shared, and what sharing them would save.

A node is a distinct sequence of first turns.  Its id is a digest chained over the turns, so texts are hashed where they
are read and never shuffled.  Totals over subtrees come from time-forward processing: nodes are sorted from the deepest
level up, and each sends its totals to its parent through a priority queue that hands them out when the parent's turn comes.

The trie is cut below the *trunk*, the nodes that hold at least one in ``TRUNK`` of all turns: at most that many nodes.  The
subtrees below it are dealt over tasks, then one task continues from their roots through the trunk.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved

TRUNK = 10_000
#: Messages that a priority queue holds in memory, and ids that are joined to one text before hashing.
QUEUE_LENGTH, CHUNK_IDS = 200_000, 10_000
ROOT = b""
_WORD = r"[^\x20\x09-\x0D]+"


class SpillingQueue:
    """Priority queue that moves its messages to disk in sorted runs once there are too many.

    The runs are unnamed files of the task that uses the queue: nothing else reads them, and they vanish with it.
    """

    def __init__(self, longest: int):
        self.longest, self.heap, self.runs = longest, [], []  # runs: a heap of (next message, number, file)
        self.made = 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.longest:
            file = tempfile.TemporaryFile()
            for item in sorted(self.heap):
                pickle.dump(item, file)
            file.seek(0)
            self.heap, self.made = [], self.made + 1
            heapq.heappush(self.runs, (pickle.load(file), self.made, file))

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Take out the messages that start with ``key``; no smaller ones may be left."""
        while self.heap and self.heap[0][: len(key)] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][: len(key)] == key:
            message, number, file = self.runs[0]
            try:
                heapq.heapreplace(self.runs, (pickle.load(file), number, file))
            except EOFError:
                heapq.heappop(self.runs)
                file.close()
            yield message


def hashed_turns(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """A digest and the number of words of every turn: conv_id, turn, hash, words.

    Every conversation, and every further conv_id in ``members``, has one more row without a hash, which marks its start.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("hash"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    turns = saved(turns, "turns")
    ids = turns.select("conv_id")
    if members is not None:
        ids = ids.union(members.select("conv_id").where("conv_id is not null"))
    return turns.unionByName(ids.distinct(), allowMissingColumns=True)


def steps(turns: DataFrame, trunk: frozenset[bytes] = frozenset()) -> DataFrame:
    """One row per conversation and node on its path: conv_id, node, parent, depth, words, ends, subtree.

    ``ends`` marks the last node of a conversation.  ``subtree`` is the first node of the path outside ``trunk``, to which the
    root always belongs, and null within it.  Conversations are read as a stream of sorted rows, so memory does not bound their length.
    """
    schema = "conv_id long, node binary, parent binary, depth int, words long, ends boolean, subtree binary"
    arrow = pa.schema([("conv_id", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("words", pa.int64()), ("ends", pa.bool_()), ("subtree", pa.binary())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest node, given out once it is known whether its conversation ends there
        for batch in batches:
            rows = []
            for conv, hash_, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "hash", "words"))):
                if last:
                    rows.append((*last[:5], hash_ is None, last[5]))
                if hash_ is None:
                    last = (conv, ROOT, None, 0, 0, None)
                else:
                    node = hashlib.sha256(last[1] + hash_).digest()[:16]
                    last = (conv, node, last[1], last[3] + 1, words, last[5] or (None if node in trunk else node))
            if rows:
                yield table(rows)
        if last:
            yield table([(*last[:5], True, last[5])])

    order = [F.col("conv_id"), F.col("hash").isNotNull(), F.col("turn").asc_nulls_first(), F.col("hash")]
    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(walk, schema)


def pass_totals(nodes: DataFrame) -> DataFrame:
    """Add up subtrees: the same rows with n_children, n_leaves and saved_tokens over all nodes below them in their partition.

    The rows of a partition must be sorted by subtree and from the deepest level up, then by node.  What a node has already
    received from elsewhere stands in the three columns.
    """
    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(QUEUE_LENGTH)
        for batch in batches:
            totals = []
            columns = ("node", "parent", "depth", "subtree", "n_convs", "words", "n_children", "n_leaves", "saved_tokens")
            for node, parent, depth, subtree, convs, words, children, leaves, tokens in zip(*(batch.column(c).to_pylist() for c in columns)):
                for *_, more_leaves, more_tokens in queue.pop_all((-depth, node)):
                    children, leaves, tokens = children + 1, leaves + more_leaves, tokens + more_tokens
                leaves, tokens = leaves if children else 1, tokens + (convs - 1) * words
                if parent is not None and node != subtree:
                    queue.push((1 - depth, parent, leaves, tokens))
                totals.append((children, leaves, tokens))
            for name, values in zip(columns[-3:], zip(*totals)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, pa.int64()))
            yield batch

    return nodes.mapInArrow(forward, nodes.schema)


def hash_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids in ascending order for every node: node, ends_sha256.

    ``ends`` has node and conv_id.  Ranges of ids are joined to texts in parallel; only those texts pass through one hash.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []
        full = lambda: pa.RecordBatch.from_pydict({"node": [node], "first": [ids[0]], "ids": [",".join(map(str, ids))]})
        for batch in batches:
            for next_, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (next_ != node or len(ids) == CHUNK_IDS):
                    yield full()
                    ids = []
                node = next_
                ids.append(conv)
        if ids:
            yield full()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done = []
            for next_, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if sha and next_ == node:
                    sha.update(b",")
                else:
                    done += [(node, sha.hexdigest())] if sha else []
                    node, sha = next_, hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "ends_sha256"), map(list, zip(*done)))))
        if sha:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [sha.hexdigest()]})

    texts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(chunks, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over all conversations, the root (no turns yet) included.

    ``conversations`` has conv_id, turn, role and text; ``members`` may name further conv_ids, which have no turns.

    conv_id is the smallest member, a conversation that starts with the node's turns; parent_conv_id that of the node above
    (null at the root).  n_convs counts members, n_children and n_leaves nodes.  saved_tokens adds up, over the node and
    all below it, the words of its last turn times its members but one: what a cache of shared openings spares.  ends_sha256
    is the SHA-256 of the comma-joined ids, in ascending order, of the members that end there.

    Rows without a conv_id are left out; a null role or text is empty.  Turns go by number, null first; those of equal number
    by a digest of role and text.  Repeated rows are turns of their own.  No conversations give no rows.
    """
    turns = saved(hashed_turns(conversations, members), "marked-turns")
    share = F.col("count") * TRUNK >= turns.count()
    large = steps(turns).groupBy("node").count().where(share).select("node").collect()  # at most TRUNK
    path = saved(steps(turns, frozenset(bytes(r[0]) for r in large)), "trie-steps")
    totals = ("n_children", "n_leaves", "saved_tokens")
    nodes = path.groupBy("node", "parent", "depth", "words", "subtree").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    nodes = saved(nodes.select("*", *(F.lit(0).cast("long").alias(c) for c in totals)), "trie-nodes")
    below = nodes.where("subtree is not null").repartition("subtree").sortWithinPartitions("subtree", F.col("depth").desc(), "node")
    below = saved(pass_totals(below), "subtrees")
    sent = below.where("node = subtree").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias(totals[0]), *(F.sum(c).alias(c) for c in totals[1:]))
    trunk = nodes.where("subtree is null").drop(*totals).join(sent, "node", "left").fillna(0, totals).select(*below.columns)
    trunk = pass_totals(trunk.repartition(1).sortWithinPartitions(F.col("depth").desc(), "node"))  # at most TRUNK rows and the root
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = hash_ends(path.where("ends").select("node", "conv_id"))
    return (
        below.unionByName(trunk).join(above, "parent", "left").join(ends, "node", "left")
        .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *totals,
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
    )
