"""Approximate nearest neighbours by largest inner product, over a few stable random projections.

Scaling all vectors to length at most one and adding a component that fills them up to length one
turns the largest inner product into the smallest Euclidean distance.  Every point is then projected
on a few Gaussian directions.  For a pair at distance d the squared projected distance is d^2 times a
chi-square variable with as many degrees of freedom as there are directions.  A kd-tree over the
projections hands out points in the order of projected distance; each is verified on its original
vector.  The search stops when the chi-square test says that a point nearer than the k-th best one so
far would have turned up already with the wanted probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.ragged import ranges

#: Vectors of one kd-tree and queries of one task; memory per task follows from them.
INDEX_BLOCK, QUERY_BLOCK = 100_000, 500
_LEAF = 32


def chi_square_cdf(x: np.ndarray, dims: int) -> np.ndarray:
    """For an even number of degrees of freedom."""
    half, term, total = np.minimum(x / 2, 700.0), 1.0, 0.0
    for i in range(dims // 2):
        total, term = total + term, term * half / (i + 1)
    return 1 - np.exp(-half) * total


class ProjectedTree:
    """kd-tree over projections: leaves of up to 32 points with their bounding boxes."""

    def __init__(self, points: np.ndarray):
        parts, size = [np.arange(len(points))], len(points)
        while size > _LEAF:
            halves = []
            for rows in parts:
                axis = np.ptp(points[rows], axis=0).argmax()
                order = rows[np.argsort(points[rows, axis], kind="stable")]
                halves += [order[: len(order) // 2], order[len(order) // 2 :]]
            parts, size = halves, (size + 1) // 2
        self.rows = np.concatenate(parts)
        sizes = np.array([len(p) for p in parts])
        self.first = np.append(0, np.cumsum(sizes))
        self.low = np.minimum.reduceat(points[self.rows], self.first[:-1])
        self.high = np.maximum.reduceat(points[self.rows], self.first[:-1])

    def leaves_by_distance(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaves from the nearest on, and the least squared distance of any point in each."""
        beside = np.maximum(0, np.maximum(self.low - point, point - self.high))
        bound = (beside * beside).sum(axis=1)
        order = np.argsort(bound, kind="stable")
        return order, bound[order]


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, longest: float, k: int, dims: int, certainty: float, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and inner products of the k best vectors found, best first."""
    directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, dims))
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))
    tree = ProjectedTree(scaled @ directions[:-1] + rest[:, None] * directions[-1])
    by_leaf, ids = vectors[tree.rows], ids[tree.rows]
    for query, own in zip(queries, query_ids):
        length = math.sqrt(float(query @ query))
        leaves, bounds = tree.leaves_by_distance(query / length @ directions[:-1])
        rough, found, done, step = np.zeros(0), np.zeros(0, np.int64), 0, 8
        while done < len(leaves):
            if len(rough) >= k:
                distance = max(2 - 2 * least / (length * longest), 1e-12)
                if chi_square_cdf(bounds[done] / distance, dims) >= certainty:
                    break
            next_ = leaves[done : done + step]
            rows = ranges(tree.first[next_], tree.first[next_ + 1] - tree.first[next_])
            rows = rows[ids[rows] != own]
            rough, found = np.concatenate([rough, by_leaf[rows] @ query]), np.concatenate([found, rows])
            if len(rough) > k:
                least = np.partition(rough, -k)[-k]
                near = rough >= least - 1e-9 * length * longest  # more than rounding can change
                rough, found = rough[near], found[near]
            elif len(rough):
                least = rough.min()
            done, step = done + step, step * 2
        scores = (by_leaf[found] * query).sum(axis=1)  # equal vectors get equal sums
        best = np.lexsort((ids[found], -scores))[:k]
        yield own, ids[found][best], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, dims: int = 8, certainty: float = 0.97, seed: int = 7) -> DataFrame:
    """The k vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  A vector takes no part, as a query or as a candidate, if it
    is null, zero or empty, or holds a null or a non-finite component, and neither does one without a vec_id; the
    others must have one length.  A query never finds its own vec_id.  Ties go to the smaller vec_id.
    The score is the inner product of the original vectors in double precision.  ``dims`` must be even.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    kept, asked = (t.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & usable) for t in (vectors, queries))
    n, longest, shortest_size, size = kept.agg(F.count("*"), F.sqrt(F.max(norm)), F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if shortest_size != size:
        raise ValueError(f"vectors have from {shortest_size} to {size} components")
    index_blocks, query_blocks = -(-max(n, 1) // INDEX_BLOCK), -(-max(asked.count(), 1) // QUERY_BLOCK)

    def spread(table: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        """Deal a table into blocks, and give every block of the other table a copy of each.

        Both block numbers must have one type, or equal ones would be sent to different tasks.
        """
        return table.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1))))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = list(search(matrix(left), left.column("vec_id").to_numpy(), matrix(right), right.column("vec_id").to_numpy(), longest, k, dims, certainty, seed))
        counts = [len(names) for _, names, _ in found]
        return pa.table({
            "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), counts),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *(names for _, names, _ in found)]),
            "score": np.concatenate([np.zeros(0), *(scores for _, _, scores in found)]),
        })

    blocks = ("index_block", "query_block")
    found = (
        spread(kept, index_blocks, query_blocks, blocks).groupBy(*blocks)
        .cogroup(spread(asked, query_blocks, index_blocks, blocks[::-1]).groupBy(*blocks))
        .applyInArrow(best, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
