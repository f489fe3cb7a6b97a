"""Whitening of embeddings: uncorrelated components of unit variance, with copies of a vector worked on once.

Entries are first put on an integer grid, so that sums are exact and vectors that fall on the same grid point count as
copies.  Each distinct vector carries the number of its copies as a weight.  Mean and covariance come from the distinct
vectors, centred before they are multiplied, one matrix product per batch; the distinct vectors are whitened, and every
row looks up its own by a digest.  Only sums over all vectors, as long as a vector or a covariance matrix, reach Spark's
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved

#: Grid: an entry c becomes floor(GRID * c) + SHIFT.
GRID, SHIFT = 1024, 100_000
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def weighted_covariance(table: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Total weight, weighted sums and covariance of the arrays in ``column``; ``table`` has their ``weight``."""
    kind = table.schema[column].dataType.elementType.simpleString()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                weight = batch.column("weight").to_numpy()
                yield pa.RecordBatch.from_pydict({"total": [int(weight.sum())], "part": [weight @ _matrix(batch, column)]})

    parts = table.select("weight", column).mapInArrow(sums, f"total long, part array<{kind}>")
    by_place = parts.select("total", F.posexplode("part")).groupBy("pos").agg(F.sum("total"), F.sum("col")).orderBy("pos").collect()
    n, total = by_place[0][1], np.array([r[2] for r in by_place])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sum_ = np.zeros((len(total), len(total)))
        for batch in batches:
            centred = (n * _matrix(batch, column) - total) / n
            sum_ += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "part": list(sum_)})

    entries = table.select("weight", column).mapInArrow(products, "row long, part array<double>").select("row", F.posexplode("part"))
    covariance = np.zeros((len(total), len(total)))
    for row, column_, value in entries.groupBy("row", "pos").agg(F.sum("col")).collect():
        covariance[row, column_] = value / n
    return n, total, covariance


def whiten(vectors: DataFrame, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Components are the unit eigenvectors of the
    covariance, from the largest eigenvalue on, and ``explained`` is their share of the whole variance.  ``n`` is the
    number of vectors fitted, or of distinct ones if not ``weigh_copies``.  ``deviation`` is the squared distance from
    the mean times n squared, exact on the grid, and null where it exceeds 64 bits.  ``identity_error`` is the largest
    entry by which the covariance of the whitened vectors differs from the identity.

    A vector is left out if it is null or empty or holds a null or a non-finite entry; the others must have one length.
    Rows that repeat, or lack a vec_id, are kept.  Components without variance are left out, so vectors that are all
    equal, and an empty table, give no rows.
    """
    spark = vectors.sparkSession
    entry_fits = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)
    kept = vectors.where((F.size("embedding") > 0) & F.forall("embedding", entry_fits))
    on_grid = kept.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID) + SHIFT).alias("x"))
    digest = F.unhex(F.sha2(F.array_join("x", ","), 256)).alias("digest")
    weight = F.col("count") if weigh_copies else F.lit(1).cast("long")
    distinct = saved(on_grid.groupBy("x").count().select(digest, "x", weight.alias("weight")), "distinct-vectors")
    shortest, longest = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have from {shortest} to {longest} entries")
    if not longest:
        return spark.createDataFrame([], _RESULT)
    n, total, covariance = weighted_covariance(distinct, "x")
    values, directions = np.linalg.eigh(covariance)
    largest = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * np.trace(covariance)]
    if not largest:
        return spark.createDataFrame([], _RESULT)
    projection = directions[:, largest] / np.sqrt(values[largest])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _matrix(batch, "x") - total
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_pydict({
                "digest": batch.column("digest"), "weight": batch.column("weight"),
                "deviation": pa.array((off * off).sum(axis=1), mask=~fits),
                "whitened": pa.array(list(off / n @ projection), pa.list_(pa.float64())),
            })

    white = saved(distinct.mapInArrow(project, "digest binary, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    error = np.abs(weighted_covariance(white, "whitened")[2] - np.eye(len(largest))).max()
    explained = F.array(*(F.lit(float(v)) for v in values[largest] / np.trace(covariance)))
    return (
        on_grid.select("vec_id", digest).join(white, "digest")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
    )
