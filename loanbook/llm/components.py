"""Connected components of links between 64-bit ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star of links for each component of the given ones: its smallest id, and each other id."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = at[: len(a)], at[len(a) :], np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    members = np.flatnonzero(label != np.arange(len(ids)))
    return ids[label[members]], ids[members]


def components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of ids; returns (id, root) for every id but the roots themselves.

    The root is the smallest id of a component.  Alternates two rounds: every id links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each leaves fewer or shorter chains; a hub
    costs one row per link, however many it has.
    """
    x, y = links.columns
    edges = saved(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = saved(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), "lowest")  # a written side lets Spark split a hub's links
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        root = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(root, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = saved(small.union(root).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = now
