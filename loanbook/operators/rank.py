"""Top-k reports.

A global ranking window has no partition key, so Spark would move every row to
one task before numbering them.  ``top_k_ranked`` limits first
(``TakeOrderedAndProject`` keeps k rows per task, then merges) and numbers only
the k survivors.  ``top_k_per_group`` relies on ``WindowGroupLimit``, which keeps
at most k rows per group in every task before the shuffle, so even a group
holding a third of the rows ships only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "ranking") -> DataFrame:
    """The first k rows under ``order`` with a 1..k rank column in front."""
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *df.columns).orderBy(rank_col)


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "group_rank") -> DataFrame:
    """The first k rows of every group (NULL is a group) with a 1..k rank within it."""
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
    return ranked
