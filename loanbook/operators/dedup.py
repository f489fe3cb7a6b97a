"""Keep one row per business key.

``first_per_key`` numbers the rows of each key with ``row_number`` and keeps the
first.  Catalyst turns the ``rn = 1`` filter into a ``WindowGroupLimit`` that runs
before and after the shuffle, so every map task already reduces each key to one
row: a key that holds a third of the table costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_in_key"


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column], hashed: bool = False) -> DataFrame:
    """The first row of every key under ``order`` (a complete ordering avoids arbitrary ties).

    ``hashed`` sorts keys by their hash first, which is faster for ids that start alike (``P0000...``).  It suits rows
    that are written next: a join on the key would have to shuffle them once more.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*([F.xxhash64(*keys)] if hashed else []), *keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def tie_break(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-first ordering on the remaining columns in table order.

    Strings compare by code point (Spark compares UTF-8 bytes, which is the same
    order), so rows tied on key and ordering value always resolve the same way,
    whatever the input order or partitioning.
    """
    skip = set(exclude)
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in skip]


def latest_per_key(df: DataFrame, key: str, by: str, hashed: bool = False) -> DataFrame:
    """The row with the latest ``by`` per key (NULL loses), ties broken on the other columns."""
    order = [F.col(by).desc_nulls_last(), *tie_break(df, [key, by])]
    return first_per_key(df, key, order, hashed)


def earliest_per_key(df: DataFrame, key: str, by: str, hashed: bool = False) -> DataFrame:
    """The row with the earliest ``by`` per key (NULL loses), ties broken on the other columns."""
    order = [F.col(by).asc_nulls_last(), *tie_break(df, [key, by])]
    return first_per_key(df, key, order, hashed)
