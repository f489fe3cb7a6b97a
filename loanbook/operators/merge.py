"""Keyed upsert and key checks for the staging tables.

Plain Parquet has no ``MERGE``; the merge result is computed as a DataFrame and
written as a new table version by ``sources.warehouse``.  Keeping the merge
logic separate from the write lets a catalog with ``MERGE INTO`` replace the
write without touching the rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators.dedup import first_per_key


def upsert(target: DataFrame, source: DataFrame, key: str | list[str]) -> DataFrame:
    """Replace matched rows, insert new keys and keep every other target row.

    The source must hold one row per key.  The anti-join only needs the source
    keys; when a batch is small, adaptive execution broadcasts them and the
    target is streamed without a shuffle.
    """
    kept = target.join(source.select(key), on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def upsert_newest(target: DataFrame, source: DataFrame, key: str, order: Sequence[Column],
                  matched: DataFrame | None = None) -> DataFrame:
    """Upsert that never replaces a row by one that sorts later under ``order``.

    Only the keys that both sides hold are ranked: their target and source rows are
    put together and the first row per key under ``order`` wins; every other row
    passes through untouched.  Versions may arrive in any order, and a replayed batch
    changes nothing.  ``matched`` holds those keys, if the caller knows them.  They are
    few when a batch is mostly new, so adaptive execution broadcasts them and neither
    side is shuffled.

    As for ``upsert``, the source must hold one row per key.
    """
    keys = (target.join(source.select(key), key, "left_semi") if matched is None else matched).select(key)
    source = source.select(*target.columns)
    contested = target.join(keys, key, "left_semi").unionByName(source.join(keys, key, "left_semi"))
    untouched = target.join(keys, key, "left_anti").unionByName(source.join(keys, key, "left_anti"))
    return untouched.unionByName(first_per_key(contested, key, order))


def require_not_null(df: DataFrame, key: str, table: str, carrier: str | None = None) -> DataFrame:
    """Fail the job when a key is NULL (Parquet accepts but does not enforce NOT NULL).

    Apply it last, to the rows about to be written, where every column is
    kept.  Lower in a plan it is fragile both ways: a join on the key makes
    Catalyst infer ``key IS NOT NULL`` and push it through a per-key window
    down to the scan (the check would fire on rows the filters were about to
    drop), and column pruning removes the check when ``carrier`` (default: the
    key itself) is not read.
    """
    target = carrier or key
    message = f"NULL {key} in the rows to be written to {table}"
    checked = F.when(F.col(key).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(target))
    return df.withColumn(target, checked.cast(df.schema[target].dataType))
