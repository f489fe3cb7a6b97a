"""Tables kept by month: one folder per month, so that a load writes only the months it touches.

A version of such a table is a short list of months and their folders.  Months that a load leaves alone keep their
folder and its files; a stopped load has written folders that no list names.  In the session catalog the table is
partitioned by month, each partition pointing at its folder, so SQL over the table's name reads current data.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.sources.small import few_rows

#: Name of the folders and of the catalog's partition column.
MONTH = "_month"
#: The list carries the columns of the table itself under this name.
COLUMNS = "columns"
#: Month of rows without a date.
NO_MONTH = 0


def month_of(date: str) -> Column:
    """202405 for a day of May 2024; 0 without a date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(NO_MONTH))


def months_of(days: Collection[dt.date | None]) -> set[int]:
    return {NO_MONTH if day is None else day.year * 100 + day.month for day in days}


def write_folders(df: DataFrame, date: str, root: str) -> None:
    """Write rows below ``root``, by month and sorted by date.  A month fills few files; a large one is split over tasks."""
    dealt = df.withColumn(MONTH, month_of(date)).hint("rebalance", MONTH).sortWithinPartitions(MONTH, date)
    dealt.write.partitionBy(MONTH).parquet(root)


def folder_list(spark: SparkSession, folders: Mapping[int, str], schema: T.StructType) -> DataFrame:
    """The months and folders of one version, as written; ``schema`` describes the table's own columns."""
    listed = few_rows(spark, sorted(folders.items()), "month int, folder string")
    return listed.select(F.col("month").alias("month", metadata={COLUMNS: schema.json()}), "folder")


def listed_schema(schema: T.StructType) -> T.StructType | None:
    """The table's own columns, if ``schema`` is that of a list of folders."""
    columns = schema[0].metadata.get(COLUMNS) if len(schema) else None
    return T.StructType.fromJson(json.loads(columns)) if columns else None


def point_catalog(spark: SparkSession, table: str, columns: str, before: Mapping[int, str] | None, now: Mapping[int, str], root: str) -> None:
    """Point the partitions that differ at their new folders; without ``before``, define the table anew."""
    if before is None:
        spark.sql(f"DROP TABLE IF EXISTS {table}")  # external, as all tables here: files stay
        spark.sql(f"CREATE TABLE {table} ({columns}, {MONTH} INT) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{root}/unlisted'")
        before = {}
    if gone := [m for m in before if before[m] != now.get(m)]:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({MONTH}={m})" for m in gone))
    if new := [m for m in now if before.get(m) != now[m]]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION ({MONTH}={m}) LOCATION '{now[m]}'" for m in new))
    spark.catalog.refreshTable(table)
