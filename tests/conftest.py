"""Shared fixtures: a local Spark session and builders for small raw tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import schemas as S
from loanbook.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[2]")
        .appName("loanbook-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loanbook-tests-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark, "test", root=tempfile.mkdtemp(prefix="loanbook-wh-", dir="/tmp"))


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; missing columns are NULL, money and rates may be given as numbers."""
    schema = {**S.RAW_SCHEMAS, "loan_snapshots": S.RAW_LOAN_SNAPSHOTS}[name]
    def value(field, v):
        if v is None:
            return None
        if field.dataType.typeName() == "decimal":
            return Decimal(str(v))
        if field.dataType.typeName() == "date" and isinstance(v, str):
            return dt.date.fromisoformat(v)
        if field.dataType.typeName() == "timestamp" and isinstance(v, str):
            return dt.datetime.fromisoformat(v).replace(tzinfo=dt.timezone.utc)
        return v
    data = [tuple(value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def rows_by(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
