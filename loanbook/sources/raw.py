"""Readers for the raw landing files.

Every raw entity is read with its declared schema, never an inferred one, so a
file whose column types drift, or that lacks a declared column, fails the read
instead of silently changing the tables downstream.  Column selection and filters applied later are pushed into
the Parquet scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources.schemas import RAW_LOAN_SNAPSHOTS, RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    """Location of one raw entity under a landing folder (``<dir>/<name>.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw entity (customers, loans, installments, payments, loan_snapshots) with its declared schema.

    Raises ``ValueError`` when the file lacks a declared column, which would otherwise read as NULL.
    """
    path, schema = raw_path(source_dir, name), {**RAW_SCHEMAS, "loan_snapshots": RAW_LOAN_SNAPSHOTS}[name]
    landed = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [column for column in schema.fieldNames() if column.lower() not in landed]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class RawTables:
    """The four raw entities as lazily read DataFrames."""

    customers: DataFrame
    loans: DataFrame
    installments: DataFrame
    payments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawTables":
        return cls(**{name: read_raw(spark, source_dir, name) for name in RAW_SCHEMAS})

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "loans": self.loans,
            "installments": self.installments,
            "payments": self.payments,
        }
