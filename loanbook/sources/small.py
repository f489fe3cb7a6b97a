"""Frames of no or few rows as part of the plan.

``createDataFrame`` hands its rows over through Python: every job that reads them starts a Python process per partition,
which can take longer than the job itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """No rows of ``schema``; joins and unions with it are dropped when Spark plans."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]).where(F.lit(False))


def few_rows(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """A handful of rows of numbers and strings; ``columns`` names and types them, as in a table definition."""
    schema = T.StructType.fromDDL(columns)
    text = json.dumps([dict(zip(schema.fieldNames(), row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), T.ArrayType(schema))))
