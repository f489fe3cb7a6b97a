"""The whole job: landing files to raw, raw to staging, staging to analytics.

``ingest_raw`` appends the landed files unchanged to the raw layer (typed by
the declared schemas; a value that does not fit fails the job; a rerun appends
duplicates).  ``refresh_portfolio`` stages customers, loans and installments in
full and payments from the watermark, rebuilds both marts in full and
publishes both views, in dependency order.  The staging upserts read only raw
tables, so their order among themselves does not matter.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.plans import analytics as A
from loanbook.plans import staging as G
from loanbook.sources import schemas as S
from loanbook.sources.raw import RawTables
from loanbook.sources.warehouse import Warehouse

RAW = "raw"


def _counts(warehouse: Warehouse, objects: list[tuple[str, str]]) -> DataFrame:
    """One row per (name, catalog object) with its row count, as one union of aggregates."""
    spark = warehouse.spark
    frames = [spark.table(table).agg(F.lit(name).alias("object_name"), F.count(F.lit(1)).alias("row_count"))
              for name, table in objects]
    return reduce(DataFrame.unionByName, frames)


def ingest_raw(warehouse: Warehouse, landed: RawTables) -> DataFrame:
    """Append the four landed entities to the raw layer; returns the raw row counts."""
    for name, df in landed.as_dict().items():
        warehouse.append_raw(name, df, S.RAW_SCHEMAS[name])
    counts = _counts(warehouse, [(name, warehouse.table_name(RAW, name)) for name in S.RAW_SCHEMAS])
    return counts.withColumnRenamed("object_name", "table_name")


def raw_layer(warehouse: Warehouse) -> RawTables:
    """The raw layer's tables, read with their declared schemas."""
    return RawTables(**{name: warehouse.read_raw(name, schema) for name, schema in S.RAW_SCHEMAS.items()})


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs; results in order, the first error raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    return [future.result() for future in futures]


def stage_everything(warehouse: Warehouse, raw: RawTables, run_ts=None) -> None:
    """Upsert the four staging tables as concurrent Spark jobs (each reads only raw tables)."""
    run_concurrently(
        lambda: G.stage_customers(warehouse, raw.customers, run_ts),
        lambda: G.stage_loans(warehouse, raw.loans, run_ts),
        lambda: G.stage_installments(warehouse, raw.installments, raw.loans, run_ts),
        lambda: G.stage_payments(warehouse, raw.payments, raw.installments, run_ts),
    )


def refresh_portfolio(warehouse: Warehouse, raw: RawTables, as_of=None, run_ts=None) -> DataFrame:
    """Stage, rebuild the marts and publish the views; one row per produced object with its row count."""
    stage_everything(warehouse, raw, run_ts)
    A.build_marts(warehouse)
    views = A.publish_views(warehouse, as_of)
    objects = [(f"staging.{name}", warehouse.table_name(G.STAGING, name))
               for name in ("customers", "loans", "installments", "payments")]
    objects += [(f"analytics.{name}", warehouse.table_name(A.ANALYTICS, name))
                for name in ("daily_disbursements", "daily_collections")]
    objects += [(f"analytics.{name}", table) for name, table in views.items()]
    return _counts(warehouse, objects)
