"""The disbursements mart, kept current as customers and loans change.

A row of the mart joins a loan to its customer, and either may change or arrive first.  So a refresh compares both staged
tables with the versions that the mart was built from, and recomputes the disbursement dates that a difference reaches:

* a loan that is new, gone or different: the date it had and the date it has;
* a customer that is new, gone or different: the dates of all of the customer's loans.

The mart is kept by month, so months without such a date keep their files.  It carries the versions it was built from,
committed with its rows: a run that stops after staging is made good by the next refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.dates import utc_instant
from loanbook.plans import analytics as A
from loanbook.plans import refresh as RF
from loanbook.plans import staging as G
from loanbook.plans.incremental import BUILT_FROM, off_dates, on_dates
from loanbook.sources.months import months_of
from loanbook.sources.warehouse import Warehouse

MART = "daily_disbursements"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of either version that the other lacks, whatever their audit time; repeated rows count."""
    columns = [c for c in after.columns if c != "loaded_at"]
    both = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    return both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0").drop("_n")


def _dates_to_refresh(warehouse: Warehouse, sources: dict[str, str]) -> list[dt.date | None] | None:
    """Dates on which the mart lags behind current staging; None if it must be built anew."""
    if not warehouse.exists(A.ANALYTICS, MART):
        return None
    known = warehouse.read(A.ANALYTICS, MART).schema["disbursement_date"].metadata.get(BUILT_FROM)
    if known is None:
        return None
    changes = {}
    for name, folder in sources.items():
        now = warehouse.read(G.STAGING, name)
        try:
            changes[name] = changed_rows(now.sparkSession.read.schema(now.schema).parquet(known[name]), now) if folder != known[name] else now.limit(0)
        except AnalysisException:  # that version has been removed since
            return None
    theirs = warehouse.read(G.STAGING, "loans").join(changes["customers"].select("customer_id"), "customer_id", "left_semi")
    dates = changes["loans"].select("origination_date").union(theirs.select("origination_date")).distinct()
    return [r[0] for r in dates.collect()]  # bounded by the calendar


def refresh_disbursements(warehouse: Warehouse) -> DataFrame:
    """Bring ``daily_disbursements`` up to date with staged customers and loans; returns the mart."""
    sources = {name: warehouse.current(G.STAGING, name)[1] for name in ("loans", "customers")}
    dates = _dates_to_refresh(warehouse, sources)
    if dates == []:
        return warehouse.read(A.ANALYTICS, MART)
    loans, customers = (warehouse.read(G.STAGING, name) for name in sources)
    months = None
    if dates is None:
        mart = A.daily_disbursements(warehouse.spark, loans, customers)
    else:
        months = months_of(dates)
        fresh = A.daily_disbursements(warehouse.spark, loans.where(on_dates("origination_date", dates)), customers)
        mart = warehouse.read(A.ANALYTICS, MART, months).where(off_dates("disbursement_date", dates)).unionByName(fresh)
    marked = [T.StructField(f.name, f.dataType, metadata={BUILT_FROM: sources} if f.name == "disbursement_date" else None) for f in mart.schema]
    warehouse.commit_months(A.ANALYTICS, MART, mart, T.StructType(marked), "disbursement_date", months)
    return warehouse.read(A.ANALYTICS, MART)


def load_and_refresh(warehouse: Warehouse, raw_customers: DataFrame, raw_loans: DataFrame, run_ts=None) -> DataFrame:
    """Stage all customers and loans that have arrived so far, then refresh the dates this changes."""
    RF.run_concurrently(lambda: G.stage_customers(warehouse, raw_customers, run_ts), lambda: G.stage_loans(warehouse, raw_loans, run_ts))
    return refresh_disbursements(warehouse)


def load_in_batches(warehouse: Warehouse, raw_customers: DataFrame, raw_loans: DataFrame, cuts: Sequence[dt.date | str], run_ts=None) -> DataFrame:
    """Run the job as the tables grew: once per cut on the rows dated before it, then on everything."""
    for cut in cuts:
        before = F.lit(utc_instant(cut).date() if isinstance(cut, str) else cut)
        load_and_refresh(warehouse, raw_customers.where(F.col("created_at") < before), raw_loans.where(F.col("origination_date") < before), run_ts)
    return load_and_refresh(warehouse, raw_customers, raw_loans, run_ts)
