"""Incremental payment loads and the collections mart kept current after each one.

The payment load is incremental on ingest time: a run stages raw rows whose
``loaded_at`` is strictly later than the largest ``raw_loaded_at`` already
staged (the high watermark, derived from the target, so data and mark cannot
disagree).

``load_in_batches`` replays the raw table as it grew: run i sees the rows
ingested before cut i.  ``replay_daily_payment_loads`` reports the state after a
load on every ingest day.  A load on day D sees every row ingested before D+1;
the watermark left by day D-1 is the latest eligible ``loaded_at`` before D, so
day D loads exactly the eligible rows ingested on day D, and every eligible row
is loaded on its own ingest day.  The report is therefore computed in one pass
(first ingest day per payment, running totals over the calendar) and equals
running the loads one day after another.

``refresh_collections`` keeps the ``daily_collections`` mart current with staging:
only the collection dates whose rows can change are recomputed -- the
dates of newly staged payments, of the versions they replaced, and of payments
whose staged installment changed -- and the other dates keep their stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.dates import EPOCH, utc_day, utc_instant
from loanbook.plans import analytics as A
from loanbook.plans import refresh as RF
from loanbook.plans import staging as G
from loanbook.sources import schemas as S
from loanbook.sources.months import months_of
from loanbook.sources.warehouse import Warehouse


# -------------------------------------------------------------- batch loads
def load_before(warehouse: Warehouse, raw_payments: DataFrame, raw_installments: DataFrame,
                cut: dt.datetime | str | None, run_ts=None, watermark: dt.datetime | None = None) -> DataFrame:
    """One incremental load that sees only raw payments ingested before ``cut`` (all when None)."""
    visible = raw_payments if cut is None else raw_payments.where(F.col("loaded_at") < F.lit(utc_instant(cut)))
    return G.stage_payments(warehouse, visible, raw_installments, run_ts, watermark)


def resume_payment_load(warehouse: Warehouse, raw_payments: DataFrame, raw_installments: DataFrame,
                        cut: dt.datetime | str, run_ts1=None, run_ts2=None) -> DataFrame:
    """Load the rows ingested before ``cut``, stop, then resume on the whole table.

    The second run resumes from the watermark derived from the target, so the
    staged table equals one uninterrupted load except for ``loaded_at``.
    """
    load_before(warehouse, raw_payments, raw_installments, cut, run_ts1)
    return load_before(warehouse, raw_payments, raw_installments, None, run_ts2)


# ---------------------------------------------------------- collections mart
_FIGURES = ("payment_id", "installment_id", "payment_date", "payment_amount", "is_reversed", "is_pending")


def _figures_by_date(payments: DataFrame) -> DataFrame:
    """Per date the number of payments and the sums of both halves of a 64-bit hash of their figures (NULL flags included)."""
    row = F.xxhash64(*_FIGURES, *[F.isnull(c) for c in _FIGURES])  # the hash itself skips NULLs
    halves = payments.select("payment_date", F.shiftrightunsigned(row, 32).alias("high"), row.bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"))
    return halves.groupBy("payment_date").agg(F.count(F.lit(1)).alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"))


def affected_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Collection dates whose figures differ between two versions of staged payments (NULL included).

    A payment that is new, gone or different counts on its old and its new date.  Each version is reduced to one row per
    date where it is read, so no payment is shuffled.
    """
    both = _figures_by_date(before).unionByName(_figures_by_date(after).select("payment_date", *[(-F.col(c)).alias(c) for c in ("n", "high", "low")]))
    sums = both.groupBy("payment_date").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")])
    return sums.where("n != 0 OR high != 0 OR low != 0").select("payment_date")


def changed_installments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Installment ids whose staged due date changed, appeared or disappeared between two versions."""
    b = before.select("installment_id", F.col("due_date").alias("_before"))
    a = after.select("installment_id", F.col("due_date").alias("_after"))
    both = b.join(a, "installment_id", "full_outer")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select("installment_id")


def on_dates(col: str, dates: list) -> Column:
    """Filter for ``col`` in ``dates`` (a NULL in ``dates`` selects NULL dates).

    Plain ``IN`` / ``IS NULL`` so that the filter reaches the Parquet scan;
    it is NULL, not FALSE, for other NULL dates, so negate it with ``off_dates``.
    The list is one SQL text: as separate column objects, a few years of days take seconds to build.
    """
    known = ", ".join(f"DATE'{d.isoformat()}'" for d in dates if d is not None)
    match = F.expr(f"`{col}` IN ({known})") if known else F.lit(False)
    return match | F.col(col).isNull() if None in dates else match


def off_dates(col: str, dates: list) -> Column:
    """Filter for ``col`` not in ``dates``, keeping NULL dates unless ``dates`` holds a NULL."""
    return ~F.coalesce(on_dates(col, dates), F.lit(False))


#: A mart's date column carries, under this name, the folders of the staging versions it was built from.
BUILT_FROM = "built_from"


def _dates_to_refresh(warehouse: Warehouse, sources: dict[str, str]) -> list | None:
    """Dates on which the mart lags behind current staging; None if it must be built anew."""
    if not warehouse.exists(A.ANALYTICS, "daily_collections"):
        return None
    known = warehouse.read(A.ANALYTICS, "daily_collections").schema["collection_date"].metadata.get(BUILT_FROM)
    if known is None:
        return None
    if known == sources:
        return []
    try:
        old, new = (warehouse.folders_of(version["payments"]) for version in (known, sources))
        # Months whose folder is the same in both versions hold the same payments.
        changed = [m for m in old.keys() | new.keys() if old.get(m) != new.get(m)]
        before, after = (warehouse.read_folders([f[m] for m in changed if m in f], S.STG_PAYMENTS) for f in (old, new))
        dates = affected_dates(before, after)
        if known["installments"] != sources["installments"]:
            moved = changed_installments(warehouse.spark.read.parquet(known["installments"]), warehouse.read(G.STAGING, "installments"))
            paid = warehouse.read(G.STAGING, "payments").join(moved, "installment_id", "left_semi")
            dates = dates.union(paid.select("payment_date")).distinct()
        return [r[0] for r in dates.collect()]
    except AnalysisException:  # files of that version have been removed since
        return None


def refresh_collections(warehouse: Warehouse) -> DataFrame:
    """Bring ``daily_collections`` up to date with current staging, recomputing only affected dates.

    The mart carries the folders of the staging versions it was built from, committed together with
    its rows.  The affected dates follow from what changed since, whoever changed it: loads that
    stopped before their refresh, restaged installments and replayed stream batches are all caught up with.

    Staged payments are kept by month, and only months that were written since are compared.  The
    dates are collected (at most one per calendar day, so their number is bounded by the calendar,
    not by the data); payments are read from the folders of their months alone.
    """
    installments = warehouse.read(G.STAGING, "installments")
    sources = {name: warehouse.current(G.STAGING, name)[1] for name in ("payments", "installments")}
    dates = _dates_to_refresh(warehouse, sources)
    if dates is None:
        mart = A.daily_collections(warehouse.spark, warehouse.read(G.STAGING, "payments"), installments)
    elif dates:
        payments = warehouse.read(G.STAGING, "payments", months_of(dates))
        fresh = A.daily_collections(warehouse.spark, payments.where(on_dates("payment_date", dates)), installments)
        stored = warehouse.read(A.ANALYTICS, "daily_collections")
        mart = stored.where(off_dates("collection_date", dates)).unionByName(fresh)
    else:
        return warehouse.read(A.ANALYTICS, "daily_collections")
    marked = F.col("collection_date").alias("collection_date", metadata={BUILT_FROM: sources})
    warehouse.commit(A.ANALYTICS, "daily_collections", mart.select(marked, *mart.columns[1:]))
    return warehouse.read(A.ANALYTICS, "daily_collections")


def load_and_refresh(warehouse: Warehouse, raw_payments: DataFrame, raw_installments: DataFrame,
                     cut: dt.datetime | str | None = None, run_ts=None,
                     alongside: Callable[[], object] | None = None) -> DataFrame:
    """One incremental payment load followed by the refresh of the dates it touched.

    ``alongside`` is an independent step (such as staging the installments the
    refresh reads) submitted as a concurrent Spark job with the load.
    """
    def load() -> DataFrame:
        return load_before(warehouse, raw_payments, raw_installments, cut, run_ts, G.current_watermark(warehouse))

    RF.run_concurrently(load, *([alongside] if alongside else []))
    return refresh_collections(warehouse)


def load_in_batches(warehouse: Warehouse, raw_payments: DataFrame, raw_installments: DataFrame,
                    cuts: Sequence[dt.datetime | str], run_ts=None,
                    alongside_first: Callable[[], object] | None = None) -> DataFrame:
    """Load payments in ingest order, one run per cut and a last run on everything,
    maintaining the collections mart incrementally after each run.

    ``alongside_first`` runs concurrently with the first load, before its refresh.
    """
    mart = None
    for i, cut in enumerate([*cuts, None]):
        mart = load_and_refresh(warehouse, raw_payments, raw_installments, cut, run_ts,
                                alongside_first if i == 0 else None)
    return mart


# ------------------------------------------------------------- daily replay
def replay_daily_payment_loads(raw_payments: DataFrame, raw_installments: DataFrame) -> DataFrame:
    """State of staged payments after a load on every UTC ingest day, days without arrivals included.

    One row per day from the first to the last day holding a ``loaded_at``:
    the watermark after the day's run (epoch while nothing is staged), the
    payments staged so far, the ids first staged that day and the staged ids
    replaced that day.  A NULL payment_id among eligible rows fails, as the load would.
    """
    G.assert_payment_keys(raw_payments, raw_installments, EPOCH)
    eligible = G.eligible_payments(raw_payments, raw_installments, EPOCH)
    per_day = (eligible.groupBy("payment_id", utc_day("loaded_at").alias("load_day"))
               .agg(F.max("loaded_at").alias("last_loaded_at")))
    first_day = F.min("load_day").over(Window.partitionBy("payment_id"))
    flagged = per_day.withColumn("is_new", F.col("load_day") == first_day)
    daily = flagged.groupBy("load_day").agg(
        F.count_if(F.col("is_new")).alias("new_count"),
        F.count_if(~F.col("is_new")).alias("updated_count"),
        F.max("last_loaded_at").alias("day_watermark"),
    )
    span = raw_payments.where(F.col("loaded_at").isNotNull()).agg(
        F.min(utc_day("loaded_at")).alias("first_day"), F.max(utc_day("loaded_at")).alias("last_day"))
    calendar = span.where(F.col("first_day").isNotNull()).select(
        F.explode(F.sequence("first_day", "last_day")).alias("load_day"))
    # One row per calendar day: the running window below is over days, not payments.
    running = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(daily, "load_day", "left").select(
        "load_day",
        F.coalesce("new_count", F.lit(0)).alias("new_count"),
        F.coalesce("updated_count", F.lit(0)).alias("updated_count"),
        "day_watermark",
    )
    return filled.select(
        "load_day",
        F.coalesce(F.max("day_watermark").over(running), F.lit(EPOCH)).alias("high_watermark"),
        F.sum("new_count").over(running).cast("bigint").alias("staged_count"),
        F.col("new_count").cast("bigint"),
        F.col("updated_count").cast("bigint"),
    )


def replay_by_loading(spark: SparkSession, warehouse: Warehouse, raw_payments: DataFrame,
                      raw_installments: DataFrame, days: Sequence[dt.date]) -> list[tuple]:
    """Run the incremental load once per given day and record the state after each run.

    The literal form of ``replay_daily_payment_loads`` (one full load per day);
    meant to check the one-pass report on short spans.
    """
    out = []
    for day in days:
        before = warehouse.read(G.STAGING, "payments") if warehouse.exists(G.STAGING, "payments") else None
        mark = G.current_watermark(warehouse)
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        after = load_before(warehouse, raw_payments, raw_installments, end)
        batch = after.where(F.col("raw_loaded_at") > F.lit(mark))
        new = batch.join(before.select("payment_id"), "payment_id", "left_anti").count() if before else batch.count()
        updated = batch.count() - new
        watermark = G.high_watermark(after).first()[0]
        out.append((day, watermark, after.count(), new, updated))
    return out
