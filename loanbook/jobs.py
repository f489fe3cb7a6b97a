"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the landing folder holding ``customers.parquet``,
``loans.parquet``, ``installments.parquet`` and ``payments.parquet``.  Jobs that
write tables do so in a warehouse: pass one, or a fresh one is made below the
cluster's shared folder (``spark.checkpoint.dir``), so every run starts from an
empty staging layer.  Read-only reports stage the raw data lazily in the same
plan instead of writing it.

Parameters shared by many jobs:

* ``as_of`` -- the reporting date (default: today);
* ``run_ts`` -- the audit timestamp written to ``loaded_at`` (default: now).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions import dates as D
from loanbook.plans import allocation as AL
from loanbook.plans import analytics as A
from loanbook.plans import arrears as AR
from loanbook.plans import disbursements as DB
from loanbook.plans import drift as DR
from loanbook.plans import early_warning as EW
from loanbook.plans import exposure as E
from loanbook.plans import incremental as I
from loanbook.plans import refresh as RF
from loanbook.plans import profiles as P
from loanbook.plans import quality as Q
from loanbook.plans import reports as R
from loanbook.plans import risk as RK
from loanbook.plans import schedules as SC
from loanbook.plans import snapshots as SN
from loanbook.plans import staging as G
from loanbook.sources.raw import RawTables, read_raw
from loanbook.sources.warehouse import Warehouse, shared_root


@dataclass(frozen=True)
class Staged:
    """The four staging tables as DataFrames (written or lazily derived)."""

    customers: DataFrame
    loans: DataFrame
    installments: DataFrame
    payments: DataFrame


class StagedView:
    """Staging as a first full load would produce it, derived lazily from the raw files.

    Equal to upserting every entity into an empty staging layer; nothing is
    written.  Staged payments are checked when first used: a NULL payment_id
    among eligible payments fails there, as it fails the load, while reports
    that never read payments are unaffected.
    """

    def __init__(self, spark: SparkSession, source_dir: str, run_ts=None) -> None:
        self._raw = RawTables.read(spark, source_dir)
        self._run_ts = run_ts
        self.customers = G.clean_customers(self._raw.customers, run_ts)
        self.loans = G.clean_loans(self._raw.loans, run_ts)
        self.installments = G.clean_installments(self._raw.installments, self._raw.loans, run_ts)

    @cached_property
    def payments(self) -> DataFrame:
        G.assert_payment_keys(self._raw.payments, self._raw.installments)
        return G.clean_payments(G.eligible_payments(self._raw.payments, self._raw.installments), self._run_ts)


def staged_view(spark: SparkSession, source_dir: str, run_ts=None) -> StagedView:
    """The four staging tables derived lazily from the landing folder (see ``StagedView``)."""
    return StagedView(spark, source_dir, run_ts)


def _warehouse(spark: SparkSession, warehouse: Warehouse | None, purpose: str) -> Warehouse:
    return warehouse if warehouse is not None else Warehouse.fresh(spark, purpose)


def stage_all(warehouse: Warehouse, raw: RawTables, run_ts=None) -> Staged:
    """Upsert the four staging tables (concurrently) and return them as written."""
    RF.stage_everything(warehouse, raw, run_ts)
    return Staged(**{name: warehouse.read(G.STAGING, name)
                     for name in ("customers", "loans", "installments", "payments")})


# -------------------------------------------------------------------- staging
def stage_customers(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Clean, deduplicate and flag raw customers and upsert them into ``staging.customers``."""
    wh = _warehouse(spark, warehouse, "stage-customers")
    return G.stage_customers(wh, RawTables.read(spark, source_dir).customers, run_ts)


def stage_loans(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Clean, deduplicate and flag raw loans and upsert them into ``staging.loans``."""
    wh = _warehouse(spark, warehouse, "stage-loans")
    return G.stage_loans(wh, RawTables.read(spark, source_dir).loans, run_ts)


def stage_installments(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Admit raw installments that fit a raw loan, deduplicate, flag and upsert them."""
    wh = _warehouse(spark, warehouse, "stage-installments")
    raw = RawTables.read(spark, source_dir)
    return G.stage_installments(wh, raw.installments, raw.loans, run_ts)


def stage_payments(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Load raw payments newer than the staged watermark into ``staging.payments``."""
    wh = _warehouse(spark, warehouse, "stage-payments")
    raw = RawTables.read(spark, source_dir)
    return G.stage_payments(wh, raw.payments, raw.installments, run_ts)


def payment_watermark(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """The high watermark the next incremental payment load resumes from, after a load."""
    staged = stage_payments(spark, source_dir, run_ts, warehouse)
    return G.high_watermark(staged)


# ---------------------------------------------------------------------- marts
def daily_disbursements(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Stage customers and loans, then rebuild the ``analytics.daily_disbursements`` mart."""
    wh = _warehouse(spark, warehouse, "daily-disbursements")
    raw = RawTables.read(spark, source_dir)
    RF.run_concurrently(lambda: G.stage_customers(wh, raw.customers, run_ts),
                        lambda: G.stage_loans(wh, raw.loans, run_ts))
    t = A.staging_names(wh)
    wh.commit(A.ANALYTICS, "daily_disbursements", spark.sql(A.daily_disbursements_sql(t["loans"], t["customers"])))
    return wh.read(A.ANALYTICS, "daily_disbursements")


def daily_collections(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Stage installments and payments, then rebuild the ``analytics.daily_collections`` mart."""
    wh = _warehouse(spark, warehouse, "daily-collections")
    raw = RawTables.read(spark, source_dir)
    RF.run_concurrently(lambda: G.stage_installments(wh, raw.installments, raw.loans, run_ts),
                        lambda: G.stage_payments(wh, raw.payments, raw.installments, run_ts))
    t = A.staging_names(wh)
    wh.commit(A.ANALYTICS, "daily_collections", spark.sql(A.daily_collections_sql(t["payments"], t["installments"])))
    return wh.read(A.ANALYTICS, "daily_collections")


# ------------------------------------------------------------ loan reports
def paid_per_installment(spark: SparkSession, source_dir: str):
    """Total settled payments per installment id."""
    s = staged_view(spark, source_dir)
    return A.paid_per_installment(spark, s.payments)


def installment_balances(spark: SparkSession, source_dir: str):
    """Paid amount and remaining balance per staged installment."""
    s = staged_view(spark, source_dir)
    return A.installment_balances(spark, s.installments, s.payments)


def loan_delinquency(spark: SparkSession, source_dir: str, as_of=None):
    """Portfolio state, days overdue and outstanding per valid open loan of a valid customer."""
    s = staged_view(spark, source_dir)
    return A.loan_delinquency(spark, s.loans, s.customers, s.installments, s.payments, as_of)


def loan_arrears(spark: SparkSession, source_dir: str, as_of=None):
    """Late count, days overdue, outstanding and recovered per valid open loan in arrears."""
    s = staged_view(spark, source_dir)
    return A.loan_arrears(spark, s.loans, s.customers, s.installments, s.payments, as_of)


def top_delinquent_by_segment(spark: SparkSession, source_dir: str, as_of=None, k: int = A.DEFAULT_TOP_K):
    """The k most delinquent loans within each customer segment."""
    s = staged_view(spark, source_dir)
    return A.top_delinquent_by_segment(spark, s.loans, s.customers, s.installments, s.payments, as_of, k)


def _published(spark, source_dir, view: str, as_of, run_ts, warehouse) -> DataFrame:
    wh = _warehouse(spark, warehouse, view.replace("_", "-"))
    stage_all(wh, RawTables.read(spark, source_dir), run_ts)
    names = A.publish_views(wh, as_of)
    return spark.table(names[view])


def cohort_portfolio(spark: SparkSession, source_dir: str, as_of=None, run_ts=None,
                     warehouse: Warehouse | None = None):
    """Stage everything and publish the ``analytics.cohort_portfolio`` view; returns the view."""
    return _published(spark, source_dir, "cohort_portfolio", as_of, run_ts, warehouse)


def top_delinquent_loans(spark: SparkSession, source_dir: str, as_of=None, run_ts=None,
                         warehouse: Warehouse | None = None):
    """Stage everything and publish the ``analytics.top_delinquent_loans`` view; returns the view."""
    return _published(spark, source_dir, "top_delinquent_loans", as_of, run_ts, warehouse)


# ------------------------------------------------------------- data quality
def _materialized(spark: SparkSession, source_dir: str, run_ts, warehouse: Warehouse | None, purpose: str) -> Staged:
    """Write the staging layer, so the many branches of a quality run scan Parquet, not raw rows."""
    return stage_all(_warehouse(spark, warehouse, purpose), RawTables.read(spark, source_dir), run_ts)


def customers_suite(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """The eight rules of the customers suite over staged customers."""
    wh = _warehouse(spark, warehouse, "customers-suite")
    return Q.customers_suite(G.stage_customers(wh, RawTables.read(spark, source_dir).customers, run_ts))


def loans_suite(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """The eleven rules of the loans suite over staged loans."""
    wh = _warehouse(spark, warehouse, "loans-suite")
    return Q.loans_suite(G.stage_loans(wh, RawTables.read(spark, source_dir).loans, run_ts))


def installments_suite(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """The ten rules of the installments suite over staged installments."""
    wh = _warehouse(spark, warehouse, "installments-suite")
    raw = RawTables.read(spark, source_dir)
    return Q.installments_suite(G.stage_installments(wh, raw.installments, raw.loans, run_ts))


def payments_suite(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """The eight rules of the payments suite over staged payments."""
    wh = _warehouse(spark, warehouse, "payments-suite")
    raw = RawTables.read(spark, source_dir)
    return Q.payments_suite(G.stage_payments(wh, raw.payments, raw.installments, run_ts))


def referential_integrity(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Staged child rows whose parent is missing, as three report rows."""
    s = _materialized(spark, source_dir, run_ts, warehouse, "referential-integrity")
    return Q.referential_integrity(s.loans, s.installments, s.payments)


def temporal_consistency(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Staged payments dated before the origination of the loan they name, as one report row."""
    s = _materialized(spark, source_dir, run_ts, warehouse, "temporal-consistency")
    return Q.temporal_consistency(s.payments, s.loans)


def orphan_rows(spark: SparkSession, source_dir: str):
    """Every staged child row behind the three referential-integrity checks."""
    s = staged_view(spark, source_dir)
    return Q.orphan_rows(s.loans, s.installments, s.payments)


def payments_before_origination(spark: SparkSession, source_dir: str):
    """Every staged payment dated before the origination of the loan it names."""
    s = staged_view(spark, source_dir)
    return Q.payments_before_origination(s.payments, s.loans)


QUALITY = "quality"
_log = logging.getLogger(__name__)


def _staged_or_error(load: Callable[[], DataFrame]) -> Callable[[], Callable[[], DataFrame]]:
    """Run a load; return a suite input that yields its table or raises its error when the suite runs."""
    def run() -> Callable[[], DataFrame]:
        try:
            table = load()
        except Exception as error:  # the suite that needs this table reports the failure
            reason = error  # Python forgets ``error`` after this block

            def failed() -> DataFrame:
                raise reason
            return failed
        return lambda: table
    return run


def quality_report(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None,
                   causes: dict[str, str] | None = None):
    """Stage everything, run all 41 checks and write the ``quality.report`` table; returns it.

    Each table is staged on its own: when one cannot be staged, the suites
    that need it report a ``suite_error`` row and the others still run;
    ``causes`` receives their error messages.
    """
    wh = _warehouse(spark, warehouse, "quality-report")

    def raw(name: str) -> DataFrame:
        return read_raw(spark, source_dir, name)

    customers, loans, installments, payments = RF.run_concurrently(
        _staged_or_error(lambda: G.stage_customers(wh, raw("customers"), run_ts)),
        _staged_or_error(lambda: G.stage_loans(wh, raw("loans"), run_ts)),
        _staged_or_error(lambda: G.stage_installments(wh, raw("installments"), raw("loans"), run_ts)),
        _staged_or_error(lambda: G.stage_payments(wh, raw("payments"), raw("installments"), run_ts)),
    )
    suites = [
        ("customers", lambda: Q.customers_suite(customers())),
        ("loans", lambda: Q.loans_suite(loans())),
        ("installments", lambda: Q.installments_suite(installments())),
        ("payments", lambda: Q.payments_suite(payments())),
        ("referential_integrity", lambda: Q.referential_integrity(loans(), installments(), payments())),
        ("temporal_consistency", lambda: Q.temporal_consistency(payments(), loans())),
    ]
    wh.commit(QUALITY, "report", Q.quality_report(spark, suites, causes), Q.REPORT_SCHEMA)
    return wh.read(QUALITY, "report")


def quality_run_log(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Run the quality report and append it to the log of all runs; returns the rows of this run.

    Each failure says whether data broke a rule, staging refused the data, or the run itself broke, and why.
    The log is the append-only table ``quality_runs`` of the warehouse, by default of one below the shared folder that all runs use.
    """
    log = warehouse or Warehouse(spark, f"{shared_root(spark)}/loanbook/quality-runs", "lb_quality_runs_")
    wh = _warehouse(spark, warehouse, "quality-run-log")
    moment = D.utc_instant(run_ts or dt.datetime.now(dt.timezone.utc))
    causes: dict[str, str] = {}
    report = quality_report(spark, source_dir, moment, wh, causes)
    # One row per check: evaluated once, so that the log and the result are the same rows.
    rows = Q.run_log_rows(report, causes, D.run_timestamp(moment)).collect()
    run = spark.createDataFrame(rows, Q.RUN_LOG_SCHEMA)
    log.append_raw("quality_runs", run, Q.RUN_LOG_SCHEMA)
    return run


def quality_gate(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Pass/fail verdict over the quality report; status 1 also when the landed tables cannot be read."""
    try:
        RawTables.read(spark, source_dir)  # fails on a file that is no table, before anything is staged
        report = quality_report(spark, source_dir, run_ts, warehouse)
        return spark.createDataFrame(Q.quality_gate(report).collect(), Q.unreadable_gate(spark).schema)
    except Exception:  # unreadable input is a failed gate, not a crash
        _log.exception("the staged tables could not be read")
        return Q.unreadable_gate(spark)


# ---------------------------------------------------------------- profiles
def exact_duplicate_rows(spark: SparkSession, source_dir: str):
    """Rows, distinct rows and repeats of each raw table: how much reruns of the raw append duplicated."""
    return P.exact_duplicate_rows(RawTables.read(spark, source_dir))


def raw_key_versions(spark: SparkSession, source_dir: str):
    """Raw keys found in several rows, with their number of distinct versions: what deduplication resolves."""
    return P.raw_key_versions(RawTables.read(spark, source_dir))


def raw_null_profile(spark: SparkSession, source_dir: str):
    """NULL counts of every column of the four raw tables, to see where the landed data is incomplete."""
    return P.raw_null_profile(RawTables.read(spark, source_dir))


def status_normalization(spark: SparkSession, source_dir: str):
    """Raw status spellings with their clean form and domain membership: which spellings cleaning rescues."""
    return P.status_normalization(RawTables.read(spark, source_dir))


def city_normalization(spark: SparkSession, source_dir: str):
    """Raw city spellings with their cleaned form and row counts, to review the title-casing rule."""
    return P.city_normalization(RawTables.read(spark, source_dir).customers)


QUARANTINE = "quarantine"


def rejected_installments(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None):
    """Write raw installment rows that staging does not admit, with reasons, to ``quarantine.installments``."""
    wh = _warehouse(spark, warehouse, "rejected-installments")
    raw = RawTables.read(spark, source_dir)
    wh.commit(QUARANTINE, "installments", P.rejected_installments(raw.installments, raw.loans))
    return wh.read(QUARANTINE, "installments")


def rejected_payments(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None):
    """Write raw payment rows that a full load does not stage, with reasons, to ``quarantine.payments``."""
    wh = _warehouse(spark, warehouse, "rejected-payments")
    raw = RawTables.read(spark, source_dir)
    wh.commit(QUARANTINE, "payments", P.rejected_payments(raw.payments, raw.installments))
    return wh.read(QUARANTINE, "payments")


# ------------------------------------------------------------------ reports
def invalid_staged_rows(spark: SparkSession, source_dir: str):
    """Staged rows per validity flag: invalid rows stay in staging and only analytics hides them."""
    s = staged_view(spark, source_dir)
    return R.invalid_staged_rows(s.customers, s.loans, s.installments)


def payment_loan_mismatch(spark: SparkSession, source_dir: str):
    """Staged payments naming a different loan than the installment they pay (they still reduce its balance)."""
    s = staged_view(spark, source_dir)
    return R.payment_loan_mismatch(s.payments, s.installments)


def loans_without_customer(spark: SparkSession, source_dir: str):
    """Staged loans whose customer is missing from staging, a gap the integrity checks do not cover."""
    s = staged_view(spark, source_dir)
    return R.loans_without_customer(s.loans, s.customers)


def reversal_share_by_channel(spark: SparkSession, source_dir: str):
    """Reversed and pending staged payments per channel, to spot channels whose collections do not settle."""
    return R.reversal_share_by_channel(staged_view(spark, source_dir).payments)


def loan_payment_summary(spark: SparkSession, source_dir: str):
    """Settled payments per loan named by the payments: count, total, first and last dates."""
    return R.loan_payment_summary(staged_view(spark, source_dir).payments)


def pending_payments(spark: SparkSession, source_dir: str, as_of=None):
    """Staged payments still pending, with their age, for follow-up before they count as collected."""
    return R.pending_payments(staged_view(spark, source_dir).payments, as_of)


def _balances(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged_view(spark, source_dir)
    return A.installment_balances(spark, s.installments, s.payments)


def overpaid_installments(spark: SparkSession, source_dir: str):
    """Staged installments paid beyond their amount due; the excess is not applied elsewhere."""
    return R.overpaid_installments(_balances(spark, source_dir))


def overdue_unflagged_installments(spark: SparkSession, source_dir: str, as_of=None):
    """Past-due installments with a balance that are not marked late, which status-based delinquency misses."""
    return R.overdue_unflagged_installments(_balances(spark, source_dir), as_of)


def installment_status_summary(spark: SparkSession, source_dir: str):
    """Staged installments by due month and status: counts, amounts due and remaining balances."""
    return R.installment_status_summary(_balances(spark, source_dir))


def collections_by_channel(spark: SparkSession, source_dir: str):
    """Daily collections split by payment channel."""
    s = staged_view(spark, source_dir)
    return A.collections_by_channel(spark, s.payments, s.installments)


def disbursements_by_cohort(spark: SparkSession, source_dir: str):
    """Loans and principal disbursed per origination cohort and product."""
    s = staged_view(spark, source_dir)
    return R.disbursements_by_cohort(s.loans, s.customers)


def customer_exposure(spark: SparkSession, source_dir: str, as_of=None):
    """Open and delinquent loans, principal, outstanding and worst days overdue per valid customer."""
    return R.customer_exposure(loan_delinquency(spark, source_dir, as_of))


def approx_days_overdue_quantiles(spark: SparkSession, source_dir: str, as_of=None):
    """Approximate median and 90th percentile of days overdue of delinquent loans, by cohort."""
    return R.approx_days_overdue_quantiles(loan_delinquency(spark, source_dir, as_of))


def approx_principal_quantiles(spark: SparkSession, source_dir: str):
    """Approximate quartiles of disbursed principal per product."""
    s = staged_view(spark, source_dir)
    return R.approx_principal_quantiles(s.loans, s.customers)


def collections_vs_schedule(spark: SparkSession, source_dir: str):
    """Cash settled per month against the amounts scheduled to fall due, per product."""
    s = staged_view(spark, source_dir)
    return R.collections_vs_schedule(s.loans, s.installments, s.payments)


def approx_paying_loans_daily(spark: SparkSession, source_dir: str):
    """Settled payments and approximate distinct paying loans per day."""
    return R.approx_paying_loans_daily(staged_view(spark, source_dir).payments)


# ------------------------------------------------------ incremental loading
DEFAULT_RESUME_CUT = "2024-01-01T00:00:00+00:00"
# Ingest-time cuts of the default backfill: one load per cut, then one on everything.
DEFAULT_BACKFILL_CUTS = ("2023-01-01T00:00:00+00:00", "2024-01-01T00:00:00+00:00", "2025-01-01T00:00:00+00:00")


def resume_payment_load(spark: SparkSession, source_dir: str, cut: str = DEFAULT_RESUME_CUT, run_ts1=None,
                        run_ts2=None, warehouse: Warehouse | None = None):
    """Load payments ingested before ``cut``, stop, resume on the whole table; returns staged payments."""
    wh = _warehouse(spark, warehouse, "resume-payment-load")
    raw = RawTables.read(spark, source_dir)
    return I.resume_payment_load(wh, raw.payments, raw.installments, cut, run_ts1, run_ts2)


def replay_daily_payment_loads(spark: SparkSession, source_dir: str):
    """State of staged payments after an incremental load on every ingest day."""
    raw = RawTables.read(spark, source_dir)
    return I.replay_daily_payment_loads(raw.payments, raw.installments)


def incremental_daily_collections(spark: SparkSession, source_dir: str, cuts=DEFAULT_BACKFILL_CUTS,
                                  run_ts=None, warehouse: Warehouse | None = None):
    """Load payments in ingest-ordered batches, refreshing only the affected dates of the collections mart."""
    wh = _warehouse(spark, warehouse, "incremental-collections")
    raw = RawTables.read(spark, source_dir)
    def stage_installments_first() -> DataFrame:
        # The refreshes read staged installments; the first payment load itself does not.
        return G.stage_installments(wh, raw.installments, raw.loans, run_ts)

    return I.load_in_batches(wh, raw.payments, raw.installments, cuts, run_ts,
                             alongside_first=stage_installments_first)


# Dates of the default backfill of customers and loans.
DEFAULT_DISBURSEMENT_CUTS = ("2022-01-01", "2024-01-01", "2025-01-01")


def incremental_daily_disbursements(spark: SparkSession, source_dir: str, cuts=DEFAULT_DISBURSEMENT_CUTS, run_ts=None,
                                    warehouse: Warehouse | None = None):
    """Load customers and loans in batches, refreshing only the affected dates of the disbursements mart."""
    wh = _warehouse(spark, warehouse, "incremental-disbursements")
    raw = RawTables.read(spark, source_dir)
    return DB.load_in_batches(wh, raw.customers, raw.loans, cuts, run_ts)


# ------------------------------------------------------------- whole job
def ingest_raw_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None):
    """Append the landed files to the raw layer with their declared schemas; raw row counts."""
    wh = _warehouse(spark, warehouse, "ingest-raw")
    return RF.ingest_raw(wh, RawTables.read(spark, source_dir))


def refresh_portfolio(spark: SparkSession, source_dir: str, as_of=None, run_ts=None,
                      warehouse: Warehouse | None = None):
    """Raw to staging to analytics in dependency order; row counts of the eight produced objects."""
    wh = _warehouse(spark, warehouse, "refresh-portfolio")
    return RF.refresh_portfolio(wh, RawTables.read(spark, source_dir), as_of, run_ts)


# ------------------------------------------------------------ risk and schedules
def default_risk_scores(spark: SparkSession, source_dir: str, folds: int = RK.FOLDS):
    """Out-of-sample default scores per valid loan from origination-time features."""
    s = staged_view(spark, source_dir)
    return RK.default_risk_scores(s.loans, s.customers, folds)


def amortization_schedule(spark: SparkSession, source_dir: str):
    """Theoretical constant-payment schedule per valid loan, beside the staged installments."""
    s = staged_view(spark, source_dir)
    return SC.amortization_schedule(s.loans, s.installments)


def arrears_ageing_buckets(spark: SparkSession, source_dir: str, as_of=None):
    """Open loans of valid customers per days-past-due bucket, with outstanding and past-due balance."""
    s = staged_view(spark, source_dir)
    balances = A.installment_balances(spark, s.installments, s.payments)
    delinquency = A.loan_delinquency(spark, s.loans, s.customers, s.installments, s.payments, as_of)
    return SC.arrears_ageing_buckets(delinquency, balances, as_of)


# ------------------------------------------------------- allocation and exposure
def payment_allocation(spark: SparkSession, source_dir: str):
    """Settled payments split into interest, principal and excess, interest first."""
    s = staged_view(spark, source_dir)
    return AL.payment_allocation(s.installments, s.payments)


def outstanding_by_component(spark: SparkSession, source_dir: str):
    """Outstanding balance of every open loan split into principal and interest, as accounting needs it."""
    s = staged_view(spark, source_dir)
    delinquency = A.loan_delinquency(spark, s.loans, s.customers, s.installments, s.payments)
    return AL.outstanding_by_component(delinquency, s.installments, s.payments)


def reapply_loan_cash(spark: SparkSession, source_dir: str):
    """All cash of each loan applied to its installments oldest first, to find the ones really unpaid."""
    s = staged_view(spark, source_dir)
    return AL.reapply_loan_cash(s.installments, s.payments)


def loan_realized_yield(spark: SparkSession, source_dir: str):
    """Yearly return earned on each closed or defaulted loan, to set against its contractual rate."""
    s = staged_view(spark, source_dir)
    return AL.loan_realized_yield(s.loans, s.installments, s.payments)


def concentration_by_customer(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None):
    """Share of the open book held by each customer and city, to watch single-name exposure."""
    wh = _warehouse(spark, warehouse, "concentration")
    wh.commit(A.ANALYTICS, "exposure_totals", E.exposure_totals(loan_delinquency(spark, source_dir)))
    return E.concentration(wh.read(A.ANALYTICS, "exposure_totals"))


def collections_restatement(spark: SparkSession, source_dir: str):
    """How the collections reported for each month changed afterwards, to reconcile closed months."""
    raw = RawTables.read(spark, source_dir)
    G.assert_payment_keys(raw.payments, raw.installments)
    return E.collections_restatement(G.eligible_payments(raw.payments, raw.installments), G.clean_installments(raw.installments, raw.loans))


# ------------------------------------------------------------ monthly snapshots
def stage_loan_snapshots(spark: SparkSession, source_dir: str, run_ts=None, warehouse: Warehouse | None = None):
    """Clean, deduplicate and bucket monthly loan snapshots and upsert them into ``staging.loan_snapshots``."""
    wh = _warehouse(spark, warehouse, "stage-loan-snapshots")
    return SN.stage_loan_snapshots(wh, read_raw(spark, source_dir, "loan_snapshots"), run_ts)


def roll_rates(spark: SparkSession, source_dir: str):
    """Month-over-month moves of loans between days-past-due buckets, by number and balance."""
    return SN.roll_rates(SN.clean_snapshots(read_raw(spark, source_dir, "loan_snapshots")))


def vintage_default_curves(spark: SparkSession, source_dir: str):
    """Share of each origination cohort ever in default by months on book, to compare cohorts at equal age."""
    loans = G.clean_loans(read_raw(spark, source_dir, "loans"))
    return SN.vintage_default_curves(loans, SN.clean_snapshots(read_raw(spark, source_dir, "loan_snapshots")))


def early_warning_scores(spark: SparkSession, source_dir: str, score_month: str = "2025-06"):
    """Risk of each performing loan to fall more than 60 days behind within three months, for collectors to call first."""
    loans = G.clean_loans(read_raw(spark, source_dir, "loans"))
    return EW.early_warning_scores(SN.clean_snapshots(read_raw(spark, source_dir, "loan_snapshots")), loans, score_month)


def collections_by_arrears_bucket(spark: SparkSession, source_dir: str):
    """Monthly collections by how far behind the loan was when it paid, to see what each stage of arrears brings in."""
    s = staged_view(spark, source_dir)
    return AR.collections_by_arrears_bucket(s.payments, s.installments, SN.clean_snapshots(read_raw(spark, source_dir, "loan_snapshots")))


def survival_to_default(spark: SparkSession, source_dir: str):
    """Probability that a loan of each product stays out of default up to each age, with running loans counted while observed."""
    loans = G.clean_loans(read_raw(spark, source_dir, "loans"))
    return AR.survival_to_default(loans, SN.clean_snapshots(read_raw(spark, source_dir, "loan_snapshots")))


def projected_arrears(spark: SparkSession, source_dir: str):
    """Share of each month's open loans expected to be over 90 days behind within a year, beside what happened."""
    return AR.projected_arrears(SN.clean_snapshots(read_raw(spark, source_dir, "loan_snapshots")))


def payment_amount_drift(spark: SparkSession, source_dir: str):
    """Ingest days whose payment amounts differ from recent history, which fixed limits miss."""
    return DR.payment_amount_drift(staged_view(spark, source_dir).payments)
