"""Analytics over the staging tables: two marts, two views and the datasets below them.

Each dataset is written once, as Spark SQL over named inputs.  The same text
serves two purposes:

* the DataFrame functions (``daily_collections(spark, payments=..., ...)``)
  bind staged DataFrames to the names through ``spark.sql(text, name=df)``;
* ``publish_views`` binds the names to catalog tables, so a view re-reads the
  current staging tables on every query.

Notes on the plans:

* settled payments are pre-aggregated per (installment, day) or per
  installment before they meet the installments, so the join sees far fewer
  rows than the payments table and a hot installment is already reduced by
  the partial aggregate;
* installment figures are rolled up to one row per loan before they meet loans
  and customers, so loan and customer columns never travel at installment grain;
* the top-ten view limits first and ranks only the ten survivors; ranking
  every row would move them all to one task.

Business rules worth knowing:

* a payment is settled unless its status is exactly ``REVERSED`` or ``PENDING``;
  a NULL status is not settled, an unknown or lower-case one is;
* payments are applied by ``installment_id`` alone, and a balance is floored at
  zero without carrying overpayment to other installments;
* delinquency comes from statuses, not dates: a loan is delinquent when it is in
  ``DEFAULT`` or has a ``LATE`` installment, and only ``LATE`` installments add
  days overdue (negative when they are due after ``as_of``);
* ``cohort_portfolio`` groups by the portfolio state, so its delinquency rate is
  always 100.00 for delinquent rows and 0.00 for current ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources.warehouse import Warehouse

DEFAULT_TOP_K = 10


# ---------------------------------------------------------------- SQL pieces
def as_of_sql(as_of: dt.date | str | None) -> str:
    """A SQL date expression: a fixed date literal, or ``current_date()`` when None."""
    if as_of is None:
        return "current_date()"
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return f"DATE'{as_of.isoformat()}'"


def round_ratio_sql(num: str, den: str, places: int = 2, scale: int = 1,
                    operand_type: str = "DECIMAL(20,2)") -> str:
    """SQL for ``num / den * scale`` rounded half away from zero, as DOUBLE; NULL on a zero denominator.

    Exact: the rounded value in units of ``10**-places`` comes from SQL's
    integral division ``div`` rather than from a decimal quotient of fixed scale.
    """
    n = f"CAST({num} AS {operand_type})"
    d = f"CAST({den} AS {operand_type})"
    factor = scale * 10 ** places
    units = f"((ABS({n}) * {2 * factor} + ABS({d})) div (ABS({d}) * 2))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{units} ELSE {units} END)"
    return f"(CASE WHEN {d} = 0 THEN CAST(NULL AS DOUBLE) ELSE CAST({signed} AS DOUBLE) / {10 ** places} END)"


def settled(payments: str) -> str:
    """Payments that are neither reversed nor pending (a NULL flag is neither)."""
    return f"(SELECT * FROM {payments} WHERE NOT is_reversed AND NOT is_pending)"


# ------------------------------------------------------------------- marts
def daily_disbursements_sql(loans: str, customers: str) -> str:
    return f"""
SELECT l.origination_date AS disbursement_date,
       c.city,
       c.segment,
       l.product_type,
       COUNT(*) AS loan_count,
       CAST(SUM(l.principal_amount) AS DECIMAL(38,2)) AS total_disbursed,
       CAST(SUM(l.principal_amount) / COUNT(*) AS DECIMAL(38,6)) AS avg_disbursed,
       MIN(l.principal_amount) AS min_disbursed,
       MAX(l.principal_amount) AS max_disbursed
FROM {loans} l
JOIN {customers} c ON l.customer_id = c.customer_id
WHERE l.is_valid AND c.is_valid
GROUP BY l.origination_date, c.city, c.segment, l.product_type
"""


def _collections_by(payments: str, installments: str, extra_key: str | None) -> str:
    """Settled payments of staged installments per payment day (and ``extra_key``).

    Payments are first summed per (installment, day[, key]) so the join moves
    one row per group instead of one per payment.  Ids start alike and sort slowly,
    so the join sorts them by their hash first.
    """
    key = f", {extra_key}" if extra_key else ""
    outer_key = f", p.{extra_key}" if extra_key else ""
    return f"""
SELECT p.payment_date{outer_key},
       p.n, p.amount,
       p.payment_date > i.due_date AS is_late,
       p.payment_date <= i.due_date AS is_on_time
FROM (SELECT installment_id, payment_date{key},
             COUNT(*) AS n, SUM(payment_amount) AS amount
      FROM {settled(payments)} s
      GROUP BY installment_id, payment_date{key}) p
JOIN {installments} i ON xxhash64(p.installment_id) = xxhash64(i.installment_id) AND p.installment_id = i.installment_id
"""


def daily_collections_sql(payments: str, installments: str) -> str:
    late = "CAST(COALESCE(SUM(CASE WHEN is_late THEN amount END), 0) AS DECIMAL(38,2))"
    total = "CAST(SUM(amount) AS DECIMAL(38,2))"
    return f"""
SELECT payment_date AS collection_date,
       CAST(SUM(n) AS BIGINT) AS payment_count,
       {total} AS total_collected,
       CAST(COALESCE(SUM(CASE WHEN is_on_time THEN amount END), 0) AS DECIMAL(38,2)) AS on_time_collected,
       {late} AS late_collected,
       {round_ratio_sql(late, total, places=2, scale=100)} AS late_pct,
       CAST(COALESCE(SUM(CASE WHEN is_late THEN n END), 0) AS BIGINT) AS late_payment_count
FROM ({_collections_by(payments, installments, None)}) g
GROUP BY payment_date
"""


def collections_by_channel_sql(payments: str, installments: str) -> str:
    return f"""
SELECT payment_date AS collection_date,
       payment_channel,
       CAST(SUM(n) AS BIGINT) AS payment_count,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_collected,
       CAST(COALESCE(SUM(CASE WHEN is_late THEN amount END), 0) AS DECIMAL(38,2)) AS late_collected
FROM ({_collections_by(payments, installments, "payment_channel")}) g
GROUP BY payment_date, payment_channel
"""


# ----------------------------------------------------- installment balances
def paid_per_installment_sql(payments: str) -> str:
    return f"""
SELECT installment_id, CAST(SUM(payment_amount) AS DECIMAL(38,2)) AS total_paid
FROM {settled(payments)} s
GROUP BY installment_id
"""


def installment_balances_sql(installments: str, payments: str) -> str:
    paid = "CAST(COALESCE(p.total_paid, 0) AS DECIMAL(38,2))"
    return f"""
SELECT i.installment_id,
       i.loan_id,
       i.due_date,
       i.installment_status,
       i.total_due,
       {paid} AS total_paid,
       CAST(CASE WHEN i.total_due IS NOT NULL THEN GREATEST(i.total_due - {paid}, 0) END AS DECIMAL(38,2)) AS balance
FROM {installments} i
LEFT JOIN ({paid_per_installment_sql(payments)}) p ON i.installment_id = p.installment_id
"""


def loan_installment_summary_sql(installments: str, payments: str, as_of: str) -> str:
    """One row per loan with staged installments: the figures the loan reports share.

    ``outstanding`` sums the balances of ``LATE``, ``DUE`` and ``PARTIAL``
    installments and ``recovered`` the scheduled totals of ``PAID`` ones; NULL
    terms are skipped, so a sum is NULL only when every term is NULL.  Payments of
    other installments cannot change a figure, so they are left out before they are summed.
    """
    owed = (f"(SELECT p.* FROM {payments} p LEFT SEMI JOIN {installments} o"
            " ON p.installment_id = o.installment_id AND o.installment_status IN ('LATE', 'DUE', 'PARTIAL'))")
    return f"""
SELECT loan_id,
       COUNT(*) AS installment_count,
       COUNT_IF(installment_status = 'LATE') AS late_installments,
       CAST(MAX(CASE WHEN installment_status = 'LATE' THEN DATEDIFF({as_of}, due_date) ELSE 0 END) AS BIGINT)
           AS days_overdue,
       CAST(SUM(CASE WHEN installment_status IN ('LATE', 'DUE', 'PARTIAL') THEN balance ELSE 0 END)
            AS DECIMAL(38,2)) AS outstanding,
       CAST(SUM(CASE WHEN installment_status = 'PAID' THEN total_due ELSE 0 END) AS DECIMAL(38,2)) AS recovered
FROM ({installment_balances_sql(installments, owed)}) b
GROUP BY loan_id
"""


# ------------------------------------------------------------- loan reports
def loan_delinquency_sql(loans: str, customers: str, installments: str, payments: str, as_of: str) -> str:
    """Valid open loans of valid customers; a loan without installments has 0 days and 0 outstanding."""
    return f"""
SELECT l.loan_id,
       l.customer_id,
       l.origination_date,
       l.loan_cohort,
       l.principal_amount,
       l.loan_status,
       c.segment,
       c.city,
       CASE WHEN l.loan_status = 'DEFAULT' OR COALESCE(s.late_installments, 0) > 0
            THEN 'DELINQUENT' ELSE 'CURRENT' END AS portfolio_state,
       CASE WHEN s.loan_id IS NULL THEN CAST(0 AS BIGINT) ELSE s.days_overdue END AS days_overdue,
       CASE WHEN s.loan_id IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE s.outstanding END AS outstanding
FROM {loans} l
JOIN {customers} c ON l.customer_id = c.customer_id
LEFT JOIN ({loan_installment_summary_sql(installments, payments, as_of)}) s ON l.loan_id = s.loan_id
WHERE l.is_valid AND l.loan_status <> 'CLOSED' AND c.is_valid
"""


def cohort_portfolio_sql(loans: str, customers: str, installments: str, payments: str, as_of: str) -> str:
    delinquent = "COUNT_IF(portfolio_state = 'DELINQUENT')"
    return f"""
SELECT loan_cohort AS cohort,
       segment,
       portfolio_state,
       COUNT(*) AS loan_count,
       CAST(SUM(principal_amount) AS DECIMAL(38,2)) AS total_principal,
       CAST(SUM(outstanding) AS DECIMAL(38,2)) AS total_outstanding,
       {round_ratio_sql("SUM(days_overdue)", "COUNT(*)", places=1, operand_type="DECIMAL(38,0)")}
           AS avg_days_overdue,
       MAX(days_overdue) AS max_days_overdue,
       {round_ratio_sql(delinquent, "COUNT(*)", places=2, scale=100, operand_type="DECIMAL(38,0)")}
           AS delinquency_pct
FROM ({loan_delinquency_sql(loans, customers, installments, payments, as_of)}) d
GROUP BY loan_cohort, segment, portfolio_state
"""


def loan_arrears_sql(loans: str, customers: str, installments: str, payments: str, as_of: str) -> str:
    """Valid open loans with a customer row (valid or not) and staged installments, in arrears."""
    return f"""
SELECT l.loan_id,
       l.customer_id,
       c.full_name AS customer_name,
       c.city,
       c.segment,
       l.product_type,
       l.loan_cohort AS cohort,
       l.origination_date AS disbursement_date,
       l.principal_amount,
       l.loan_status,
       s.late_installments,
       s.days_overdue,
       s.outstanding,
       s.recovered
FROM {loans} l
JOIN {customers} c ON l.customer_id = c.customer_id
JOIN ({loan_installment_summary_sql(installments, payments, as_of)}) s ON l.loan_id = s.loan_id
WHERE l.is_valid AND l.loan_status <> 'CLOSED'
  AND (l.loan_status = 'DEFAULT' OR s.late_installments > 0)
"""


_DELINQUENCY_ORDER = "days_overdue DESC, outstanding DESC NULLS LAST, loan_id ASC"


def top_delinquent_loans_sql(loans: str, customers: str, installments: str, payments: str, as_of: str,
                             k: int = DEFAULT_TOP_K) -> str:
    arrears = loan_arrears_sql(loans, customers, installments, payments, as_of)
    pct = round_ratio_sql("outstanding", "principal_amount", places=2, scale=100)
    return f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_DELINQUENCY_ORDER}) AS INT) AS ranking,
       loan_id, customer_id, customer_name, city, segment, product_type, cohort,
       disbursement_date, principal_amount, loan_status, late_installments,
       days_overdue, outstanding, recovered,
       {pct} AS outstanding_pct
FROM (SELECT * FROM ({arrears}) a ORDER BY {_DELINQUENCY_ORDER} LIMIT {int(k)}) t
ORDER BY ranking
"""


def top_delinquent_by_segment_sql(loans: str, customers: str, installments: str, payments: str, as_of: str,
                                  k: int = DEFAULT_TOP_K) -> str:
    """Top k per segment; the rank filter becomes a per-task group limit before the shuffle."""
    arrears = loan_arrears_sql(loans, customers, installments, payments, as_of)
    return f"""
SELECT segment, segment_rank, loan_id, customer_id, days_overdue, outstanding, principal_amount
FROM (SELECT a.*, CAST(ROW_NUMBER() OVER (PARTITION BY segment ORDER BY {_DELINQUENCY_ORDER}) AS INT)
             AS segment_rank
      FROM ({arrears}) a) r
WHERE segment_rank <= {int(k)}
"""


# --------------------------------------------------------- DataFrame entry
def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Evaluate one of the SQL texts above with DataFrames bound to its input names."""
    return spark.sql(text, **tables)


def _bind(text_fn, *names: str, **params):
    refs = {name: "{" + name + "}" for name in names}
    return text_fn(**refs, **params)


def daily_disbursements(spark: SparkSession, loans: DataFrame, customers: DataFrame) -> DataFrame:
    return run_sql(spark, _bind(daily_disbursements_sql, "loans", "customers"), loans=loans, customers=customers)


def daily_collections(spark: SparkSession, payments: DataFrame, installments: DataFrame) -> DataFrame:
    return run_sql(spark, _bind(daily_collections_sql, "payments", "installments"),
                   payments=payments, installments=installments)


def collections_by_channel(spark: SparkSession, payments: DataFrame, installments: DataFrame) -> DataFrame:
    return run_sql(spark, _bind(collections_by_channel_sql, "payments", "installments"),
                   payments=payments, installments=installments)


def paid_per_installment(spark: SparkSession, payments: DataFrame) -> DataFrame:
    return run_sql(spark, _bind(paid_per_installment_sql, "payments"), payments=payments)


def installment_balances(spark: SparkSession, installments: DataFrame, payments: DataFrame) -> DataFrame:
    return run_sql(spark, _bind(installment_balances_sql, "installments", "payments"),
                   installments=installments, payments=payments)


def _loan_report(text_fn, spark, loans, customers, installments, payments, as_of, **params) -> DataFrame:
    text = _bind(text_fn, "loans", "customers", "installments", "payments", as_of=as_of_sql(as_of), **params)
    return run_sql(spark, text, loans=loans, customers=customers, installments=installments, payments=payments)


def loan_delinquency(spark, loans, customers, installments, payments, as_of=None) -> DataFrame:
    return _loan_report(loan_delinquency_sql, spark, loans, customers, installments, payments, as_of)


def cohort_portfolio(spark, loans, customers, installments, payments, as_of=None) -> DataFrame:
    return _loan_report(cohort_portfolio_sql, spark, loans, customers, installments, payments, as_of)


def loan_arrears(spark, loans, customers, installments, payments, as_of=None) -> DataFrame:
    return _loan_report(loan_arrears_sql, spark, loans, customers, installments, payments, as_of)


def top_delinquent_loans(spark, loans, customers, installments, payments, as_of=None,
                         k: int = DEFAULT_TOP_K) -> DataFrame:
    return _loan_report(top_delinquent_loans_sql, spark, loans, customers, installments, payments, as_of, k=k)


def top_delinquent_by_segment(spark, loans, customers, installments, payments, as_of=None,
                              k: int = DEFAULT_TOP_K) -> DataFrame:
    return _loan_report(top_delinquent_by_segment_sql, spark, loans, customers, installments, payments, as_of,
                        k=k)


# ------------------------------------------------------- marts and views
ANALYTICS = "analytics"


def staging_names(warehouse: Warehouse) -> dict[str, str]:
    return {name: warehouse.table_name("staging", name) for name in ("loans", "customers", "installments", "payments")}


def build_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild both marts in full from current staging and return them as written."""
    spark = warehouse.spark
    t = staging_names(warehouse)
    marts = {
        "daily_disbursements": spark.sql(daily_disbursements_sql(t["loans"], t["customers"])),
        "daily_collections": spark.sql(daily_collections_sql(t["payments"], t["installments"])),
    }
    for name, df in marts.items():
        warehouse.commit(ANALYTICS, name, df)
    return {name: warehouse.read(ANALYTICS, name) for name in marts}


def publish_views(warehouse: Warehouse, as_of: dt.date | str | None = None,
                  k: int = DEFAULT_TOP_K) -> dict[str, str]:
    """Publish the cohort and top-delinquency views over the catalog's staging tables.

    With ``as_of`` None the views use the reading day's date.
    """
    t = staging_names(warehouse)
    args = (t["loans"], t["customers"], t["installments"], t["payments"], as_of_sql(as_of))
    return {
        "cohort_portfolio": warehouse.publish_view(ANALYTICS, "cohort_portfolio", cohort_portfolio_sql(*args)),
        "top_delinquent_loans": warehouse.publish_view(
            ANALYTICS, "top_delinquent_loans", top_delinquent_loans_sql(*args, k=k)),
    }
