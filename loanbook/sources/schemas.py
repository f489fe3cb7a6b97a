"""Declared schemas and value domains of the raw and staging tables.

Raw tables keep every column nullable and enforce no key: they hold the data as
landed.  Staging tables add the cleaning flags and an audit timestamp; their key
is required to be non-NULL by the staging jobs (Parquet does not enforce it).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _struct(
    ("customer_id", T.StringType()),
    ("full_name", T.StringType()),
    ("city", T.StringType()),
    ("segment", T.StringType()),
    ("monthly_income", MONEY),
    ("created_at", T.DateType()),
)

RAW_LOANS = _struct(
    ("loan_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("origination_date", T.DateType()),
    ("principal_amount", MONEY),
    ("annual_rate", RATE),
    ("term_months", T.LongType()),
    ("loan_status", T.StringType()),
    ("product_type", T.StringType()),
)

RAW_INSTALLMENTS = _struct(
    ("installment_id", T.StringType()),
    ("loan_id", T.StringType()),
    ("installment_number", T.LongType()),
    ("due_date", T.DateType()),
    ("principal_due", MONEY),
    ("interest_due", MONEY),
    ("installment_status", T.StringType()),
)

RAW_PAYMENTS = _struct(
    ("payment_id", T.StringType()),
    ("loan_id", T.StringType()),
    ("installment_id", T.StringType()),
    ("payment_date", T.DateType()),
    ("payment_amount", MONEY),
    ("payment_channel", T.StringType()),
    ("payment_status", T.StringType()),
    ("loaded_at", T.TimestampType()),
)

RAW_LOAN_SNAPSHOTS = _struct(
    ("loan_id", T.StringType()),
    ("snapshot_date", T.DateType()),
    ("loan_status", T.StringType()),
    ("oldest_missed_due_date", T.DateType()),
    ("principal_balance", MONEY),
    ("loaded_at", T.TimestampType()),
)

STG_LOAN_SNAPSHOTS = _struct(
    ("loan_id", T.StringType()),
    ("snapshot_month", T.StringType()),
    ("snapshot_date", T.DateType()),
    ("loan_status", T.StringType()),
    ("oldest_missed_due_date", T.DateType()),
    ("days_past_due", T.LongType()),
    ("dpd_bucket", T.StringType()),
    ("principal_balance", MONEY),
    ("raw_loaded_at", T.TimestampType()),
    ("loaded_at", T.TimestampType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": RAW_CUSTOMERS,
    "loans": RAW_LOANS,
    "installments": RAW_INSTALLMENTS,
    "payments": RAW_PAYMENTS,
}

# The business key of each raw and staging table (its first column).
KEYS: dict[str, str] = {
    "customers": "customer_id",
    "loans": "loan_id",
    "installments": "installment_id",
    "payments": "payment_id",
}

STG_CUSTOMERS = _struct(
    *[(f.name, f.dataType) for f in RAW_CUSTOMERS.fields],
    ("is_valid", T.BooleanType()),
    ("loaded_at", T.TimestampType()),
)

STG_LOANS = _struct(
    *[(f.name, f.dataType) for f in RAW_LOANS.fields],
    ("loan_cohort", T.StringType()),
    ("is_valid", T.BooleanType()),
    ("loaded_at", T.TimestampType()),
)

STG_INSTALLMENTS = _struct(
    *[(f.name, f.dataType) for f in RAW_INSTALLMENTS.fields],
    ("total_due", T.DecimalType(19, 2)),
    ("is_valid", T.BooleanType()),
    ("loaded_at", T.TimestampType()),
)

STG_PAYMENTS = _struct(
    *[(f.name, f.dataType) for f in RAW_PAYMENTS.fields if f.name != "loaded_at"],
    ("raw_loaded_at", T.TimestampType()),
    ("has_null_channel", T.BooleanType()),
    ("is_reversed", T.BooleanType()),
    ("is_pending", T.BooleanType()),
    ("loaded_at", T.TimestampType()),
)

STAGING_SCHEMAS: dict[str, T.StructType] = {
    "customers": STG_CUSTOMERS,
    "loans": STG_LOANS,
    "installments": STG_INSTALLMENTS,
    "payments": STG_PAYMENTS,
}

# Controlled vocabularies of the clean data.
SEGMENTS = ("Mass Market", "Premium", "SME")
LOAN_STATUSES = ("ACTIVE", "CLOSED", "DEFAULT")
INSTALLMENT_STATUSES = ("PAID", "PARTIAL", "LATE", "DUE")
PAYMENT_STATUSES = ("CONFIRMED", "PENDING", "REVERSED")

# Valid annual rate range, as a fraction, bounds inclusive.
MIN_ANNUAL_RATE = "0.01"
MAX_ANNUAL_RATE = "0.99"
