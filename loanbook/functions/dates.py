"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_date(as_of: dt.date | str | Column | None) -> Column:
    """The reporting date as a column: a fixed date, or today's date when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def run_timestamp(run_ts: dt.datetime | str | Column | None) -> Column:
    """The audit timestamp of a run: a fixed instant, or now when None (UTC if naive)."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(utc_instant(run_ts))


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from an ISO string or a naive/aware datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def cohort_month(date: Column | str) -> Column:
    """Origination cohort as ``yyyy-MM``; NULL for a NULL date."""
    return F.date_format(_col(date), "yyyy-MM")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", whole_days, F.lit(_MICROS_PER_DAY)).cast("int"))
