"""Every job with a DuckDB reference statement returns the same rows on the real tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from loanbook import jobs
from loanbook.plans import duckdb_reference

SCALE = "sf0.001"


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("customers", "loans", "installments", "payments", "loan_snapshots"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{SCALE}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", duckdb_reference.names())
def test_job_matches_reference(spark, duck, data_dir, name):
    got = _sorted(getattr(jobs, name)(spark, f"{data_dir}/{SCALE}").collect())
    want = _sorted(duck.execute(duckdb_reference.query(name)).fetchall())
    assert got == want
