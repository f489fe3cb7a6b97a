"""The disbursements mart after any batches of customers and loans equals one built in full.

Customers and loans here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loanbook.plans import analytics as A
from loanbook.plans import disbursements as D
from loanbook.plans import staging as G
from loanbook.sources.warehouse import Warehouse
from tests.conftest import raw


def customer(name: str, city: str | None, created: str | None, income: int = 5) -> dict:
    return {"customer_id": name, "city": city, "segment": "SME", "monthly_income": income, "created_at": created}


def loan(name: str, who: str | None, day: str | None, amount: int = 100) -> dict:
    return {"loan_id": name, "customer_id": who, "origination_date": day, "principal_amount": amount, "annual_rate": 0.2, "term_months": 3, "loan_status": "ACTIVE", "product_type": "P"}


def lines(df) -> list[str]:
    return sorted(map(str, df.collect()))


def in_full(warehouse) -> list[str]:
    return lines(A.daily_disbursements(warehouse.spark, warehouse.read("staging", "loans"), warehouse.read("staging", "customers")))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_batches_equal_a_full_build(spark, warehouse, seed):
    rng = random.Random(seed)
    day = lambda: rng.choice([None, *(f"2025-0{m}-1{d}" for m in (1, 2, 3) for d in range(3))])
    people = [customer(f"C{rng.randint(1, 6)}", rng.choice(["a", "b", None]), day(), rng.choice([0, 5])) for _ in range(20)]
    loans = [loan(f"L{rng.randint(1, 12)}", rng.choice([None, *(f"C{i}" for i in range(1, 8))]), day(), rng.randint(0, 4)) for _ in range(30)]
    # Loans before their customers, then both, then customers alone.
    for n_people, n_loans in ((0, 8), (7, 20), (7, 30), (20, 30)):
        mart = D.load_and_refresh(warehouse, raw(spark, "customers", people[:n_people]), raw(spark, "loans", loans[:n_loans]))
        assert lines(mart) == in_full(warehouse)


def test_only_affected_dates_are_recomputed(spark, warehouse, monkeypatch):
    people = [customer("C1", "a", "2020-01-01"), customer("C2", "b", "2020-01-01")]
    loans = [loan("L1", "C1", "2025-01-10"), loan("L2", "C2", "2025-02-10"), loan("L3", "C2", "2025-02-11"), loan("L4", "C1", "2025-03-10")]
    D.load_and_refresh(warehouse, raw(spark, "customers", people), raw(spark, "loans", loans))
    folders = lambda: warehouse.folders_of(warehouse.current("analytics", "daily_disbursements")[1])
    first, seen, build = folders(), [], A.daily_disbursements
    monkeypatch.setattr(A, "daily_disbursements", lambda spark, loans, customers: seen.append({str(r[0]) for r in loans.select("origination_date").collect()}) or build(spark, loans, customers))
    loans += [loan("L3", "C2", "2025-02-12")]
    D.load_and_refresh(warehouse, raw(spark, "customers", people), raw(spark, "loans", loans))
    people += [customer("C1", "c", "2021-01-01")]
    D.load_and_refresh(warehouse, raw(spark, "customers", people), raw(spark, "loans", loans))
    D.load_and_refresh(warehouse, raw(spark, "customers", people), raw(spark, "loans", loans))
    assert seen == [{"2025-02-12"}, {"2025-01-10", "2025-03-10"}]
    last = folders()
    assert last.keys() == first.keys() and [m for m in first if first[m] != last[m]] == [202501, 202502, 202503]


def test_a_run_stopped_before_the_mart_is_made_good(spark, warehouse):
    people, loans = [customer("C1", "a", "2020-01-01")], [loan("L1", "C1", "2025-01-10")]
    D.load_and_refresh(warehouse, raw(spark, "customers", people), raw(spark, "loans", loans))
    G.stage_loans(warehouse, raw(spark, "loans", loans + [loan("L2", "C1", "2025-02-10")]))
    later = Warehouse(spark, warehouse.root, "later_")
    assert later.read("analytics", "daily_disbursements").count() == 1
    assert lines(D.refresh_disbursements(later)) == in_full(later) and later.read("analytics", "daily_disbursements").count() == 2
    # A full rebuild in between is caught up with too.
    later.commit("analytics", "daily_disbursements", A.daily_disbursements(spark, later.read("staging", "loans"), later.read("staging", "customers")))
    assert later.read("analytics", "daily_disbursements").count() == 2
    assert dt.date(2025, 2, 10) in {r[0] for r in D.refresh_disbursements(later).select("disbursement_date").collect()}
