"""Early-warning scores: labels, what they may know, and how well they rank.

The loans here are made up: those that have missed payments before miss more later.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loanbook.plans import early_warning as E
from loanbook.plans import snapshots as SN
from loanbook.plans import staging as G
from tests.conftest import raw


def history(seed: int = 3, months: int = 30, n: int = 150) -> list[dict]:
    rng, rows = random.Random(seed), []
    for i in range(n):
        missed = 0
        for m in range(months):
            day = dt.date(2023 + m // 12, m % 12 + 1, 28)
            missed = missed + 1 if rng.random() < (0.65 if i % 5 == 0 else 0.05) else 0
            rows.append({"loan_id": f"L{i}", "snapshot_date": day.isoformat(), "loan_status": "ACTIVE", "principal_balance": 100,
                         "oldest_missed_due_date": (day - dt.timedelta(30 * missed - 5)).isoformat() if missed else None, "loaded_at": f"{day}T03:00:00"})
    return rows


def scores(spark, rows, month):
    loans = G.clean_loans(raw(spark, "loans", [{"loan_id": "L1", "annual_rate": 24.5, "product_type": "P"}]))
    return {r.loan_id: (r.label, r.warning_score) for r in E.early_warning_scores(SN.clean_snapshots(raw(spark, "loan_snapshots", rows)), loans, month).collect()}


def test_scores_rank_loans_and_know_nothing_of_later_months(spark):
    rows = history()
    got = scores(spark, rows, "2025-02")
    risky = [s for name, (_, s) in got.items() if int(name[1:]) % 5 == 0]
    steady = [s for name, (_, s) in got.items() if int(name[1:]) % 5]
    better = sum((a > b) + (a == b) / 2 for a in risky for b in steady) / (len(risky) * len(steady))
    assert better > 0.9 and all(0 <= s <= 1 for _, s in got.values())
    early = scores(spark, [r for r in rows if r["snapshot_date"] < "2025-03"], "2025-02")
    assert early.keys() == got.keys() and all(abs(early[n][1] - got[n][1]) < 1e-6 for n in got)
    assert {label for label, _ in early.values()} == {0} and {label for label, _ in got.values()} == {0, 1}


@pytest.mark.parametrize("month,days,label", [("2025-03", 61, 1), ("2025-03", 60, 0), ("2025-04", 90, 1), ("2025-05", 90, 0)])
def test_label_covers_three_calendar_months(spark, month, days, label):
    row = lambda name, day, behind: {"loan_id": name, "snapshot_date": day, "loan_status": " active", "loaded_at": f"{day}T03:00:00",
                                     "oldest_missed_due_date": (dt.date.fromisoformat(day) - dt.timedelta(behind)).isoformat()}
    rows = [row("L1", "2025-01-31", 30), row("L1", f"{month}-28", days), row("L2", "2025-01-31", 31), row("L3", "2025-02-28", 0)]
    assert scores(spark, rows, "2025-01") == {"L1": (label, 0.0)}
