"""Drift of payment amounts, against the exact statistic and with planted shifts.  All payments are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from loanbook.plans import drift

START = dt.date(2024, 1, 1)


def staged(spark, amounts_by_day: dict[int, np.ndarray]):
    rows = [(START + dt.timedelta(day), float(x)) for day, amounts in amounts_by_day.items() for x in amounts]
    frame = spark.createDataFrame(rows, "day date, amount double")
    return frame.selectExpr("CAST(amount AS decimal(18,2)) AS payment_amount", "to_utc_timestamp(CAST(day AS timestamp), 'UTC') AS raw_loaded_at")


def exact(day: np.ndarray, history: np.ndarray) -> float:
    at = np.concatenate([day, history])
    share = lambda values: np.searchsorted(np.sort(values), at, side="right") / len(values)
    return float(np.abs(share(day) - share(history)).max())


@pytest.mark.parametrize("size,tolerance", [(30, 0.004), (3000, 0.01)])
def test_shift_is_near_the_exact_statistic(spark, size, tolerance):
    rng = np.random.default_rng(5)
    days = {d: np.round(rng.lognormal(4, 0.8, size), 2) for d in (0, 1, 5, 29, 30, 31, 80)}
    days[5][: size // 3] = 99.99  # one amount paid often
    days[30] = np.round(days[30] * 3, 2)
    got = {(r.load_day - START).days: r for r in drift.payment_amount_drift(staged(spark, days)).collect()}
    assert got.keys() == days.keys()
    for day, row in got.items():
        past = [days[d] for d in days if day - 28 <= d < day]
        assert (row.payment_count, row.history_count) == (size, sum(map(len, past)))
        if past:
            assert row["shift"] == pytest.approx(exact(days[day], np.concatenate(past)), abs=tolerance)
            assert row.shift_limit == pytest.approx(0.1 + 1.63 * (1 / size + 1 / row.history_count) ** 0.5)
            assert row.is_shifted == (row["shift"] > row.shift_limit)
        else:
            assert row["shift"] is row.shift_limit is row.is_shifted is None
    assert got[30].is_shifted and not got[1].is_shifted


def test_no_payments_give_no_days(spark):
    assert drift.payment_amount_drift(staged(spark, {0: np.ones(1)}).limit(0)).collect() == []
