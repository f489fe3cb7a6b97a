"""Dates that a load changed, and filters on them.  All rows are made up for the tests."""

import datetime as dt

from loanbook.plans import incremental as I
from loanbook.sources.small import few_rows


def test_changed_dates_are_found_without_a_shuffle_of_payments(spark):
    day = lambda d: dt.date(2025, 1, d) if d else None
    def staged(*rows):
        return spark.createDataFrame([(p, "I1", day(d), 5, r, w) for p, d, r, w in rows],
                                     "payment_id string, installment_id string, payment_date date, payment_amount int, is_reversed boolean, is_pending boolean")
    before = staged(("P1", 1, False, False), ("P2", 2, True, None), ("P3", 3, False, False), ("P4", None, False, False), ("P5", 6, None, None))
    after = staged(("P1", 1, False, False), ("P2", 2, None, True), ("P3", 4, False, False), ("P6", None, False, False), ("P5", 6, None, None))
    changed = I.affected_dates(before, after)
    assert {r[0] for r in changed.collect()} == {day(2), day(3), day(4), None}
    assert "hashpartitioning(payment_id" not in changed._jdf.queryExecution().toString()


def test_a_filter_on_many_dates_keeps_null_apart(spark):
    rows = few_rows(spark, [("2025-01-01",), ("2025-01-02",), (None,)], "d string").selectExpr("CAST(d AS DATE) AS d")
    days = lambda condition: {r[0] for r in rows.where(condition).collect()}
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    assert days(I.on_dates("d", [first])) == {first} and days(I.off_dates("d", [first])) == {second, None}
    assert days(I.on_dates("d", [first, None])) == {first, None} and days(I.on_dates("d", [])) == set()
