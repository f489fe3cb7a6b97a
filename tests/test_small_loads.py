"""Loads pay for the rows they bring, not for idle tasks or Python processes.  All rows are made up for the tests."""

from pathlib import Path

from loanbook.operators.merge import upsert
from loanbook.plans import staging as G
from loanbook.sources import schemas as S
from loanbook.sources.small import empty, few_rows
from tests.conftest import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_a_later_load_hands_its_rows_over_in_few_files(spark, warehouse):
    installments = raw(spark, "installments", [{"installment_id": "I1"}])
    payment = lambda day, amount: {"payment_id": f"P{amount}", "installment_id": "I1", "payment_amount": amount, "payment_date": day, "loaded_at": f"{day}T02:00:00"}
    G.stage_payments(warehouse, raw(spark, "payments", [payment("2025-01-01", 1)]), installments)
    more = raw(spark, "payments", [payment("2025-01-02", amount) for amount in range(2, 40)])
    assert G.stage_payments(warehouse, more, installments).count() == 39
    assert len(list(Path(warehouse.current(G.LOADS, "payments")[1]).glob("*.parquet"))) == 1


def test_a_first_load_starts_no_python_process(spark, warehouse):
    target = warehouse.read_or_empty(G.STAGING, "loans", S.STG_LOANS)
    assert target.collect() == [] and target.schema.fieldNames() == S.STG_LOANS.fieldNames()
    source = empty(spark, S.STG_LOANS).unionByName(spark.range(1).selectExpr("CAST(id AS STRING) AS loan_id"), allowMissingColumns=True)
    merged = upsert(target, source, "loan_id")
    assert merged.count() == 1 and "ExistingRDD" not in _plan(merged) and "Join" not in _plan(merged).split("== Optimized")[1]
    assert [tuple(r) for r in few_rows(spark, [(1, "it's"), (2, None)], "n int, `check` string").collect()] == [(1, "it's"), (2, None)]
