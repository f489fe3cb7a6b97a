"""Physical plans: no Python UDF, no cartesian product, per-task limits before shuffles."""

import re

from loanbook import jobs
from loanbook.plans import analytics as A
from loanbook.plans import staging as G
from tests.conftest import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    for job in (jobs.loan_arrears, jobs.installment_balances, jobs.collections_by_channel, jobs.orphan_rows,
                jobs.raw_key_versions, jobs.approx_paying_loans_daily):
        plan = _plan(job(spark, src))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dedup_and_group_top_k_limit_before_the_shuffle(spark, data_dir):
    s = jobs.staged_view(spark, f"{data_dir}/sf0.001")
    s.payments.explain()  # smoke: the plan builds
    plan = s.payments._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    by_segment = _plan(jobs.top_delinquent_by_segment(spark, f"{data_dir}/sf0.001", "2025-09-30"))
    assert "WindowGroupLimit" in by_segment


def test_parquet_scans_are_pruned_and_filtered(spark, data_dir):
    s = jobs.staged_view(spark, f"{data_dir}/sf0.001")
    plan = _plan(s.payments)
    assert "PushedFilters: [IsNotNull(payment_amount), IsNotNull(loaded_at), GreaterThan(payment_amount,0.00)" in plan
    inst_scan = [line for line in plan.splitlines() if "installments.parquet" in line]
    assert inst_scan and all("ReadSchema: struct<installment_id:string>" in line for line in inst_scan)


def test_large_joins_on_installments_sort_by_hash_first(spark):
    """Made-up rows; without broadcasts, as for large tables.  Ids that start alike are slow to sort as texts."""
    installments = raw(spark, "installments", [{"installment_id": i} for i in ("I1", "I1", "I2", None)])
    payments = raw(spark, "payments", [{"payment_id": f"P{n}", "installment_id": i, "payment_amount": 5, "payment_status": "CONFIRMED", "loaded_at": "2025-01-01T02:00:00"}
                                       for n, i in enumerate(["I1", "I1", "I2", "I3", None])])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        eligible = G.eligible_payments(payments, installments)
        staged = G.flag_installments(installments.dropDuplicates(["installment_id"]))
        collections = A.daily_collections(spark, G.clean_payments(eligible), staged)
        for df in (eligible, collections):
            sorts = re.findall(r"Sort \[(\w+)\(installment_id", _plan(df))
            assert sorts and set(sorts) == {"xxhash64"}
        assert sorted(r.payment_id for r in eligible.collect()) == ["P0", "P1", "P2"]
        assert [(r.payment_count, r.total_collected) for r in collections.collect()] == [(3, 15)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
