"""Datasets that follow the payment stream: the collections mart and the payments suite.

Both are callbacks of ``PaymentStager``, run after each committed micro-batch:

* ``CollectionsFollower`` recomputes the ``daily_collections`` rows of the
  dates on which staging has changed since the mart was last written, so a pending
  payment later confirmed, or a confirmed one later reversed, retracts its earlier
  effect, and a batch run again after a failure leaves nothing out;
* ``PaymentsSuiteFollower`` evaluates the rules of the payments suite for the months that
  were written since, and adds all months up to ``quality.payments_suite``.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from loanbook.plans import incremental as I
from loanbook.plans import quality as Q
from loanbook.plans import quality_by_month as QM
from loanbook.plans import staging as G
from loanbook.sources.warehouse import Warehouse

QUALITY = "quality"


class CollectionsFollower:
    """Keeps ``analytics.daily_collections`` current after every staged batch."""

    def __call__(self, warehouse: Warehouse) -> None:
        I.refresh_collections(warehouse)


class PaymentsSuiteFollower:
    """Keeps ``quality.payments_suite`` current after every staged batch."""

    def __call__(self, warehouse: Warehouse) -> None:
        rules = Q.payments_rules()
        folders = warehouse.folders_of(warehouse.current(G.STAGING, "payments")[1])
        counts = warehouse.read_or_empty(QUALITY, "payments_by_month", QM.COUNTS)
        counted = {r[0] for r in counts.select("folder").distinct().collect()}  # one for each month
        changed = {month: folder for month, folder in folders.items() if folder not in counted}
        if changed or len(counted) > len(folders):
            fresh = QM.count_by_month(warehouse.read(G.STAGING, "payments", changed), "payment_date", "payment_id", rules, changed)
            still = counts.where(F.col("folder").isin(list(folders.values())))
            warehouse.commit(QUALITY, "payments_by_month", still.unionByName(fresh))
            counts = warehouse.read(QUALITY, "payments_by_month")
        warehouse.commit(QUALITY, "payments_suite", QM.add_up(counts, "payments", rules), Q.REPORT_SCHEMA)
