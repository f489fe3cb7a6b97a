"""loanbook: a PySpark engine for consumer-loan portfolio analytics.

Raw customer, loan, installment and payment tables are cleaned, deduplicated
and flagged into a staging layer by keyed upserts (payments incrementally, from
a high watermark on ingest time), reported through analytics marts and views,
and checked by a distributed data-quality layer that ends in a pass/fail gate.

Subpackages:

* ``sources``   -- declared schemas, raw readers and the versioned table store.
* ``functions`` -- column helpers (text cleaning, exact ratios, dates).
* ``operators`` -- table operators (first row per key, upserts, NULL-key guard, top-k).
* ``plans``     -- the staging, analytics, quality and incremental jobs.
* ``streaming`` -- Structured Streaming versions of the staging loads.
* ``jobs``      -- one entry point per job, taking ``(spark, source_dir)``.
* ``cli``       -- command line for the whole job and the quality gate's exit status.
"""

__version__ = "0.1.0"
