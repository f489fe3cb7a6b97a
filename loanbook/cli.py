"""Command line: run the whole job or the quality gate on a landing folder.

    python -m loanbook.cli refresh <landing_dir> [--as-of YYYY-MM-DD] [--warehouse PATH]
    python -m loanbook.cli gate <landing_dir> [--warehouse PATH]

``gate`` prints the verdict and exits with its status: 0 only when every
check passed, 1 on any failure (including input that cannot be read), so a
scheduler can stop the downstream steps.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loanbook import jobs
from loanbook.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanbook")
    parser.add_argument("command", choices=("refresh", "gate"))
    parser.add_argument("landing_dir")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--warehouse", default=None, help="warehouse root (default: a fresh one)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loanbook-{args.command}").getOrCreate()
    warehouse = Warehouse(spark, args.warehouse) if args.warehouse else None
    if args.command == "refresh":
        jobs.refresh_portfolio(spark, args.landing_dir, as_of=args.as_of, warehouse=warehouse).show(truncate=False)
        return 0
    verdict = jobs.quality_gate(spark, args.landing_dir, warehouse=warehouse).first()
    print(f"passed={verdict['passed_checks']} failed={verdict['failed_checks']} status={verdict['status']}")
    return int(verdict["status"])


if __name__ == "__main__":
    sys.exit(main())
