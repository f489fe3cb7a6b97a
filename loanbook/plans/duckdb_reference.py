"""Independent DuckDB statements of what the jobs return, used to test them.

Each ``reference_sql/<job>.sql`` states one job's result in plain SQL over the
raw tables ``customers``, ``loans``, ``installments`` and ``payments``; the
shared ``staging.sql`` prelude restates staging.  They are written separately
from the Spark plans (no shared code), so a test that compares the two checks
the rules, not just the plumbing.  Dates relative to today use
``current_date``, as the jobs' default ``as_of`` does.
"""

from __future__ import annotations

from pathlib import Path

from loanbook.functions.text import TITLE_CASE_DELIMITERS, UNICODE_SPACE_CLASS

SQL_DIR = Path(__file__).with_name("reference_sql")


def _expand(text: str) -> str:
    """Fill the ``[WS]`` (whitespace) and ``[DL]`` (whitespace or delimiter) classes in.

    The whitespace class is written in a syntax both Java and RE2 read.
    """
    spaces = UNICODE_SPACE_CLASS[1:-1]
    delimiters = "".join("\\" + ch for ch in TITLE_CASE_DELIMITERS)
    return text.replace("[WS]", f"[{spaces}]").replace("[DL]", f"[{spaces}{delimiters}]")


def staging_prelude() -> str:
    return _expand((SQL_DIR / "staging.sql").read_text())


def query(name: str) -> str:
    """The full DuckDB statement of one job: the staging prelude, then its body."""
    body = _expand((SQL_DIR / f"{name}.sql").read_text())
    return f"WITH {staging_prelude()}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "staging")


def duckdb_queries() -> dict[str, str]:
    """Every job that has a reference statement, by job name."""
    return {name: query(name) for name in names()}
