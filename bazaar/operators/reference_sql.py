"""Reference SQL, one file per query, for checking the DataFrame plans.

Each ``<name>.sql`` beside the operator modules states a query's result in
plain SQL over the tables registered under their own names, written in a
different shape from the Spark plan (correlated subqueries where the plan
pre-aggregates).  Tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
