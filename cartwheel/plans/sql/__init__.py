"""Reference SQL (DuckDB dialect) stating what queries return at default parameters.

Each ``<query>.sql`` is the final part of a statement whose first part,
``parsed_inputs.sql``, types the raw exports; the tests run both over the same
tables and compare the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def prelude() -> str:
    """The typed views every statement starts from (a WITH clause)."""
    return (resources.files(__name__) / "parsed_inputs.sql").read_text(encoding="utf-8").rstrip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return prelude() + "\n" + body


def available() -> list[str]:
    """Names of the queries with a reference statement."""
    base = resources.files(__name__)
    return sorted(p.name[:-4] for p in base.iterdir()
                  if p.name.endswith(".sql") and p.name != "parsed_inputs.sql")
