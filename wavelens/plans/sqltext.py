"""Reference SQL kept beside the jobs it restates.

Each ``.sql`` file in this package states what one job returns, written
independently of the DataFrame plan (for example, the estimator from
row-level residuals instead of stratum sums).  They run on any engine with
the archive tables registered under their names, and the tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def sql_file(name: str) -> str:
    """Text of ``<name>.sql`` in this package, without its comment header."""
    text = resources.files("wavelens.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def with_relations(body: str, **relations: str) -> str:
    """Prefix ``body`` with ``WITH name AS (query), ...`` in the given order."""
    ctes = ",\n".join(f"{name} AS (\n{query}\n)" for name, query in relations.items())
    return f"WITH {ctes}\nSELECT * FROM ({body}) q"


def respondents_sql() -> str:
    """Reference SQL of the harmonised respondent table."""
    return sql_file("respondents")


def recoded_sql() -> str:
    """Reference SQL of the analysis table (respondents plus derived columns)."""
    return with_relations(sql_file("recoded"), respondents=respondents_sql())
