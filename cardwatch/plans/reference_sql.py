"""DuckDB reference SQL of the jobs, used to test them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns, over the raw tables registered as views under their own names.
``sql/common_relations.sql`` holds the base relations they share (valid
transactions, cleaned cards and users, daily indicators, ...).
"""

from importlib import resources

_SQL = resources.files("cardwatch.plans") / "sql"


def _text(name: str) -> str:
    lines = (_SQL / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "common_relations.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name``: the shared relations, then the job's own SELECT."""
    return f"WITH {_text('common_relations')}\nSELECT * FROM (\n{_text(name)}\n) AS result"
