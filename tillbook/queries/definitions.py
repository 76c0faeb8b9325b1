"""Reference implementations of the named queries in DuckDB SQL, used to compute expected results in tests.

Each file in `sql/` is a single SELECT over the input tables and may reference other files' results by name.
The statements are written for clarity rather than scale, and share no code with the Spark jobs.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """List all statement names, including intermediate statements with no corresponding query."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if dependency not in resolved and (_SQL_DIR / f"{dependency}.sql").is_file():
            _resolve_dependencies(dependency, resolved)
    resolved[name] = sql
    return resolved
