"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

Each query is stored in the ``sql`` directory of its job's package and named after its output.
Queries can select from each other by name. They favor clarity over scalability; no job runs them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    sql_files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def build_standalone_sql(name: str) -> str:
    """Build a query with its dependencies as CTEs, so that it needs only the input tables."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]})"
        for cte_name in resolve_execution_order(name)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def resolve_execution_order(name: str) -> list[str]:
    """Return the dependencies of ``name`` in topological order, followed by ``name`` itself."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    dependencies = [
        dep
        for source in sources
        if source in statements()
        for dep in resolve_execution_order(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
