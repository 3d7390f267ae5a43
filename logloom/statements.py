"""Reference implementations of the jobs in plain DuckDB SQL.

Each job module has a ``.sql`` file of the same name next to it. The SQL favors clarity over scale, reads the
landing tables as views, and may reference other SQL files by name. The tests compare every job's output against it.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_files())


def build_statement(name: str, **filters: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs.

    ``filters`` maps statement names to predicates that are applied to their output.
    """
    filtered_sql = {
        cte_name: f"SELECT * FROM ({_load_sql_files()[cte_name]}) WHERE {condition}"
        for cte_name, condition in filters.items()
    }
    sql_by_name = _load_sql_files() | filtered_sql
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(sql_by_name[current]))
            & set(sql_by_name)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
