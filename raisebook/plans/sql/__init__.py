"""Reference implementations of the plans in plain DuckDB SQL, not optimised for scale.

The statements read the landed tables by name, and the tests compare each plan with its statement.
A statement may reference another statement, or one of the shared `steps`, as if it were a table.
"""

import re
from graphlib import TopologicalSorter
from importlib import resources
from importlib.resources.abc import Traversable


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    return sorted(_read_sql_files(resources.files(__package__)))


def build_statement(name: str) -> str:
    """Build a self-contained query for the plan, with its transitive dependencies as CTEs."""
    package_dir = resources.files(__package__)
    statements = _read_sql_files(package_dir) | _read_sql_files(package_dir / "steps")
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements[current])
        dependencies[current] = [
            table for table in referenced_tables if table in statements
        ]
        pending += dependencies[current]
    *steps, _ = TopologicalSorter(dependencies).static_order()
    if not steps:
        return statements[name]
    ctes = ",\n".join(f"{step} AS (\n{statements[step]})" for step in steps)
    return f"WITH {ctes}\nFROM (\n{statements[name]})"


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    files = [file for file in directory.iterdir() if file.name.endswith(".sql")]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
