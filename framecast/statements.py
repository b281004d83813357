"""Load the DuckDB SQL reference queries used to cross-check the jobs' results.

A file may declare dependencies with a leading ``-- uses: a, b`` to select from the results of ``a.sql`` and ``b.sql``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by file stem."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query(name: str) -> str:
    """Build a self-contained query over the raw tables, inlining the named file and its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = files()[query_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_with_dependencies(dependency)
        sql_by_name.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
