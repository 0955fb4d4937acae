"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its `sql` directory, and the tests compare Spark results against them.
A file declares its dependencies on other files in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether query `name` has reference SQL. Approximate queries and models do not."""
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build a standalone SQL statement for `name`, with its dependencies inlined as CTEs.

    Input tables are referenced by their original names.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    ctes_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH RECURSIVE {ctes_sql}\nSELECT * FROM {name}"
