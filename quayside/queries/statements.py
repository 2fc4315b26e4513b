"""Reference SQL (DuckDB dialect) that the tests use to cross-check query results.

``sql/<name>.sql`` contains one SELECT. An optional first line ``-- uses: a, b`` lists the sibling files to include as CTEs.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Return the statement as a self-contained query over the source tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
