"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each file in ``sql`` is one SELECT. It documents what the query of that name returns, and the tests compare the
two. A ``-- uses: a, b`` line declares dependencies on other files, whose results it reads as tables.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_definitions() -> list[str]:
    """Return the names of all definitions, including intermediate ones with no corresponding query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes ``name`` from the input tables."""
    return prepend_ctes(_text(name))


def prepend_ctes(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for dependencies in re.findall(r"^ *-- uses: (.+)$", sql, re.MULTILINE):
            for name in dependencies.split(", "):
                collect_dependencies(_text(name))
                ctes.setdefault(name, _text(name))

    collect_dependencies(query)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _text(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
