"""Loader for the DuckDB reference SQL in ``sql/``, which defines the expected output of each same-named query.

A statement declares its dependencies in ``-- Uses:`` lines, and they are prepended as CTEs. ``X AS table``
substitutes X for an input table in all subsequent dependencies. This allows, for example, the same daily
summary statement to run on both the historical readings and the raw files.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def exists(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Return the named statement as a single ``SELECT`` over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        cte_name, _, alias = reference.partition(" AS ")
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)
        if alias:
            ctes[alias] = f"SELECT * FROM {cte_name}\n"

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
