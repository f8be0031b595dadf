"""What the queries return, stated a second time in plain SQL for DuckDB.

Each file in `sql/` says in the most direct way what its query means, whatever that costs, and the
tests compare the two. The files in `sql/shared/` are subqueries that others may use by name.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def list_sql_queries() -> list[str]:
    return _list_sql_names(_SQL_DIR)


def load_query_sql(query: str) -> str:
    """One statement over the input tables, with the shared subqueries that it uses in front."""
    subqueries: dict[str, str] = {}

    def include_used(text: str) -> None:
        for name in _list_sql_names(_SHARED_SQL_DIR):
            if name not in subqueries and re.search(rf"\b{name}\b", text):
                shared = (_SHARED_SQL_DIR / f"{name}.sql").read_text("utf-8")
                include_used(shared)
                subqueries[name] = shared

    statement = (_SQL_DIR / f"{query}.sql").read_text("utf-8")
    include_used(statement)
    if not subqueries:
        return statement
    front = ",\n".join(f"{name} AS (\n{text})" for name, text in subqueries.items())
    return f"WITH {front}\nSELECT * FROM (\n{statement})"


def _list_sql_names(folder) -> list[str]:
    return sorted(
        entry.name.removesuffix(".sql") for entry in folder.iterdir() if entry.is_file()
    )
