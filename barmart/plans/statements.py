"""Reference DuckDB SQL for verifying query results independently on a single machine."""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(_read_sql_scripts(_SQL_DIR))


def get_sql_statement(name: str) -> str:
    """Return a single SQL statement for the query ``name``. It expects views named after the input tables."""
    return with_shared_views(_read_sql_scripts(_SQL_DIR)[name])


def with_shared_views(query: str) -> str:
    """Prepend the ``sql/shared`` views that ``query`` depends on as CTEs, in dependency order."""
    shared_views = _read_sql_scripts(_SQL_DIR / "shared")
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_views and name not in dependencies:
                collect_dependencies(shared_views[name])
                dependencies[name] = shared_views[name]

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if dependencies else query


def _read_sql_scripts(folder: Traversable) -> dict[str, str]:
    scripts = [file for file in folder.iterdir() if file.name.endswith(".sql")]
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
