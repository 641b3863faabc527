"""Reference DuckDB SQL for some of the queries, written against the data folder's tables.

Each file is named after its query function, and a ``$name`` placeholder expands to ``parts/name.sql``.
The library never runs these statements; the tests compare each query's result with its reference.
"""

from importlib.resources import files
from string import Template


def _read_sql_scripts(*path_segments: str) -> dict[str, str]:
    entries = files(__name__).joinpath(*path_segments).iterdir()
    scripts = (entry for entry in entries if entry.name.endswith(".sql"))
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8").strip()
        for script in scripts
    }


def names() -> list[str]:
    return sorted(_read_sql_scripts())


def get_sql_statement(name: str) -> str:
    statement = _read_sql_scripts()[name]
    fragments = _read_sql_scripts("parts")
    while (expanded := Template(statement).safe_substitute(fragments)) != statement:
        statement = expanded
    return statement
