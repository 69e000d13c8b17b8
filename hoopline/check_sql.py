"""Reference SQL queries for validating job output with DuckDB.

Each package stores its queries in its ``sql`` directory, one file per result. Queries reference
input tables by name. An optional first line, ``-- uses: a, b``, declares dependencies on other
files, which are prepended as common table expressions (CTEs).
"""

from pathlib import Path

_USES = "-- uses:"


def _read_sql_file(name: str) -> tuple[list[str], str]:
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"no SQL is kept for {name!r}")
    query = path.read_text(encoding="utf-8")
    if not query.startswith(_USES):
        return [], query
    header, _, query = query.partition("\n")
    return [
        dependency.strip() for dependency in header.removeprefix(_USES).split(",")
    ], query


def check_sql(name: str) -> str:
    """Build the reference query for ``name``, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            dependencies, query = _read_sql_file(cte_name)
            for dependency in dependencies:
                add_cte(dependency)
            ctes[cte_name] = query

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
