"""Reference SQL implementations of the queries, in DuckDB's dialect.

They use none of the library's scaling optimizations, so they serve as an independent check and a
concise specification. Each file may read the raw tables and, as views, the dependencies declared
in its ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared views."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, ready to run on the raw tables."""
    ctes = ",\n".join(
        f"{view} AS (\n{sql})" for view, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    statements = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements |= _load_with_dependencies(dependency)
    return statements | {name: sql}
