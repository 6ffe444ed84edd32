"""DuckDB reference SQL that defines each query's expected result independently of Spark.

Each package stores its statements in ``sql/NAME.sql``. They read the inputs through views of the
same names. A ``-- uses: a, b`` line declares dependencies on other statements, included as CTEs.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        dep
        for line in USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    )
    return [
        *dict.fromkeys(
            resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
        ),
        name,
    ]


def exists(name: str) -> bool:
    """Return whether a query has reference SQL."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
