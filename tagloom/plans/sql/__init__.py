"""Reference implementations of the deterministic plans in DuckDB SQL.

Each file is a single SELECT over the input tables, written for clarity rather than scale. Its
header may declare dependencies on other files, as in ``-- uses: videos, video_tags``, which it can
then query as CTEs. The tests compare every plan against the file of the same name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)", re.MULTILINE)


def statement(name: str) -> str:
    """Return the named SQL file as a self-contained statement."""
    return expand_dependencies(_read_sql_file(name))


def expand_dependencies(query: str) -> str:
    """Prepend the query's transitive dependencies as materialized CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            collect_ctes(_read_sql_file(name))
            ctes.setdefault(name, f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})")

    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
