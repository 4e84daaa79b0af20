"""DuckDB reference queries that compute the expected job results from the same tables.

The queries favor clarity over scalability, and the tests compare job output against them. A line
``-- include: name`` is replaced with the common table expressions in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"-- include: (\w+)", lambda match: load_sql(f"shared/{match[1]}"), sql
    )


def list_sql_jobs() -> list[str]:
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )
