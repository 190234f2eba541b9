"""Plain SQL statements of what the queries return, in DuckDB's dialect over tables under their stored names.

They are written for clarity and not for scale, and the tests compare the queries with them. Each lies beside
the code it describes. A first line ``-- uses: a, b`` names other statements that it reads as views.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """The named statement, with everything it uses as common table expressions."""
    views = ",\n".join(
        f"{used} AS (\n{_read_sql(used)})"
        for used in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {views}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _read_sql(name))
    used = header[1].split(", ") if header else []
    return [*(view for other in used for view in _resolve_dependencies(other)), name]


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
