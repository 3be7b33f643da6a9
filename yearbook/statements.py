"""DuckDB SQL reference implementations that tests compare job results against.

Each statement is a ``.sql`` file next to the code it verifies. It is named after its result and
reads the input tables as views. Within a statement, ``{{other}}`` references the result of another
statement, and calls such as ``{{number(column)}}`` expand the parsing macros defined here.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]"
_TRIM_SQL = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PARSE_NUMBER_SQL = (
    f"CASE WHEN regexp_full_match({_TRIM_SQL}, '{_DECIMAL_PATTERN}')"
    f" AND isfinite(try_cast({_TRIM_SQL} AS DOUBLE)) THEN try_cast({_TRIM_SQL} AS DOUBLE) END"
)
_SQL_MACROS = {
    "trimmed": _TRIM_SQL,
    "name_key": f"lower({_TRIM_SQL})",
    "number": _PARSE_NUMBER_SQL,
    "integer": f"try_cast(trunc({_PARSE_NUMBER_SQL}) AS INTEGER)",
    "finite": "CASE WHEN isfinite(@) THEN @ END",
}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def build_statement(name: str, materialized: Collection[str] = ()) -> str:
    """Build a single query for the named statement, with its dependencies as CTEs.

    Statements in ``materialized`` are not inlined; they are read from tables of the same name.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes and cte_name not in materialized:
            sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
            sql = re.sub(r"\{\{(\w+)\}\}", lambda m: add_cte(m[1]), sql)
            ctes[cte_name] = re.sub(
                r"\{\{(\w+)\((\w+)\)\}\}",
                lambda m: _SQL_MACROS[m[1]].replace("@", m[2]),
                sql,
            )
        return cte_name

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
