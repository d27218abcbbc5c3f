"""Reference implementations in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each package keeps these statements in its ``sql`` directory, one file per result. A statement can select from
another by its file name, and call the single-argument macros in ``functions/sql``. The statements favour
clear correctness over performance, and expect the landed tables to be registered as views.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_EXPRESSION_FILES = {
    file.stem: file for file in _PACKAGE_DIR.glob("functions/sql/*.sql")
}
_STATEMENT_FILES = {
    file.stem: file
    for file in _PACKAGE_DIR.glob("*/sql/*.sql")
    if file.stem not in _EXPRESSION_FILES
}

_MACRO_CALL_PATTERN = re.compile(
    rf"\b({'|'.join(_EXPRESSION_FILES)})\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)"
)


def list_statement_names() -> list[str]:
    """Return the sorted names of the available SQL statements."""
    return sorted(_STATEMENT_FILES)


def load_statement(name: str) -> str:
    """Return the self-contained SQL statement for a job or record type."""
    return resolve_dependencies(f"SELECT * FROM {name}")


def resolve_dependencies(query: str) -> str:
    """Make a query self-contained by prepending the statements it depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _STATEMENT_FILES and name not in ctes:
                body = _STATEMENT_FILES[name].read_text()
                collect_ctes(body)
                ctes[name] = f"{name} AS (\n{_expand_macros(body)})"

    collect_ctes(query)
    return (
        "WITH "
        + ",\n".join([*ctes.values(), f"result AS (\n{_expand_macros(query)}\n)"])
        + "\nSELECT * FROM result"
    )


def _expand_macros(sql: str) -> str:
    def expand_call(match: re.Match) -> str:
        return f"({_expand_macros(_EXPRESSION_FILES[match[1]].read_text())})".replace(
            "$1", _expand_macros(match[2])
        )

    return _MACRO_CALL_PATTERN.sub(expand_call, sql)
