"""Reference SQL statements for validating query results with DuckDB.

Each statement is a `.sql` file next to its query's code and reads views named after the input
tables. A `-- uses: a, b` directive makes the statements `a` and `b` available to it as CTEs.
"""

import re
from collections.abc import Mapping
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parents[1]

_SPACE = r"[\s\pZ\x0b\x85]"
# Shared regex patterns, referenced in the statements as `:name` placeholders.
_REGEX_PLACEHOLDERS = {
    ":outer_space": f"'^{_SPACE}+|{_SPACE}+$'",
    ":plain_decimal": rf"'^{_SPACE}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)){_SPACE}*$'",
}


def build_query(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query from the statement `name` and its dependencies."""
    folders = (PACKAGE_FOLDER, *extra_folders)
    sql_files = {
        path.stem: path for folder in folders for path in folder.rglob("*.sql")
    }
    statements = _resolve_dependencies(name, sql_files)
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in statements.items()
    )
    for placeholder, pattern in _REGEX_PLACEHOLDERS.items():
        ctes = ctes.replace(placeholder, pattern)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_files: Mapping[str, Path]) -> dict[str, str]:
    sql = sql_files[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in re.findall("^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency, sql_files)
    return statements | {name: sql}
