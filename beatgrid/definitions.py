"""Reference SQL definitions of the expected results, in DuckDB's dialect.

Each definition is a straightforward, brute-force query stored in the `sql` folder next to the code it
specifies. The tests compare their outputs. A definition can declare dependencies on other definitions
with a `-- uses: first, second` line; the raw tables are available as views of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def get_definition_sql(name: str) -> str:
    """Return the full SQL statement for a definition, including its dependencies."""
    return prepend_definitions(_read_definition(name))


def prepend_definitions(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in dependencies:
                resolve_dependencies(body := _read_definition(name))
                dependencies[name] = body

    resolve_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _read_definition(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
