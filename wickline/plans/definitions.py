"""Reference DuckDB SQL definitions of each query's expected result, not optimized for scale.

Tests compare query results against these definitions. Within a definition, ``@name`` expands to the named
definition as a subquery. Definitions in ``shared`` may reference tables such as ``candles``, which the calling
definition must provide as CTEs in its own ``WITH`` clause.
"""

import re
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent


def list_definition_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        path.stem
        for path in _DEFINITIONS_DIR.glob("*/*.sql")
        if path.parent.name != "shared"
    )


def load_definition(name: str) -> str:
    """Load a definition as one self-contained SQL statement, recursively expanding ``@name`` references."""
    [path] = _DEFINITIONS_DIR.glob(f"*/{name}.sql")
    return re.sub(
        r"@(\w+)",
        lambda match: f"(\n{load_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
