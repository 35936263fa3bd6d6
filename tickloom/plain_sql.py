"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each statement is stored in the `sql` directory of its query's package and provides the expected results for tests.
"""

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> set[str]:
    return set(_files())


def render_sql(name: str) -> str:
    """Load the statement `name` and recursively expand each `{other_name}` placeholder into a subquery."""
    statement = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{render_sql(match[1])})", statement
    )
