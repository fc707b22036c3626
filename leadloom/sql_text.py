"""Reference SQL that defines each query's result, in the DuckDB dialect.

Each statement is stored in a `sql` folder next to the code it describes. A `{{name}}` placeholder
expands to the statement of that name, as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_sql(name: str) -> str:
    """Return the statement `name` with all placeholders recursively expanded."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
