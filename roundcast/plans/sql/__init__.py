"""Reference implementations of the named queries in DuckDB SQL, over views of the same tables.

The statements are not optimized. They document the exact semantics, and the tests compare the
Spark queries against them. A ``$name`` placeholder expands to the statement in ``name.sql``.
"""

import re
from importlib import resources


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Fitted and randomized queries have none."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_statement(match.group(1))})", sql
    )
