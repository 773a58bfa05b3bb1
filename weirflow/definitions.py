"""Reference definitions of each job's output in plain DuckDB SQL.

Each definition is named after its job and stored in the `sql` directory of the job's package.
Definitions favor readability over performance, and the tests compare job output against them.
Include a shared fragment with `{{ name }}` or `{{ name(argument) }}`; the argument replaces `$1`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_INNERMOST_PLACEHOLDER = re.compile(
    r"\{\{ (\w+)(?:\(((?:(?!\{\{).)*?)\))? \}\}", re.DOTALL
)


def has_sql_definition(name: str) -> bool:
    return any(_PACKAGE.glob(f"*/sql/{name}.sql"))


def load_sql_definition(name: str) -> str:
    """Return the SQL statement that computes the named job's output from the captured tables."""
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return expand_sql_fragments(path.read_text(encoding="utf-8"))
    raise KeyError(f"There is no SQL definition of {name}")


def expand_sql_fragments(sql: str) -> str:
    """Replace each placeholder with the shared SQL fragment it references."""

    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{load_sql_definition(match[1])})".replace("$1", f"({match[2]})")

    while _INNERMOST_PLACEHOLDER.search(sql):
        sql = _INNERMOST_PLACEHOLDER.sub(expand_placeholder, sql)
    return sql
