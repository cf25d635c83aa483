"""DuckDB SQL that states the result of many of the named queries.

One file per query, named after it, each over views named like the tables
(log_lines, reload_lines, july_lines, august_lines, bronze_requests,
client_labels). Files over raw
lines start from the typed rows of ``rows_of_lines.sql``, written in as
``{rows:<table>}``. The tests compare each query with its SQL.
"""

from __future__ import annotations

import re
from importlib import resources

_ROWS = re.compile(r"\{rows:(\w+)\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def expand(text: str) -> str:
    """Replace each ``{rows:<table>}`` with the typed-row CTEs of that table."""
    fragment = _read("rows_of_lines")
    fragment = "\n".join(l for l in fragment.splitlines() if not l.startswith("--"))
    return _ROWS.sub(lambda m: fragment.replace("{source}", m.group(1)).strip(), text)


def query_sql(name: str) -> str:
    """The SQL of one named query, ready for DuckDB."""
    return expand(_read(name))


def names() -> list[str]:
    """Names of the queries that have SQL."""
    files = resources.files(__package__).iterdir()
    return sorted(
        f.name[: -len(".sql")] for f in files if f.name.endswith(".sql") and f.name != "rows_of_lines.sql"
    )


def all_queries() -> dict[str, str]:
    return {n: query_sql(n) for n in names()}
