"""DuckDB SQL reference implementations of the jobs and reports.

Each query lives in the ``sql`` directory next to the code it describes, and is written for
clarity rather than scale. Tests compare the Spark results against these queries, which read the
raw feeds through views of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).parent

_FEED_DATE = (
    r"(CASE WHEN regexp_full_match(\1, '[0-9]{8}') AND \1 >= '0001' "
    r"THEN try_strptime(\1, '%Y%m%d')::DATE END)"
)


def _resolve_shared_views(sql: str) -> dict[str, str]:
    """Recursively load the views named in ``-- uses:`` lines, in dependency order."""
    views = {}
    for view_names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in view_names.split(", "):
            view_sql = (PACKAGE / "sql" / f"{name}.sql").read_text("utf-8")
            views |= _resolve_shared_views(view_sql) | {name: view_sql}
    return views


def read_sql(path: Path) -> str:
    """Read a query, inlining shared views as CTEs and expanding ``feed_date(column)`` macros."""
    sql = path.read_text("utf-8")
    ctes = [
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_shared_views(sql).items()
    ]
    if ctes:
        sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"
    return re.sub(r"feed_date\(([\w.]+)\)", _FEED_DATE, sql)


def sql_for(name: str) -> str:
    """Return the reference query for the job or report with this function name."""
    (path,) = PACKAGE.glob(f"*/**/sql/{name}.sql")
    return read_sql(path)
