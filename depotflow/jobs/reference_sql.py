"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each ``<job>.sql`` file beside the job modules computes that job's result from
the source tables registered as views under their own names.  Some of them call
``repair(text)``, the legacy-text repair, which the caller registers as a scalar
function (the test suite does so with ``depotflow.functions.text.repair_value``);
the others run on plain DuckDB.
"""

from __future__ import annotations

from importlib import resources


def _all() -> dict[str, str]:
    folder = resources.files("depotflow.jobs")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }


def _needs_repair(sql: str) -> bool:
    return "repair(" in sql


def plain_sql() -> dict[str, str]:
    """SQL that runs on plain DuckDB."""
    return {name: sql for name, sql in _all().items() if not _needs_repair(sql)}


def sql_with_repair() -> dict[str, str]:
    """SQL that needs the ``repair`` scalar function registered."""
    return {name: sql for name, sql in _all().items() if _needs_repair(sql)}
