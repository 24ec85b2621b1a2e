"""Reference SQL for the registered queries, gathered from the per-module constants."""

from __future__ import annotations

from . import balance_sql, demand_sql, procurement_sql, reporting_sql


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL over the raw tables registered as views under their names."""
    return {**procurement_sql.SQL, **reporting_sql.SQL, **demand_sql.SQL, **balance_sql.SQL}
