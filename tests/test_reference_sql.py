"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import diff, duck_rows
from conftest import folder

from supplylens import catalog
from supplylens.plans.reference import reference_sql

ORDERED = {"planned_vs_procured", "procurement_reconciliation_job", "gap_series"}
SQL = reference_sql()


@pytest.mark.parametrize("table_folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, table_folder):
    tables = folder(table_folder)
    df = getattr(catalog, name)(spark, tables)
    cols, expected = duck_rows(tables, SQL[name])
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected, name in ORDERED)
    assert problem is None, problem
