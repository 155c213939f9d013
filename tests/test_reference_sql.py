"""Every report with reference SQL returns the same rows as DuckDB over the same raw tables.

Run over the regular extracts and over the small odd extracts, which carry
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from basketry.operators.sql import available, reference_sql
from basketry.plans import jobs
from tests.helpers import compare_with_sql, duckdb_over


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, f"{name}_job")(spark, folder)
    compare_with_sql(df, duckdb_over(folder), reference_sql(name))
