"""Every job runs over the odd extracts (nulls, repeated rows and keys) and yields named columns."""

from __future__ import annotations

import inspect
import os

import pytest

from basketry.plans import jobs, runs

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.endswith("_job"))


@pytest.mark.parametrize("name", JOBS + ["page_results_job", "strip_markup_job"])
def test_job_runs_on_odd_extracts(spark, data_root, name):
    fn = getattr(jobs, name, None) or getattr(runs, name)
    df = fn(spark, os.path.join(data_root, "odd"))
    assert df.count() >= 0
    assert len(set(df.columns)) == len(df.columns) and not any(c.startswith("_") for c in df.columns)
