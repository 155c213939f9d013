"""Physical-plan properties of the reports: JVM-only, pruned scans, broadcast dimensions."""

from __future__ import annotations

import inspect
import os

import pytest

from basketry.plans import jobs
from basketry.operators import reports
from tests.helpers import assert_same_rows, rows_of

SKIP = {"clean_raw_extracts_job", "load_staging_job", "customer_segments_table_job"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.endswith("_job") and n not in SKIP)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, folder, name):
    plan = executed_plan(getattr(jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{name} evaluates Python: {marker}"


def test_fact_scan_reads_only_needed_columns(spark, folder):
    df = jobs.revenue_by_city_job(spark, folder)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan parquet" in line]
    assert scans and all("net_amount" not in s and "product_id" not in s for s in scans)


def test_date_filter_prunes_month_partitions(spark, folder):
    wh = jobs.warehouse_for(spark, folder)
    df = reports.filtered_revenue_report(wh.fact, wh.dims["dim_products"], start="2025-03-01", end="2025-03-31")
    plan = executed_plan(df)
    assert "PartitionFilters: [isnotnull(order_month" in plan and "2025-03" in plan


def test_product_dimension_is_broadcast(spark, folder):
    plan = executed_plan(jobs.revenue_by_category_job(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["rfm_segments_job", "churn_list_job", "customer_revenue_rank_job", "repeat_breakdown_job"])
def test_customer_reports_read_the_customer_summary(spark, folder, name):
    plan = executed_plan(getattr(jobs, name)(spark, folder))
    scans = [line.split("]")[0] for line in plan.split("\n") if "FileScan parquet" in line]
    summary_only = ("last_order_date#", "order_value#", "orders#", "lines#")
    assert any(any(c in s for c in summary_only) for s in scans)
    assert not any("order_id#" in s or "net_amount#" in s for s in scans)


def test_follow_ups_are_made_from_the_written_report(spark, folder, tmp_path, monkeypatch):
    from basketry.plans import runs

    first = ("revenue_tiers", "cohort_retention", "monthly_driver_metrics", "time_between_orders", "filtered_revenue_report")
    chosen = {n: f for n, f in runs.REPORTS.items() if n in first or runs.FOLLOW_UPS.get(n, ("",))[0] in first}
    expected = {n: f(spark, folder) for n, f in chosen.items() if n not in first}
    expected = {n: rows_of([r.asDict() for r in df.collect()], df.columns) for n, df in expected.items()}
    anew = lambda *_: pytest.fail("computed anew")
    monkeypatch.setattr(runs, "REPORTS", {n: f if n in first else anew for n, f in chosen.items()})
    runs.run_all_reports(spark, folder, str(tmp_path))
    assert len(expected) == 7
    for name, rows in expected.items():
        made = spark.read.parquet(str(tmp_path / name))
        assert_same_rows(rows_of([r.asDict() for r in made.collect()], made.columns), rows)
