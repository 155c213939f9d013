"""Report runs: every named report at once, paging and markup stripping.

A report is any entry function of :mod:`basketry.plans.jobs` that takes
``(spark, input_dir)`` and returns a DataFrame over the warehouse.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import strip_tags
from basketry.operators import customers, drivers, reports
from basketry.plans import jobs
from basketry.plans.etl import run_concurrently
from basketry.session import new_folder
from basketry.sources.tables import read_csv_table, write_csv, write_table

ReportFn = Callable[[SparkSession, str], DataFrame]

# The named reports over the loaded warehouse, in the order they are written.
REPORTS: dict[str, ReportFn] = {
    "kpi_summary": jobs.kpi_summary_job,
    "daily_revenue": jobs.daily_revenue_job,
    "monthly_revenue": jobs.monthly_revenue_job,
    "revenue_by_city": jobs.revenue_by_city_job,
    "revenue_by_state": jobs.revenue_by_state_job,
    "revenue_by_category": jobs.revenue_by_category_job,
    "revenue_by_sub_category": jobs.revenue_by_sub_category_job,
    "status_distribution": jobs.status_distribution_job,
    "orders_by_status": jobs.orders_by_status_job,
    "payment_share": jobs.payment_share_job,
    "payment_analysis": jobs.payment_analysis_job,
    "core_metrics_daily": jobs.core_metrics_daily_job,
    "product_performance": jobs.product_performance_job,
    "location_analysis": jobs.location_analysis_job,
    "order_value_buckets": jobs.order_value_buckets_job,
    "order_value_stats": jobs.order_value_stats_job,
    "aov_by_category": jobs.aov_by_category_job,
    "aov_by_purchase_type": jobs.aov_by_purchase_type_job,
    "aov_by_segment": jobs.aov_by_segment_job,
    "frequency_by_category": jobs.frequency_by_category_job,
    "revenue_trend": jobs.revenue_trend_job,
    "clv_extremes": jobs.clv_extremes_job,
    "order_span_summary": jobs.order_span_summary_job,
    "repeat_breakdown": jobs.repeat_breakdown_job,
    "first_order_age": jobs.first_order_age_job,
    "customer_revenue_rank": jobs.customer_revenue_rank_job,
    "revenue_contribution": jobs.revenue_contribution_job,
    "pareto_cut": jobs.pareto_cut_job,
    "time_between_orders": jobs.time_between_orders_job,
    "gap_stats": jobs.gap_stats_job,
    "rfm_segments": jobs.rfm_segments_job,
    "rfm_segment_summary": jobs.rfm_segment_summary_job,
    "high_risk_customers": jobs.high_risk_customers_job,
    "median_segments": jobs.median_segments_job,
    "revenue_tiers": jobs.revenue_tiers_job,
    "tier_stats": jobs.tier_stats_job,
    "cohort_retention": jobs.cohort_retention_job,
    "cohort_matrix": jobs.cohort_matrix_job,
    "retention_summary": jobs.retention_summary_job,
    "churn_list": jobs.churn_list_job,
    "top_customers_by_revenue": jobs.top_customers_by_revenue_job,
    "revenue_anomalies": jobs.revenue_anomalies_job,
    "monthly_driver_metrics": jobs.monthly_driver_metrics_job,
    "driver_changes": jobs.driver_changes_job,
    "driver_elasticity": jobs.driver_elasticity_job,
    "alert_rules": jobs.alert_rules_job,
    "top_products": jobs.top_products_job,
    "insight_facts": jobs.insight_facts_job,
    "scenario_scoring": jobs.scenario_scoring_job,
    "data_ranges": jobs.data_ranges_job,
    "filtered_revenue_report": jobs.filtered_revenue_report_job,
    "customer_segments_table": jobs.customer_segments_table_job,
    "customer_rollup": jobs.customer_rollup_job,
    "revenue_by_category_month": jobs.revenue_by_category_month_job,
    "approx_revenue_tiers": jobs.approx_revenue_tiers_job,
    "approx_daily_active_customers": jobs.approx_daily_active_customers_job,
}

# Reports that are made from the result of another one, which a run has already written.
FOLLOW_UPS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "top_products": ("product_performance", reports.top_products),
    "frequency_by_category": ("filtered_revenue_report", reports.purchase_frequency),
    "gap_stats": ("time_between_orders", customers.gap_stats),
    "rfm_segment_summary": ("rfm_segments", customers.rfm_segment_summary),
    "high_risk_customers": ("rfm_segments", customers.high_risk_customers),
    "median_segments": ("rfm_segments", customers.median_segments),
    "tier_stats": ("revenue_tiers", customers.tier_stats),
    "cohort_matrix": ("cohort_retention", customers.cohort_matrix),
    "retention_summary": ("cohort_retention", customers.retention_summary),
    "driver_changes": ("monthly_driver_metrics", drivers.driver_changes),
    "driver_elasticity": ("monthly_driver_metrics", drivers.fitted_elasticity),
}


def run_all_reports(spark: SparkSession, input_dir: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Compute every named report and write each to ``target/<name>``.

    ``fmt`` is 'parquet' or 'csv' (with a header).  Returns one row per
    report: report_name, rows (of the written result) and path.  Of Parquet
    results, the ``FOLLOW_UPS`` read the report they are made from as written.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError("fmt must be 'parquet' or 'csv'")

    def write_one(name: str) -> Callable[[], DataFrame]:
        def run() -> DataFrame:
            path = os.path.join(target, name)
            if name in later:
                source, make = FOLLOW_UPS[name]
                result = make(written[source])
            else:
                result = REPORTS[name](spark, input_dir)
            if fmt == "csv":
                write_csv(result, path)
                return read_csv_table(spark, path, result.schema)
            write_table(result, path)
            return spark.read.parquet(path)

        return run

    # The warehouse is built once before the reports run side by side.
    jobs.warehouse_for(spark, input_dir)
    # Text in CSV files may be cut at line breaks when it is read back.
    later = [name for name in FOLLOW_UPS if fmt == "parquet" and name in REPORTS]
    written = run_concurrently({name: write_one(name) for name in REPORTS if name not in later})
    written |= run_concurrently({name: write_one(name) for name in later})
    parts = [
        written[name]
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report_name"), "rows", F.lit(os.path.join(target, name)).alias("path"))
        for name in REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_reports_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every named report, written to a fresh folder of the session's work area."""
    return run_all_reports(spark, input_dir, new_folder(spark, "reports"))


def page(df: DataFrame, order_by: list[str] | None = None, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page of ``df`` in a stable order.

    ``order_by`` columns come first; all remaining columns follow as
    tie-breakers, so the order is total and pages never overlap or skip.
    Spark keeps only ``offset + limit`` rows per partition (top-k), so a
    page never sorts the whole result on one task.
    """
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in first]
    keys = [F.col(c).asc_nulls_first() for c in first + rest]
    return df.orderBy(*keys).offset(offset).limit(limit)


def page_results(
    spark: SparkSession, input_dir: str, report: str = "customer_revenue_rank", limit: int = 20, offset: int = 0
) -> DataFrame:
    """Page ``offset // limit`` of a named report, in order of its leading columns."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}")
    df = REPORTS[report](spark, input_dir)
    return page(df, None, limit, offset)


def page_results_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first 20 customers of the revenue ranking, by customer id."""
    return page_results(spark, input_dir, "customer_revenue_rank", 20, 0)


def strip_markup(df: DataFrame) -> DataFrame:
    """Remove ``<...>`` tags from every text column; other columns unchanged."""
    return df.select(
        [
            strip_tags(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def strip_markup_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The RFM report with markup removed from its text columns (names, segments)."""
    return strip_markup(jobs.rfm_segments_job(spark, input_dir))
