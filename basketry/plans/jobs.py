"""One entry function per report or job, each taking ``(spark, input_dir)``.

``input_dir`` holds the raw extracts as Parquet (``raw_customers``,
``raw_products``, ``raw_orders``, ``raw_order_items``, ``category_map``,
``scenarios``).  Reports over the warehouse first make sure the extracts of
``input_dir`` have been cleaned and loaded in this session
(:func:`warehouse_for`): the ETL runs once, writes its tables to the
session's shared work folder, and every later report reads those tables.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import cleaning, customers, drivers, forecasts, orders, profiling, reports, warehouse
from basketry.plans import etl
from basketry.session import new_folder
from basketry.sources.tables import RawTables, read_raw_tables, write_table

_LOCK = threading.Lock()
_KEY_LOCKS: dict[tuple[str, str, str], threading.Lock] = {}
_BUILT: dict[tuple[str, str], etl.Warehouse] = {}
_CLEANED: dict[tuple[str, str], dict[str, DataFrame]] = {}

DEFAULT_YEAR = 2025


def _key(spark: SparkSession, input_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, os.path.abspath(input_dir))


def _lock_for(kind: str, key: tuple[str, str]) -> threading.Lock:
    """One lock per (kind, input): a second caller waits for the first build."""
    with _LOCK:
        return _KEY_LOCKS.setdefault((kind, *key), threading.Lock())


def raw_for(spark: SparkSession, input_dir: str) -> RawTables:
    return read_raw_tables(spark, input_dir)


def clean_for(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The clean tables of ``input_dir``, written once per session and read back."""
    key = _key(spark, input_dir)
    with _lock_for("clean", key):
        if key not in _CLEANED:
            folder = new_folder(spark, "clean")
            etl.clean_raw_extracts(spark, raw_for(spark, input_dir), folder).collect()
            _CLEANED[key] = etl.read_clean(spark, folder)
        return _CLEANED[key]


def warehouse_for(spark: SparkSession, input_dir: str) -> etl.Warehouse:
    """The warehouse loaded from ``input_dir`` in this session (built on first use)."""
    key = _key(spark, input_dir)
    with _lock_for("warehouse", key):
        if key not in _BUILT:
            _BUILT[key] = etl.load_warehouse(spark, clean_for(spark, input_dir), new_folder(spark, "warehouse"))
        return _BUILT[key]


def _fact(spark: SparkSession, input_dir: str) -> DataFrame:
    return warehouse_for(spark, input_dir).fact


def _dim(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return warehouse_for(spark, input_dir).dims[name]


def _rollup(spark: SparkSession, input_dir: str) -> DataFrame | None:
    return warehouse_for(spark, input_dir).customer_summary


def _orders(spark: SparkSession, input_dir: str) -> DataFrame | None:
    return warehouse_for(spark, input_dir).order_summary


# ------------------------------------------------------------------ cleaning


def clean_customers_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean customers: one row per customer with filled names, city and binned age."""
    return clean_for(spark, input_dir)["customers"]


def clean_products_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean products: standard category, title-cased sub-category, price range."""
    return clean_for(spark, input_dir)["products"]


def clean_orders_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean orders: one row per order with filled location, payment and status."""
    return clean_for(spark, input_dir)["orders"]


def clean_order_items_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean order lines: one typed line per order and product."""
    return clean_for(spark, input_dir)["order_items"]


def clean_raw_extracts_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run the whole cleaning job into a fresh folder; row counts per clean table."""
    return etl.clean_raw_extracts(spark, raw_for(spark, input_dir), new_folder(spark, "clean"))


def load_staging_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean the extracts, then replace the staging tables from the clean files."""
    clean_folder = new_folder(spark, "clean")
    etl.clean_raw_extracts(spark, raw_for(spark, input_dir), clean_folder).collect()
    return etl.load_staging(spark, clean_folder, new_folder(spark, "staging"))


def dedupe_raw_lines_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw order lines without repeats: first arrival per (order_id, product_id)."""
    return cleaning.dedupe_raw_lines(raw_for(spark, input_dir).order_items)


def drop_orphan_lines_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean lines whose product and order both exist."""
    c = clean_for(spark, input_dir)
    kept = warehouse.drop_orphan_lines(c["order_items"], c["products"], c["orders"])
    return kept.select(*schemas.CLEAN_ORDER_ITEMS.fieldNames())


def flat_order_lines_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean lines joined to their order and product, without dimensions."""
    c = clean_for(spark, input_dir)
    lines = c["order_items"].select("order_id", "product_id", "quantity", "net_amount")
    orders = c["orders"].select("order_id", "customer_id", "order_date", "total_amount")
    prods = c["products"].select("product_id", "category")
    joined = reports.join_dimension(lines.join(orders, "order_id", "inner"), prods, ["product_id"])
    return joined.select(
        "order_id", "customer_id", "order_date", "product_id", "category", "quantity", "net_amount", "total_amount"
    )


# ------------------------------------------------------------------ warehouse


def load_warehouse_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact after loading the star schema (a second load adds nothing)."""
    return warehouse_for(spark, input_dir).fact_rows


def dim_customers_incremental_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer dimension after an incremental load of the clean customers."""
    return _dim(spark, input_dir, "dim_customers").select(*warehouse.DIM_CUSTOMER_COLUMNS)


def dim_products_incremental_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product dimension after an incremental load of the clean products."""
    return _dim(spark, input_dir, "dim_products").select(*warehouse.DIM_PRODUCT_COLUMNS)


def dim_location_load_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Location dimension: distinct (city, state) with stable ids."""
    return _dim(spark, input_dir, "dim_location").select("location_id", "city", "state")


def dim_payment_load_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Payment dimension: distinct payment methods with stable ids."""
    return _dim(spark, input_dir, "dim_payment").select("payment_id", "payment_method")


def dim_status_load_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order-status dimension with stable ids."""
    return _dim(spark, input_dir, "dim_status").select("status_id", "order_status")


def dim_time_load_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar dimension of the order dates."""
    return _dim(spark, input_dir, "dim_time").select("date", "year", "month", "month_name")


def post_load_checks_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Table counts, distinct orders, orphans and duplicate keys of the warehouse."""
    wh = warehouse_for(spark, input_dir)
    return warehouse.post_load_checks(wh.fact_rows, wh.dims)


def orphan_report_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows without a dimension row, per dimension key."""
    wh = warehouse_for(spark, input_dir)
    return warehouse.orphan_counts(wh.fact_rows, wh.dims)


def schema_catalog_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tables and columns of the warehouse with the fact's date range."""
    return warehouse.schema_catalog(spark, warehouse_for(spark, input_dir).tables())


def customer_segments_table_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Threshold segments per customer, written as the customer_segments table."""
    wh = warehouse_for(spark, input_dir)
    path = os.path.join(wh.root, "customer_segments")
    write_table(customers.customer_segments_table(wh.fact, rollup=wh.customer_summary), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ profiling


def null_counts_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Missing values per column of the four raw extracts."""
    return profiling.null_counts(raw_for(spark, input_dir).named())


def duplicate_counts_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole-row and key repeats in the four raw extracts."""
    raw = raw_for(spark, input_dir)
    return profiling.duplicate_counts(
        {
            "raw_customers": (raw.customers, ["customer_id"]),
            "raw_products": (raw.products, ["product_id"]),
            "raw_orders": (raw.orders, ["order_id"]),
            "raw_order_items": (raw.order_items, ["order_id", "product_id"]),
        }
    )


def column_profile_job(spark: SparkSession, input_dir: str, table: str = "raw_orders") -> DataFrame:
    """Column profile of one raw extract (default: the order headers)."""
    return profiling.column_profile(raw_for(spark, input_dir).named()[table])


def describe_numeric_job(spark: SparkSession, input_dir: str, table: str = "raw_orders") -> DataFrame:
    """Numeric description of one raw extract (default: the order headers)."""
    return profiling.describe_numeric(raw_for(spark, input_dir).named()[table])


def describe_categorical_job(spark: SparkSession, input_dir: str, table: str = "raw_orders") -> DataFrame:
    """Text-column description of one raw extract (default: the order headers)."""
    return profiling.describe_categorical(raw_for(spark, input_dir).named()[table])


def correlation_matrix_job(spark: SparkSession, input_dir: str, table: str = "raw_orders") -> DataFrame:
    """Pairwise correlation of the numeric columns of one raw extract (default: the order headers)."""
    return profiling.correlation_matrix(raw_for(spark, input_dir).named()[table])


def histogram_job(
    spark: SparkSession, input_dir: str, table: str = "raw_orders", column: str = "total_amount", bins: int = 20
) -> DataFrame:
    """Equal-width histogram of one raw column (default: order value, 20 bins)."""
    return profiling.histogram(raw_for(spark, input_dir).named()[table], column, bins)


def value_counts_top_job(
    spark: SparkSession, input_dir: str, table: str = "raw_orders", column: str = "payment_method", n: int = 10
) -> DataFrame:
    """The commonest values of one raw column (default: payment method)."""
    return profiling.value_counts_top(raw_for(spark, input_dir).named()[table], column, n)


def distinct_pairs_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct (state, city) and (category, sub_category) pairs of the raw extracts."""
    raw = raw_for(spark, input_dir)
    return profiling.distinct_pairs(raw.orders, raw.products)


def orders_per_month_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw order rows per year and month."""
    return profiling.orders_per_month(raw_for(spark, input_dir).orders)


def top_product_by_units_job(spark: SparkSession, input_dir: str, n: int = 1) -> DataFrame:
    """Best-selling product by units, with attributes."""
    c = clean_for(spark, input_dir)
    return profiling.top_product_by_units(c["order_items"], c["products"], n)


def avg_net_by_product_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean net line amount per product."""
    return profiling.avg_net_by_product(clean_for(spark, input_dir)["order_items"])


def top_customers_by_orders_job(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Customers with most orders, with attributes."""
    c = clean_for(spark, input_dir)
    return profiling.top_customers_by_orders(c["orders"], c["customers"], n)


def most_active_state_job(spark: SparkSession, input_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The state in the top ten by both orders and revenue in ``year``."""
    return profiling.most_active_state(clean_for(spark, input_dir)["orders"], year)


def top_products_by_revenue_job(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Products with the largest net revenue, with brand."""
    c = clean_for(spark, input_dir)
    return profiling.top_products_by_revenue(c["order_items"], c["products"], n)


# ------------------------------------------------------------------ fact reports


def daily_revenue_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order value per order day."""
    return reports.daily_revenue(_fact(spark, input_dir))


def monthly_revenue_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order value per calendar month."""
    return reports.monthly_revenue(_fact(spark, input_dir))


def revenue_by_city_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order value per ship-to city."""
    return reports.revenue_by_city(_fact(spark, input_dir))


def revenue_by_state_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order value per state."""
    return reports.revenue_by_state(_fact(spark, input_dir))


def revenue_by_category_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order value per product category."""
    return reports.revenue_by_category(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"))


def revenue_by_sub_category_job(spark: SparkSession, input_dir: str, within: str | None = None) -> DataFrame:
    """Order value per product sub-category (optionally within one category)."""
    return reports.revenue_by_sub_category(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"), within)


def status_distribution_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of fact rows per order status."""
    return reports.status_distribution(_fact(spark, input_dir))


def payment_share_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue, orders and revenue share per payment method."""
    return reports.payment_share(_fact(spark, input_dir), _orders(spark, input_dir))


def payment_analysis_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders, revenue, mean order value and buyers per payment method."""
    return reports.payment_analysis(_fact(spark, input_dir), _orders(spark, input_dir))


def orders_by_status_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows per order status."""
    return reports.orders_by_status(_fact(spark, input_dir))


def core_metrics_daily_job(spark: SparkSession, input_dir: str, days: int | None = None) -> DataFrame:
    """Orders, active customers, net revenue and order value per day."""
    return reports.core_metrics_daily(_fact(spark, input_dir), days, _orders(spark, input_dir))


def product_performance_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders, units, net revenue and mean line value per product."""
    return reports.product_performance(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"))


def top_products_job(spark: SparkSession, input_dir: str, metric: str = "total_revenue", n: int = 10) -> DataFrame:
    """Top products by a chosen performance metric."""
    return reports.top_products(product_performance_job(spark, input_dir), metric, n)


def location_analysis_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders, net revenue and buyers per (city, state)."""
    return reports.location_analysis(_fact(spark, input_dir), _orders(spark, input_dir))


def kpi_summary_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline numbers of the fact."""
    return reports.kpi_summary(_fact(spark, input_dir), _orders(spark, input_dir))


def revenue_trend_job(spark: SparkSession, input_dir: str, granularity: str = "day") -> DataFrame:
    """Net revenue and orders per day, week or month."""
    return reports.revenue_trend(_fact(spark, input_dir), granularity, _orders(spark, input_dir))


def data_ranges_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Date range and order value range of the fact."""
    return reports.data_ranges(_fact(spark, input_dir))


def order_value_buckets_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fact rows by order value bucket."""
    return reports.order_value_buckets(_fact(spark, input_dir))


def order_value_stats_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Max, min, mean and median order value."""
    return reports.order_value_stats(_fact(spark, input_dir))


def aov_by_category_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean net line value per category."""
    return reports.aov_by_category(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"))


def aov_by_purchase_type_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean order value of single-line and multi-line orders."""
    return reports.aov_by_purchase_type(_fact(spark, input_dir), _orders(spark, input_dir))


def frequency_by_category_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Purchase frequency and order value per category."""
    return reports.frequency_by_category(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"))


def filtered_revenue_report_job(
    spark: SparkSession, input_dir: str, start=None, end=None, city: str | None = None, category: str | None = None
) -> DataFrame:
    """Net revenue by category under a cross-filter (no filter by default)."""
    return reports.filtered_revenue_report(
        _fact(spark, input_dir), _dim(spark, input_dir, "dim_products"), start, end, city, category
    )


def revenue_by_category_month_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Net revenue, order value and orders per category and month."""
    return reports.revenue_by_category_month(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"))


def late_line_arrivals_job(spark: SparkSession, input_dir: str, hours: int = 36) -> DataFrame:
    """Order lines per load day that arrived more than 36 hours after their order."""
    raw = raw_for(spark, input_dir)
    return reports.late_line_arrivals(raw.orders, raw.order_items, hours)


def approx_daily_active_customers_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct buyers and orders per day and month."""
    return reports.approx_daily_active_customers(_fact(spark, input_dir))


def customer_orders_lookup_job(spark: SparkSession, input_dir: str, customer_id: int | None = None) -> DataFrame:
    """All fact rows of one customer (default: the smallest customer id in the fact)."""
    fact = _fact(spark, input_dir)
    if customer_id is None:
        first = fact.select(F.min("customer_id")).first()[0]
        customer_id = -1 if first is None else int(first)
    return reports.customer_orders_lookup(fact, _dim(spark, input_dir, "dim_customers"), customer_id)


# ------------------------------------------------------------------ customers


def customer_rollup_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per customer: first and last order date, orders, lines, net and order value."""
    return _rollup(spark, input_dir)


def clv_extremes_job(spark: SparkSession, input_dir: str, n: int = 5) -> DataFrame:
    """Highest and lowest lifetime net revenue customers."""
    return customers.clv_extremes(_fact(spark, input_dir), _dim(spark, input_dir, "dim_customers"), n, rollup=_rollup(spark, input_dir))


def order_span_summary_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Share of customers ordering over more than 30 days."""
    return customers.order_span_summary(_fact(spark, input_dir), rollup=_rollup(spark, input_dir))


def repeat_breakdown_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-time, repeat and loyal customers."""
    return customers.repeat_breakdown(_fact(spark, input_dir), rollup=_rollup(spark, input_dir))


def first_order_age_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """First order date and month component since it."""
    return customers.first_order_age(_fact(spark, input_dir), as_of, rollup=_rollup(spark, input_dir))


def customer_revenue_rank_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """All customers ranked by order value."""
    return customers.customer_revenue_rank(
        _fact(spark, input_dir), _dim(spark, input_dir, "dim_customers"), rollup=_rollup(spark, input_dir)
    )


def revenue_contribution_job(spark: SparkSession, input_dir: str, ties: str = "range") -> DataFrame:
    """Pareto table of customer revenue."""
    return customers.revenue_contribution(_fact(spark, input_dir), ties, rollup=_rollup(spark, input_dir))


def pareto_cut_job(spark: SparkSession, input_dir: str, share: float = 80.0) -> DataFrame:
    """Share of customers making up 80 percent of revenue."""
    return customers.pareto_cut(_fact(spark, input_dir), share, rollup=_rollup(spark, input_dir))


def time_between_orders_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days between consecutive fact rows of each customer."""
    return customers.time_between_orders(_fact(spark, input_dir))


def gap_stats_job(spark: SparkSession, input_dir: str, min_days: int = 7) -> DataFrame:
    """Summary of purchase gaps longer than a week."""
    return customers.gap_stats(time_between_orders_job(spark, input_dir), min_days)


def rfm_segments_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency, monetary and segment per customer."""
    return customers.rfm_segments(
        _fact(spark, input_dir), _dim(spark, input_dir, "dim_customers"), as_of, rollup=_rollup(spark, input_dir)
    )


def rfm_segment_summary_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Customer count and means per RFM segment."""
    return customers.rfm_segment_summary(rfm_segments_job(spark, input_dir))


def high_risk_customers_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """At-risk customers above the 90th percentile of monetary value."""
    return customers.high_risk_customers(rfm_segments_job(spark, input_dir))


def median_segments_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fallback segments from medians."""
    return customers.median_segments(rfm_segments_job(spark, input_dir))


def revenue_tiers_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quartile revenue tiers."""
    return customers.revenue_tiers(_fact(spark, input_dir), rollup=_rollup(spark, input_dir))


def approx_revenue_tiers_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quartile revenue tiers from approximate quartiles."""
    return customers.approx_revenue_tiers(_fact(spark, input_dir), rollup=_rollup(spark, input_dir))


def tier_stats_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Box statistics per revenue tier."""
    return customers.tier_stats(revenue_tiers_job(spark, input_dir))


def cohort_retention_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort retention by first-order month and month number."""
    return customers.cohort_retention(_fact(spark, input_dir), rollup=_rollup(spark, input_dir))


def cohort_matrix_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort retention heat-map."""
    return customers.cohort_matrix(cohort_retention_job(spark, input_dir))


def retention_summary_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retention statistics per month number."""
    return customers.retention_summary(cohort_retention_job(spark, input_dir))


def churn_list_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """Customers silent for more than 30 days."""
    return customers.churn_list(
        _fact(spark, input_dir), _dim(spark, input_dir, "dim_customers"), as_of, rollup=_rollup(spark, input_dir)
    )


def aov_by_segment_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """Mean order value per recency/frequency segment."""
    return customers.aov_by_segment(_fact(spark, input_dir), as_of, rollup=_rollup(spark, input_dir))


def top_customers_by_revenue_job(spark: SparkSession, input_dir: str, n: int = 10) -> DataFrame:
    """Top customers by net revenue with a display name."""
    return customers.top_customers_by_revenue(
        _fact(spark, input_dir), _dim(spark, input_dir, "dim_customers"), n, rollup=_rollup(spark, input_dir)
    )


# ------------------------------------------------------------------ drivers and alerts


def monthly_driver_metrics_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly revenue drivers."""
    return drivers.monthly_driver_metrics(_fact(spark, input_dir), orders=_orders(spark, input_dir))


def driver_changes_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Month-over-month change of revenue and drivers."""
    return drivers.driver_changes(monthly_driver_metrics_job(spark, input_dir))


def driver_elasticity_job(spark: SparkSession, input_dir: str, by: str | None = None) -> DataFrame:
    """Sensitivity of revenue change to each driver (overall by default)."""
    return drivers.driver_elasticity(
        _fact(spark, input_dir), _dim(spark, input_dir, "dim_products"), by, _orders(spark, input_dir)
    )


def scenario_scoring_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue uplift of each what-if scenario."""
    raw = raw_for(spark, input_dir)
    fact, per_order = _fact(spark, input_dir), _orders(spark, input_dir)
    return drivers.scenario_scoring(
        raw.scenarios, drivers.driver_elasticity(fact, orders=per_order), reports.kpi_summary(fact, per_order)
    )


def revenue_anomalies_job(spark: SparkSession, input_dir: str, threshold: float = -20.0) -> DataFrame:
    """Days whose order value fell more than 20 percent."""
    return drivers.revenue_anomalies(daily_revenue_job(spark, input_dir), threshold)


def alert_rules_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Revenue drop, low repeat rate and VIP churn alerts."""
    return drivers.alert_rules(
        revenue_anomalies_job(spark, input_dir), repeat_breakdown_job(spark, input_dir), high_risk_customers_job(spark, input_dir)
    )


def insight_facts_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Numbers behind the business summary."""
    return drivers.insight_facts(
        _fact(spark, input_dir),
        _dim(spark, input_dir, "dim_products"),
        repeat_breakdown_job(spark, input_dir),
        clv_extremes_job(spark, input_dir),
        revenue_anomalies_job(spark, input_dir),
        high_risk_customers_job(spark, input_dir),
    )


# ------------------------------------------------------------------ orders and their lines


def order_status_history_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Status of every order over time, from its re-sent rows."""
    return orders.order_status_history(raw_for(spark, input_dir).orders)


def revenue_after_cancellations_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Booked revenue per order month and payment method: lost, kept or still open."""
    return orders.revenue_after_cancellations(_fact(spark, input_dir), order_status_history_job(spark, input_dir))


def rejected_lines_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order lines that never reached the fact, with the reason; written as the rejected_lines table."""
    wh = warehouse_for(spark, input_dir)
    path = os.path.join(wh.root, "rejected_lines")
    write_table(orders.rejected_lines(raw_for(spark, input_dir).order_items, wh.clean, wh.fact), path)
    return spark.read.parquet(path)


def products_bought_together_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Products bought in one order: how often, and how much more often than by chance."""
    return orders.products_bought_together(_fact(spark, input_dir))


def weekly_cohort_retention_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cohort retention by first-order week and whole months since."""
    return customers.weekly_cohort_retention(_fact(spark, input_dir), rollup=_rollup(spark, input_dir))


def anomaly_root_causes_job(spark: SparkSession, input_dir: str, threshold: float = -20.0) -> DataFrame:
    """Revenue drops broken down by city, category, payment method and order status."""
    return drivers.anomaly_root_causes(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"), threshold)


def dashboard_cube_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Headline numbers for every cross-filter of month, city and category."""
    return reports.dashboard_cube(_fact(spark, input_dir), _dim(spark, input_dir, "dim_products"))


def churn_probability_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """Probability that a customer stays away for 90 days; written as the churn_risk_customers table."""
    wh = warehouse_for(spark, input_dir)
    path = os.path.join(wh.root, "churn_risk_customers")
    write_table(forecasts.churn_probability(wh.fact, wh.dims["dim_customers"], as_of), path)
    return spark.read.parquet(path)


def product_demand_forecast_job(spark: SparkSession, input_dir: str, as_of=None) -> DataFrame:
    """Units of each product expected in the next 28 days."""
    return forecasts.product_demand_forecast(_fact(spark, input_dir), as_of)
