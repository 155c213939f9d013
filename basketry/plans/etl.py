"""Whole ETL jobs: clean the raw extracts, stage them, load the star schema.

Each job writes its tables under a target folder and returns DataFrames that
read them back, so later steps start from materialised data (cut lineage,
survive executor loss) and Parquet pushdown applies.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import cleaning, customers, profiling, warehouse
from basketry.operators import reports
from basketry.session import materialize
from basketry.sources.tables import RawTables, read_if_present, write_table

CLEAN_NAMES = ["customers", "products", "orders", "order_items"]
RAW_OF_CLEAN = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
}
DIM_NAMES = ["dim_customers", "dim_products", "dim_location", "dim_payment", "dim_status", "dim_time"]


PARALLEL_JOBS = 4


def run_concurrently(tasks: dict[str, Callable[[], object]], workers: int = PARALLEL_JOBS) -> dict[str, object]:
    """Run independent Spark actions from a few driver threads.

    Each task submits its own jobs; the scheduler interleaves them, so small
    tables do not wait for one another.  Results are returned by name and
    the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def clean_builders(raw: RawTables, seed: int = cleaning.DEFAULT_SEED) -> dict[str, Callable[[], DataFrame]]:
    """One builder per clean table; customers and orders share the earliest customer rows."""
    earliest = cleaning.first_customers(raw.customers)
    return {
        "customers": lambda: cleaning.clean_customers(raw.customers, raw.orders, seed, earliest=earliest),
        "products": lambda: cleaning.clean_products(raw.products, raw.category_map, seed),
        "orders": lambda: cleaning.clean_orders(raw.orders, raw.customers, earliest_customers=earliest),
        "order_items": lambda: cleaning.clean_order_items(raw.order_items),
    }


def clean_all(raw: RawTables, seed: int = cleaning.DEFAULT_SEED) -> dict[str, DataFrame]:
    """The four clean tables of one set of raw extracts (lazy where possible)."""
    return {name: build() for name, build in clean_builders(raw, seed).items()}


def clean_raw_extracts(spark: SparkSession, raw: RawTables, target: str, seed: int = cleaning.DEFAULT_SEED) -> DataFrame:
    """Clean the four raw extracts and write them as tables under ``target``.

    Each clean table replaces earlier output at ``target/<name>``.  Missing
    values per column are written before (``target/_missing_before``) and
    after cleaning (``target/_missing_after``).  Returns one row per clean
    table with its row count and the row count of its raw input.
    """
    builders = clean_builders(raw, seed)

    def build_and_write(name: str) -> Callable[[], None]:
        return lambda: write_table(builders[name](), os.path.join(target, f"{name}.parquet"))

    tasks = {name: build_and_write(name) for name in CLEAN_NAMES}
    tasks["_missing_before"] = lambda: write_table(
        profiling.null_counts(raw.named()), os.path.join(target, "_missing_before")
    )
    run_concurrently(tasks)
    written = read_clean(spark, target)
    write_table(profiling.null_counts(written), os.path.join(target, "_missing_after"))
    raw_named = raw.named()
    parts = []
    for name in CLEAN_NAMES:
        raw_rows = raw_named[RAW_OF_CLEAN[name]].agg(F.count(F.lit(1))).scalar()
        parts.append(
            written[name]
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows", raw_rows.alias("raw_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_clean(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read clean tables written by :func:`clean_raw_extracts` by their declared schemas; nothing is inferred."""
    return {name: spark.read.schema(schemas.CLEAN_TABLES[name]).parquet(os.path.join(folder, f"{name}.parquet")) for name in CLEAN_NAMES}


def staging_frames(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean tables conformed to the staging schemas (order_ts back to a timestamp)."""
    out = dict(clean)
    # The text is UTC wall-clock time; read it back as that instant in any session time zone.
    instant = F.from_utc_timestamp(F.to_timestamp("order_ts", "yyyy-MM-dd HH:mm"), F.current_timezone())
    out["orders"] = clean["orders"].withColumn("order_ts", instant).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STAGING_ORDERS.fields]
    )
    return out


def load_staging(spark: SparkSession, clean_folder: str, target: str) -> DataFrame:
    """Read the clean extracts with declared schemas and replace the staging tables."""
    staged = staging_frames(read_clean(spark, clean_folder))
    parts = []
    for name in CLEAN_NAMES:
        write_table(staged[name], os.path.join(target, f"{name}.parquet"))
        parts.append(
            spark.read.parquet(os.path.join(target, f"{name}.parquet")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Warehouse:
    """Handles on a loaded star schema (fact partitioned by order month)."""

    root: str
    fact: DataFrame
    dims: dict[str, DataFrame]
    clean: dict[str, DataFrame] = field(default_factory=dict)
    customer_summary: DataFrame | None = None
    order_summary: DataFrame | None = None
    staging: dict[str, DataFrame] = field(default_factory=dict)

    @property
    def fact_rows(self) -> DataFrame:
        """The fact with exactly its business columns."""
        return self.fact.select(*schemas.FACT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """The stored tables by name: fact, dimensions and staging."""
        return {"fact_orders": self.fact_rows, **self.dims, **self.staging}


def open_warehouse(spark: SparkSession, root: str, clean: dict[str, DataFrame] | None = None) -> Warehouse:
    """Open the tables of a warehouse folder."""
    fact = spark.read.schema(schemas.FACT).parquet(os.path.join(root, "fact_orders"))
    dims = {name: spark.read.parquet(os.path.join(root, name)) for name in DIM_NAMES}
    summary = read_if_present(spark, os.path.join(root, "customer_summary"))
    kinds = schemas.CLEAN_TABLES | {"orders": schemas.STAGING_ORDERS}
    staging = {name: spark.read.schema(kinds[name]).parquet(os.path.join(root, "staging", f"{name}.parquet")) for name in CLEAN_NAMES}
    per_order = read_if_present(spark, os.path.join(root, "order_summary"))
    return Warehouse(root=root, fact=fact, dims=dims, clean=clean or {}, customer_summary=summary, order_summary=per_order, staging=staging)


def load_warehouse(spark: SparkSession, clean: dict[str, DataFrame], root: str) -> Warehouse:
    """Load clean tables into the star schema under ``root``; rerun adds nothing.

    Staging tables are replaced; dimensions and the fact only get rows whose
    key is new (append mode), ids of surrogate dimensions stay stable; the
    fact is partitioned by order month.  Afterwards the per-order rollup
    (``root/order_summary``) is built anew, and the per-customer rollup
    (``root/customer_summary``) is built from it or, on later loads, merged with
    the new rows; the post-load checks are written to ``root/_checks`` and the
    four analytics views are registered.
    """
    staged = staging_frames(clean)
    loaders = {
        "dim_customers": lambda ex: warehouse.load_dim_customers(clean["customers"], ex),
        "dim_products": lambda ex: warehouse.load_dim_products(clean["products"], ex),
        "dim_location": lambda ex: warehouse.load_dim_location(clean["orders"], ex),
        "dim_payment": lambda ex: warehouse.load_dim_payment(clean["orders"], ex),
        "dim_status": lambda ex: warehouse.load_dim_status(clean["orders"], ex),
        "dim_time": lambda ex: warehouse.load_dim_time(clean["orders"], ex),
    }

    def load_dim(name: str) -> Callable[[], None]:
        path = os.path.join(root, name)
        return lambda: write_table(loaders[name](read_if_present(spark, path)), path, mode="append")

    def stage(name: str) -> Callable[[], None]:
        return lambda: write_table(staged[name], os.path.join(root, "staging", f"{name}.parquet"))

    fact_path = os.path.join(root, "fact_orders")
    appended: dict[str, DataFrame] = {}

    def load_fact() -> None:
        candidates = warehouse.build_fact(clean["order_items"], clean["orders"], clean["products"], clean["customers"])
        existing = read_if_present(spark, fact_path)
        if existing is not None:
            candidates = materialize(candidates, "fact-candidates")  # read twice below
        new_rows = warehouse.new_fact_rows(candidates, existing)
        if existing is not None:
            # A later load: keep its (usually small) new rows and the orders they extend,
            # so the customer summary can be updated without reading the whole fact.
            new_rows = materialize(new_rows, "fact-appended")
            appended["rows"] = new_rows
            appended["counted"] = materialize(
                warehouse.present_keys(existing, new_rows, [schemas.FACT_PARTITION_COLUMN, "order_id"]),
                "fact-extended-orders",
            )
        # Group rows by month before writing, in pieces of the advisory size, so each
        # month gets a few well-sized files rather than one small file per task; rows
        # sorted by customer inside a file let row-group statistics skip data on lookups.
        write_table(
            new_rows.hint("rebalance", schemas.FACT_PARTITION_COLUMN).sortWithinPartitions(
                schemas.FACT_PARTITION_COLUMN, "customer_id", "order_id"
            ),
            fact_path,
            partition_by=[schemas.FACT_PARTITION_COLUMN],
            mode="append",
        )

    # The fact is built from the clean tables, not from the dimensions, so all load together.
    tasks = {"fact_orders": load_fact}
    tasks.update({name: load_dim(name) for name in DIM_NAMES})
    tasks.update({f"staging_{name}": stage(name) for name in CLEAN_NAMES})
    run_concurrently(tasks)
    wh = open_warehouse(spark, root, clean)
    summary_path = os.path.join(root, "customer_summary")

    def refresh_summaries() -> None:
        # The rollups the reports read, so each of them scans a table of orders or
        # customers, not of order lines.  The first load builds that of the customers from
        # that of the orders; later loads merge the previous one with their new rows.
        order_path = os.path.join(root, "order_summary")
        write_table(reports.order_rollup(wh.fact, *reports.ORDER_HEADER), order_path)
        per_order = spark.read.parquet(order_path)
        previous = wh.customer_summary
        if previous is None or "rows" not in appended:
            write_table(customers.customer_rollup(wh.fact, per_order), summary_path)
            return
        # A load that stopped between the fact and this step leaves the rollup behind for good.
        lines = (previous.agg(F.sum("lines")).first()[0] or 0) + appended["rows"].count()
        if lines != wh.fact.count():
            write_table(customers.customer_rollup(wh.fact, per_order), summary_path)
            return
        merged = customers.merge_customer_rollup(previous, appended["rows"], appended["counted"])
        # Written elsewhere first: the summary cannot be replaced while it is being read.
        write_table(materialize(merged, "customer-summary-next"), summary_path)

    run_concurrently(
        {
            "summaries": refresh_summaries,
            "checks": lambda: write_table(
                warehouse.post_load_checks(wh.fact_rows, wh.dims), os.path.join(root, "_checks")
            ),
        }
    )
    wh = open_warehouse(spark, root, clean)
    register_views(wh)
    return wh


def register_views(wh: Warehouse) -> None:
    """The four analytics views, as temporary views of this session."""
    reports.core_metrics_daily(wh.fact, orders=wh.order_summary).createOrReplaceTempView("core_metrics")
    reports.payment_view(wh.fact).createOrReplaceTempView("payment_analysis")
    reports.product_performance(wh.fact, wh.dims["dim_products"]).createOrReplaceTempView("product_performance")
    reports.location_analysis(wh.fact, wh.order_summary).createOrReplaceTempView("location_analysis")


def build_from_raw(spark: SparkSession, raw: RawTables, root: str, seed: int = cleaning.DEFAULT_SEED) -> Warehouse:
    """Clean ``raw`` into ``root/clean`` and load the warehouse under ``root/warehouse``."""
    clean_folder = os.path.join(root, "clean")
    clean_raw_extracts(spark, raw, clean_folder, seed).collect()
    clean = read_clean(spark, clean_folder)
    return load_warehouse(spark, clean, os.path.join(root, "warehouse"))
