"""Reports that are stored with a growing warehouse and follow each load.

Fact rows are only ever added, so totals per payment method, product and place
take the new rows' part on top of what was stored.  Orders and customers that
were counted before are told apart by their keys.  The daily metrics and the
checks are computed anew for the order months that the load touched; files of
other months aren't read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.functions.columns import round_money
from basketry.operators import reports
from basketry.operators.warehouse import new_keys
from basketry.plans.etl import run_concurrently
from basketry.session import materialize
from basketry.sources.extracts import DAY
from basketry.sources.versions import VersionedTables

MONTH = "order_month"
REPORTS = ("core_metrics_daily", "payment_analysis", "product_performance", "location_analysis")

_total = lambda column: F.sum(column).cast("decimal(20,2)").alias(column)


def _count(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _added_up(keys: list[str], money: list[str], counts: list[str], *parts: DataFrame | None) -> DataFrame:
    """The sums per ``keys`` over several partial tables; a column that a part lacks adds nothing."""
    every, *more = [p for p in parts if p is not None]
    for part in more:
        every = every.unionByName(part, allowMissingColumns=True)
    return every.groupBy(*keys).agg(*[_total(m) for m in money], *[F.sum(c).cast("long").alias(c) for c in counts])


def refresh(store: VersionedTables, load: str) -> None:
    """Bring all stored reports, the ledger of months and the monthly checks up to the fact rows that ``load`` stored."""
    # The declared schema also holds for a load on which no row landed.
    schema = T.StructType([*schemas.FACT.fields, T.StructField(DAY, T.DateType())])
    rows = store.spark.read.schema(schema).parquet(store.path("fact_orders", load))
    months = [r[0] for r in rows.select(MONTH).distinct().collect()]  # one value per calendar month
    earlier = store.every("fact_orders")
    known = None if earlier is None else earlier.where(F.col(MONTH).isin(months))
    every = store.every("fact_orders", load)
    touched = rows if every is None else every.where(F.col(MONTH).isin(months))

    # Each order of the load once, and the few of them that had rows before: the reports below share both.
    header = [MONTH, "payment_method", "city", "state"]
    per_order = materialize(reports.order_rollup(rows, *header), "load-orders")
    if known is not None:
        loaded = per_order.select(MONTH, "order_id").distinct()
        known = materialize(known.select("order_id", *header).join(loaded, [MONTH, "order_id"], "left_semi").distinct(), "extended-orders")

    def counted(keys: list[str], table: str) -> DataFrame:
        """Customers of new rows that had not bought with these ``keys`` before, kept for the next load."""
        fresh = new_keys(per_order.select(*keys, "customer_id").distinct(), store.every(table), [*keys, "customer_id"])
        store.add(table, load, fresh)
        return _count(store.spark.read.parquet(store.path(table, load)), keys, "unique_customers")

    def orders(keys: list[str]) -> DataFrame:
        columns = [MONTH, "order_id", *keys]
        fresh = per_order if known is None else per_order.join(known, columns, "left_anti")
        return fresh.groupBy(*keys).agg(reports.distinct_orders().alias("total_orders"))

    def payments() -> None:
        keys = ["payment_method"]
        sums = per_order.groupBy(*keys).agg(F.sum("value").alias("revenue"), F.sum("valued").alias("valued"))
        store.add("payment_analysis", load, _added_up(keys, ["revenue"], ["valued", "total_orders", "unique_customers"], sums, orders(keys), counted(keys, "payment_buyers"), store.latest("payment_analysis")))

    def places() -> None:
        keys = ["city", "state"]
        sums = per_order.groupBy(*keys).agg(F.sum("net").alias("total_revenue"))
        store.add("location_analysis", load, _added_up(keys, ["total_revenue"], ["total_orders", "unique_customers"], sums, orders(keys), counted(keys, "place_buyers"), store.latest("location_analysis")))

    def products() -> None:
        # An order has a product once, so each row is an order of its product.
        sums = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("total_orders"), F.sum("quantity").alias("units_sold"), F.sum("net_amount").alias("total_revenue"))
        store.add("product_performance", load, _added_up(["product_id"], ["total_revenue"], ["total_orders", "units_sold"], sums, store.latest("product_performance")))

    run_concurrently({
        "payments": payments,
        "places": places,
        "products": products,
        "daily": lambda: store.add("core_metrics_daily", load, reports.core_metrics_daily(touched).withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))),
        "ledger": lambda: store.add("month_ledger", load, _ledger(rows, known, store.every("month_ledger"))),
        "checks": lambda: store.add("month_checks", load, _checks(touched, store.every("dim_customers", load), store.every("dim_products", load))),
    })


def _ledger(rows: DataFrame, known: DataFrame | None, earlier: DataFrame | None) -> DataFrame:
    """One row per (load day, order month) that got rows: the new ones, and the month's totals up to that day."""
    first = rows.groupBy(MONTH, "order_id").agg(F.min(DAY).alias(DAY))
    new = first if known is None else first.join(known, [MONTH, "order_id"], "left_anti")
    fresh = _count(new, [MONTH, DAY], "new_orders")
    per_day = rows.groupBy(MONTH, DAY).agg(F.count(F.lit(1)).alias("new_rows"), F.sum("net_amount").alias("new_revenue")).join(fresh, [MONTH, DAY], "left")
    before = per_day.select(MONTH).distinct().withColumns({"rows": F.lit(0), "orders": F.lit(0), "revenue": F.lit(0)})
    if earlier is not None:
        before = earlier.groupBy(MONTH).agg(F.max(F.struct(DAY, "month_rows", "month_orders", "month_revenue")).alias("last"))
        before = before.select(MONTH, F.col("last.month_rows").alias("rows"), F.col("last.month_orders").alias("orders"), F.col("last.month_revenue").alias("revenue"))
    upto = Window.partitionBy(MONTH).orderBy(DAY)
    total = lambda start, new: F.coalesce(start, F.lit(0)) + F.coalesce(F.sum(new).over(upto), F.lit(0))
    return per_day.join(before, MONTH, "left").select(
        DAY, MONTH, "new_rows", total("rows", "new_rows").cast("long").alias("month_rows"), total("orders", "new_orders").cast("long").alias("month_orders"),
        total("revenue", "new_revenue").cast("decimal(20,2)").alias("month_revenue"),
    )


def _checks(touched: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, orders, orphans and repeated keys of each touched month."""
    lost = lambda dim, key: touched.join(dim.select(key), key, "left_anti").groupBy(MONTH).agg(F.count(F.lit(1)).alias(f"orphans_{key.removesuffix('_id')}"))
    # Dealt by order once: pairs and orders are both counted where their rows lie.
    pairs = touched.select(MONTH, "order_id", "product_id").repartition(MONTH, "order_id").groupBy(MONTH, "order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = pairs.groupBy(MONTH, "order_id").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 1).alias("repeated"))
    found = orders.groupBy(MONTH).agg(F.sum("n").alias("rows_fact"), F.count("order_id").alias("distinct_orders"), F.sum("repeated").alias("duplicate_keys"))
    return found.join(lost(customers, "customer_id"), MONTH, "left").join(lost(products, "product_id"), MONTH, "left").fillna(0)


def month_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Which order months each load day touched: new rows, and the month's rows, orders and net revenue up to that day."""
    return VersionedTables(spark, root).every("month_ledger").drop("load")


def month_checks(spark: SparkSession, root: str) -> DataFrame:
    """The latest checks of every order month; their sums are the checks of the whole fact."""
    return VersionedTables(spark, root).current("month_checks", MONTH)


def stored_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the four ``REPORTS`` as of the last load, with the columns of the report function of the same name."""
    store = VersionedTables(spark, root)
    if name == "core_metrics_daily":
        return store.current(name, MONTH).drop(MONTH)
    rows = store.latest(name)
    if name == "payment_analysis":
        return rows.select("payment_method", "total_orders", "revenue", round_money(F.try_divide("revenue", "valued"), 14).alias("avg_order_value"), "unique_customers")
    if name == "product_performance":
        products = store.every("dim_products").select("product_id", "brand", "category")
        mean = round_money(F.try_divide("total_revenue", "total_orders"), 14)
        return rows.join(products, "product_id", "left").select("product_id", "brand", "category", "total_orders", "units_sold", "total_revenue", mean.alias("avg_order_value"))
    return rows.select("city", "state", "total_orders", "total_revenue", "unique_customers")


def register_stored_views(spark: SparkSession, root: str) -> None:
    """The stored reports as temporary views of this session, under their names."""
    for name in REPORTS:
        stored_report(spark, root, name).createOrReplaceTempView(name)
