"""Revenue, order and product reports over the order-line fact.

The fact has one row per (order_id, product_id); ``total_amount`` is the
order value repeated on each of its lines, so sums and means of it are
line-weighted on purpose.  ``net_amount`` is the line's own value.  The two
revenues are never mixed.

Joins to the product dimension aggregate the fact per product first where
the measure allows it (sums), so the hot products are combined map-side and
the join sees one row per product.  Distinct counts that cross the join go
through :func:`join_dimension`, which leaves the kind of join to
Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import exact_ratio, pct, period_start, round_money
from basketry.operators.ranking import exact_quantiles

def join_dimension(facts: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a stored dimension; Spark broadcasts it while its size in bytes allows that.

    Larger dimensions use a shuffle join; adaptive execution then splits
    partitions of hot keys.
    """
    return facts.join(dim, list(on), how)


def as_of_default(fact: DataFrame):
    """The fact's largest order_date, as a lazily evaluated scalar subquery."""
    return fact.select(F.max("order_date")).scalar()


def avg_money(col: str, precision: int = 14):
    """Mean of a decimal column rounded half-up to 2 places (exact division)."""
    return round_money(F.sum(col) / F.count(col), precision)


ORDER_HEADER = ("order_date", "city", "state", "payment_method")


def order_rollup(fact: DataFrame, *header: str) -> DataFrame:
    """One row per order, customer and ``header`` values of the fact.

    lines (fact rows), net and net_lines (sum and count of net_amount), value
    and valued (sum and count of total_amount, line-weighted).  ``whole`` tells
    that the order has no other row here; an order whose late lines came with
    another header has several.  The warehouse load stores it with
    ``ORDER_HEADER`` as ``order_summary``; reports that count orders accept it
    as ``orders`` and then need not bring the lines of each order together again.
    """
    per_order = fact.repartition("order_id").groupBy("order_id", "customer_id", *header).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").alias("net"),
        F.count("net_amount").alias("net_lines"),
        F.sum("total_amount").alias("value"),
        F.count("total_amount").alias("valued"),
    )
    return per_order.withColumn("whole", F.count(F.lit(1)).over(Window.partitionBy("order_id")) == 1)


def distinct_orders() -> Column:
    """Distinct orders over rows of :func:`order_rollup`; only ids of orders with several rows are compared."""
    return F.count_if(F.col("whole") & F.col("order_id").isNotNull()) + F.count_distinct(F.when(~F.col("whole"), F.col("order_id")))


def total_money(col: str) -> Column:
    """Sum of partial sums, in the type that a sum over the fact has."""
    return F.sum(col).cast("decimal(20,2)")


# ------------------------------------------------------------ plain rollups


def daily_revenue(fact: DataFrame) -> DataFrame:
    """order_day, total_amount: line-weighted order value per order day."""
    return fact.groupBy(F.col("order_date").alias("order_day")).agg(F.sum("total_amount").alias("total_amount"))


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """year_month ('YYYY-MM'), total_amount (line-weighted)."""
    return fact.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.sum("total_amount").alias("total_amount")
    )


def revenue_by_city(fact: DataFrame) -> DataFrame:
    """city, total_revenue (byte-exact city; one row even if in two states)."""
    return fact.groupBy("city").agg(F.sum("total_amount").alias("total_revenue"))


def revenue_by_state(fact: DataFrame) -> DataFrame:
    """state, total_revenue."""
    return fact.groupBy("state").agg(F.sum("total_amount").alias("total_revenue"))


def _per_product_sum(fact: DataFrame, measure: str) -> DataFrame:
    return fact.groupBy("product_id").agg(F.sum(measure).alias("_s"))


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """category, total_revenue: order value of the lines of each product category."""
    per_product = _per_product_sum(fact, "total_amount")
    joined = join_dimension(per_product, products.select("product_id", "category"), ["product_id"])
    return joined.groupBy("category").agg(F.sum("_s").cast("decimal(20,2)").alias("total_revenue"))


def revenue_by_sub_category(fact: DataFrame, products: DataFrame, within: str | None = None) -> DataFrame:
    """sub_category, total_revenue; optionally only products of category ``within``."""
    dim = products.select("product_id", "category", "sub_category")
    if within is not None:
        dim = dim.where(F.col("category") == F.lit(within))
    per_product = _per_product_sum(fact, "total_amount")
    joined = join_dimension(per_product, dim, ["product_id"])
    return joined.groupBy("sub_category").agg(F.sum("_s").cast("decimal(20,2)").alias("total_revenue"))


def _of_all(column: str) -> Column:
    """Sum over all rows of a report; only a handful of groups reach this window."""
    return F.sum(column).over(Window.partitionBy())


def status_distribution(fact: DataFrame) -> DataFrame:
    """order_status, order_count, status_percentage of all fact rows."""
    counts = fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return counts.select("order_status", "order_count", pct("order_count", _of_all("order_count")).alias("status_percentage"))


def orders_by_status(fact: DataFrame) -> DataFrame:
    """order_status, total_orders (fact rows, not distinct orders)."""
    return fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))


def payment_share(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """payment_method, total_revenue, total_orders, revenue_percentage of the whole fact."""
    total = _of_all("total_revenue").cast("decimal(20,2)")
    rows = order_rollup(fact, "payment_method") if orders is None else orders
    return (
        rows.groupBy("payment_method")
        .agg(total_money("value").alias("total_revenue"), distinct_orders().alias("total_orders"))
        .select("payment_method", "total_revenue", "total_orders", pct("total_revenue", total).alias("revenue_percentage"))
    )


def payment_analysis(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """payment_method, total_orders, revenue, avg_order_value (line-weighted), unique_customers."""
    rows = order_rollup(fact, "payment_method") if orders is None else orders
    return rows.groupBy("payment_method").agg(
        distinct_orders().alias("total_orders"),
        total_money("value").alias("revenue"),
        round_money(total_money("value") / F.sum("valued"), 14).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def payment_view(fact: DataFrame) -> DataFrame:
    """The payment_analysis view: orders, revenue and plain mean order value per method."""
    return fact.groupBy("payment_method").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
    )


def core_metrics_daily(fact: DataFrame, days: int | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Per order_date: total_orders, active_customers, total_revenue (net), average_order_value.

    With ``days``, only dates after ``max(order_date) - days``.
    """
    rows = fact if orders is None else orders
    if days is not None:
        rows = rows.where(F.col("order_date") > F.date_sub(as_of_default(fact), days))
    rows = order_rollup(rows, "order_date") if orders is None else rows
    return (
        rows.groupBy("order_date")
        .agg(
            distinct_orders().alias("total_orders"),
            F.count_distinct("customer_id").alias("active_customers"),
            total_money("net").alias("total_revenue"),
        )
        .select(
            "order_date",
            "total_orders",
            "active_customers",
            "total_revenue",
            round_money(F.try_divide(F.col("total_revenue"), F.col("total_orders")), 20).alias("average_order_value"),
        )
    )


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product in the fact: brand, category, orders, units, net revenue, mean line value."""
    # An order has a product once, so each row is an order of its product.
    per = fact.groupBy("product_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("units_sold"),
        F.sum("net_amount").alias("total_revenue"),
        avg_money("net_amount").alias("avg_order_value"),
    )
    joined = join_dimension(per, products.select("product_id", "brand", "category"), ["product_id"], "left")
    return joined.select(
        "product_id", "brand", "category", "total_orders", "units_sold", "total_revenue", "avg_order_value"
    )


PERFORMANCE_METRICS = ("total_orders", "units_sold", "total_revenue", "avg_order_value")


def top_products(performance: DataFrame, metric: str = "total_revenue", n: int = 10) -> DataFrame:
    """The ``n`` products with the largest ``metric`` (ties: smaller id), ranked 1..n."""
    if metric not in PERFORMANCE_METRICS:
        raise ValueError(f"metric must be one of {PERFORMANCE_METRICS}, not {metric!r}")
    order = [F.col(metric).desc_nulls_last(), F.col("product_id").asc()]
    top = performance.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def location_analysis(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Per (city, state): distinct orders, net revenue, distinct customers."""
    rows = order_rollup(fact, "city", "state") if orders is None else orders
    return rows.groupBy("city", "state").agg(
        distinct_orders().alias("total_orders"),
        total_money("net").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def kpi_summary(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """total_revenue (net, 0 if empty), total_orders, total_customers, avg_order_value."""
    rows = order_rollup(fact) if orders is None else orders
    agg = rows.agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
        distinct_orders().alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    return agg.select(
        "total_revenue",
        "total_orders",
        "total_customers",
        F.coalesce(round_money(F.try_divide(F.col("total_revenue"), F.col("total_orders")), 20), F.lit(0)).cast(
            "decimal(20,2)"
        ).alias("avg_order_value"),
    )


def revenue_trend(fact: DataFrame, granularity: str = "day", orders: DataFrame | None = None) -> DataFrame:
    """period (day / Monday week / month start), revenue (net), orders (distinct)."""
    rows = order_rollup(fact, "order_date") if orders is None else orders
    return rows.groupBy(period_start("order_date", granularity).alias("period")).agg(
        total_money("net").alias("revenue"), distinct_orders().alias("orders")
    )


def data_ranges(fact: DataFrame) -> DataFrame:
    """min/max order_date and min/max order value (0 / 10000 when empty)."""
    return fact.agg(
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.coalesce(F.min("total_amount"), F.lit(0)).cast("decimal(10,2)").alias("min_value"),
        F.coalesce(F.max("total_amount"), F.lit(10000)).cast("decimal(10,2)").alias("max_value"),
    )


def order_value_buckets(fact: DataFrame) -> DataFrame:
    """Fact rows by order value: Low (<500), Medium (500-2000), High (>2000, and null)."""
    v = F.col("total_amount")
    bucket = (
        F.when(v < 500, F.lit("Low (<500)"))
        .when((v >= 500) & (v <= 2000), F.lit("Medium (500-2000)"))
        .otherwise(F.lit("High (>2000)"))
    )
    return (
        fact.groupBy(bucket.alias("order_value_bucket"))
        .agg(F.count(F.lit(1)).alias("order_count"), avg_money("total_amount").alias("average_order_value"))
        .select("order_value_bucket", "order_count", "average_order_value", pct("order_count", _of_all("order_count")).alias("percentage"))
    )


def order_value_stats(fact: DataFrame) -> DataFrame:
    """max, min, mean (2 places) and continuous median of order value over fact rows."""
    values = fact.select("total_amount").where(F.col("total_amount").isNotNull())
    median = exact_quantiles(values, "total_amount", [0.5], ["median"])
    return values.agg(
        F.max("total_amount").alias("max_order_value"),
        F.min("total_amount").alias("min_order_value"),
        F.round(F.sum("total_amount") / F.count("total_amount"), 2).cast("double").alias("avg_order_value"),
    ).select("*", median.select("median").scalar().alias("median_order_value"))


def aov_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Mean net line value per category over lines with net_amount > 0."""
    per = (
        fact.where(F.col("net_amount") > 0)
        .groupBy("product_id")
        .agg(F.sum("net_amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    joined = join_dimension(per, products.select("product_id", "category"), ["product_id"])
    return joined.groupBy("category").agg(
        round_money(F.sum("_s") / F.sum("_n"), 14).alias("avg_order_value"), F.sum("_n").cast("long").alias("line_count")
    )


def aov_by_purchase_type(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Single-line vs multi-line orders: order count and mean order net value."""
    if orders is None:
        per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("net_amount").alias("_net"))
    else:
        split = orders.where("not whole").groupBy("order_id").agg(F.sum("lines").alias("_lines"), total_money("net").alias("_net"))
        per_order = orders.where("whole").select("order_id", F.col("lines").alias("_lines"), F.col("net").alias("_net")).unionByName(split)
    kind = F.when(F.col("_lines") == 1, F.lit("Single Item")).otherwise(F.lit("Multiple Items"))
    return per_order.groupBy(kind.alias("purchase_type")).agg(
        F.count(F.lit(1)).alias("orders"), round_money(F.sum("_net") / F.count("_net"), 14).alias("avg_order_value")
    )


def frequency_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: distinct orders and customers, orders per customer, net value per order."""
    return purchase_frequency(filtered_revenue_report(fact, products))


def purchase_frequency(per_category: DataFrame) -> DataFrame:
    """:func:`frequency_by_category` from the revenue, orders and customers of each category."""
    return per_category.select(
        "category",
        "orders",
        "customers",
        exact_ratio("orders", "customers").alias("purchase_frequency"),
        exact_ratio("revenue", "orders").alias("avg_order_value"),
    )


def apply_filters(
    fact: DataFrame,
    products: DataFrame,
    start=None,
    end=None,
    city: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Fact rows (with their product category) matching every given filter.

    Date bounds are inclusive and also restrict ``order_month`` when the fact
    carries it, so whole month partitions are skipped at scan time.
    """
    rows = fact
    has_month = "order_month" in fact.columns
    if start is not None:
        rows = rows.where(F.col("order_date") >= F.lit(start).cast("date"))
        if has_month:
            rows = rows.where(F.col("order_month") >= F.date_format(F.lit(start).cast("date"), "yyyy-MM"))
    if end is not None:
        rows = rows.where(F.col("order_date") <= F.lit(end).cast("date"))
        if has_month:
            rows = rows.where(F.col("order_month") <= F.date_format(F.lit(end).cast("date"), "yyyy-MM"))
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    dim = products.select("product_id", "category")
    if category is not None:
        dim = dim.where(F.col("category") == F.lit(category))
    return join_dimension(rows, dim, ["product_id"])


def filtered_revenue_report(
    fact: DataFrame,
    products: DataFrame,
    start=None,
    end=None,
    city: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Per category of the filtered fact: net revenue, distinct orders and customers."""
    rows = apply_filters(fact, products, start, end, city, category)
    return rows.groupBy("category").agg(
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def approx_daily_active_customers(fact: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct buyers and orders per day and per month.

    Uses mergeable HyperLogLog sketches (Apache DataSketches, ``lg_config_k``
    = 16: about 0.4 % standard error).  Sketches start as exact lists for
    small groups and merge map-side, so the shuffle carries one small sketch
    per partition and period instead of the ids.
    """

    sketch = lambda col: F.hll_sketch_agg(col, lg_config_k)
    estimate = lambda col: F.hll_sketch_estimate(F.hll_union_agg(col)).cast("long")
    # One pass over the fact; months merge the sketches of their days.
    days = fact.groupBy("order_date").agg(sketch("customer_id").alias("buyers"), sketch("order_id").alias("baskets"))
    day = F.struct(F.lit("day").alias("grain"), F.col("order_date").alias("period"))
    month = F.struct(F.lit("month").alias("grain"), F.trunc("order_date", "month").alias("period"))
    return (
        days.select(F.inline(F.array(day, month)), "buyers", "baskets")
        .groupBy("grain", "period")
        .agg(estimate("buyers").alias("active_customers"), estimate("baskets").alias("orders"))
    )


def customer_orders_lookup(fact: DataFrame, customers: DataFrame, customer_id: int) -> DataFrame:
    """All fact rows of one customer with the customer's name (filter reaches the scan)."""
    rows = fact.where(F.col("customer_id") == F.lit(customer_id)).select(
        "customer_id", "order_id", "product_id", "order_date", "net_amount", "total_amount"
    )
    names = customers.where(F.col("customer_id") == F.lit(customer_id)).select("customer_id", "full_name")
    return rows.join(names, "customer_id", "left").select(
        "order_id", "product_id", "order_date", "net_amount", "total_amount", "full_name"
    )


def revenue_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, year_month): net revenue, line-weighted order value and distinct orders.

    The trend behind category charts.  Sums are combined per (product,
    month) before the dimension join, so hot products are reduced map-side.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("year_month")
    per = fact.groupBy("product_id", month).agg(
        F.sum("net_amount").alias("_net"), F.sum("total_amount").alias("_value")
    )
    joined = join_dimension(per, products.select("product_id", "category"), ["product_id"])
    sums = joined.groupBy("category", "year_month").agg(
        F.sum("_net").cast("decimal(20,2)").alias("net_revenue"),
        F.sum("_value").cast("decimal(20,2)").alias("order_value"),
    )
    # Distinct orders cross products, so they are counted from the lines themselves.
    lines = join_dimension(
        fact.select("product_id", "order_id", month), products.select("product_id", "category"), ["product_id"]
    )
    orders = lines.groupBy("category", "year_month").agg(F.count_distinct("order_id").alias("orders"))
    return sums.join(orders, ["category", "year_month"], "inner").select(
        "category", "year_month", "net_revenue", "order_value", "orders"
    )


def late_line_arrivals(raw_orders: DataFrame, raw_items: DataFrame, hours: int = 36) -> DataFrame:
    """Per load day of the lines: lines that arrived more than ``hours`` after their order.

    Uses the first arrival of each order (earliest ``loaded_at``) and every
    raw line row; a late line lands in a later load than its order, which
    moves revenue between daily reports.  Columns: load_day, lines, late_lines,
    late_share (percent, 2 places), max_delay_hours.
    """
    order_time = raw_orders.groupBy("order_id").agg(F.min("order_ts").alias("_ts"))
    lines = raw_items.select("order_id", "loaded_at").join(order_time, "order_id", "left")
    delay = (F.col("loaded_at").cast("double") - F.col("_ts").cast("double")) / 3600.0
    load_day = F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone()))  # the UTC calendar day
    return (
        lines.groupBy(load_day.alias("load_day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(delay > hours).alias("late_lines"),
            F.max(delay).alias("max_delay_hours"),
        )
        .select("load_day", "lines", "late_lines", pct("late_lines", "lines").alias("late_share"), "max_delay_hours")
    )


def dashboard_cube(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Headline numbers for every choice of month, city and category; null means no filter on that column.

    Orders and customers are marked once for each choice of filters in which they
    count, so that marks add up: an order counts once per category, and once where
    no category is chosen; a customer once per value of the chosen filters.  What is
    added up for all choices is then one row per month, city and category, however
    many orders there are.
    """
    filters = ["order_month", "city", "category"]
    city, month = F.lower(F.trim("city")), F.date_format("order_date", "yyyy-MM")
    rows = join_dimension(fact, products.select("product_id", "category"), ["product_id"], "left")
    # Dealt by order, so that the window below needs no shuffle of its own.
    baskets = rows.repartition("order_id").groupBy("order_id", "customer_id", month.alias("order_month"), city.alias("city"), "category").agg(F.sum("net_amount").alias("net"))
    once = F.when(F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1, 1).otherwise(0)
    # Few rows are left of a customer with very many orders before customers are dealt to tasks.
    bought = baskets.withColumn("_once", once).groupBy("customer_id", *filters).agg(
        F.sum("net").alias("net"), F.sum("_once").alias("_orders"), F.count("order_id").alias("_in_category")
    )
    # Bit k marks the choice with grouping id k.  Each order of the filters needs one sort and
    # marks the choices it begins with; dealt anew each time, so that a task holds one sort only.
    bought = bought.withColumn("_marks", F.lit(0))
    for keys, depths in ((["order_month", "city", "category"], (0, 1, 2, 3)), (["city", "category", "order_month"], (1, 2)), (["category", "order_month", "city"], (1, 2))):
        bought = bought.repartition("customer_id", *keys[: depths[0]])
        for depth in depths:
            first = F.row_number().over(Window.partitionBy("customer_id", *keys[:depth]).orderBy(*(keys[depth:] or ["customer_id"]))) == 1
            choice = sum(4 >> filters.index(c) for c in keys[depth:])
            bought = bought.withColumn("_marks", F.col("_marks") + F.when(first & F.col("customer_id").isNotNull(), 1 << choice).otherwise(0))
    buyers = [F.count_if(F.col("_marks").bitwiseAND(1 << k) > 0).alias(f"_buyers_{k}") for k in range(8)]
    cells = bought.groupBy(*filters).agg(*[F.sum(c).alias(c) for c in ("net", "_orders", "_in_category")], *buyers)
    cube = cells.cube(*filters).agg(
        F.sum("net").cast("decimal(20,2)").alias("total_revenue"),
        F.when(F.grouping("category") == 1, F.sum("_orders")).otherwise(F.sum("_in_category")).alias("total_orders"),
        F.element_at(F.array(*[F.sum(f"_buyers_{k}") for k in range(8)]), (F.grouping_id() + 1).cast("int")).alias("total_customers"),
    )
    average = round_money(F.try_divide("total_revenue", "total_orders"), 20)
    # An empty fact has no row for the choice without filters either.
    return cube.where("total_orders > 0").select(*filters, "total_revenue", "total_orders", "total_customers", average.alias("avg_order_value"))
