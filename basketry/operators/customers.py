"""Customer-level analytics: value, recency/frequency/monetary, churn, cohorts.

Most reports start from one row per customer (:func:`customer_rollup`),
built with a single aggregation whose partial step runs on every partition,
so a guest account holding a large share of the orders is combined
map-side.  Whole-population order statistics (ranks, Pareto running sums,
quartiles, medians) use the distributed recipes of ``ranking``; no report
needs a single-task window over customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import exact_mean, month_component, pct, period_start, round_money
from basketry.operators.ranking import exact_quantiles, global_order, previous_in_group
from basketry.operators.reports import as_of_default, distinct_orders, order_rollup, total_money

SEGMENT_ORDER = ["Champions", "Loyal", "Active", "At Risk", "Lost"]


def customer_rollup(fact: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """One row per customer of the fact.

    first_order_date, last_order_date, orders (distinct order_id), lines
    (fact rows), net (sum of net_amount, null as 0), order_value (sum of
    total_amount, line-weighted), net_lines (rows with a net amount).  The
    warehouse load stores it as ``customer_summary``; the customer reports
    accept it as ``rollup`` and then read it instead of the whole fact.
    ``orders`` is the order rollup of the same fact when already stored.
    """
    rows = order_rollup(fact, "order_date") if orders is None else orders
    return rows.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        distinct_orders().alias("orders"),
        F.sum("lines").alias("lines"),
        F.coalesce(total_money("net"), F.lit(0)).cast("decimal(20,2)").alias("net"),
        total_money("value").alias("order_value"),
        F.sum("net_lines").alias("net_lines"),
    )


def _add(a: Column, b: Column) -> Column:
    """a + b with nulls as 0, null only when both are null (as a sum over all rows would be)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def merge_customer_rollup(previous: DataFrame, new_rows: DataFrame, counted_orders: DataFrame) -> DataFrame:
    """The rollup after appending ``new_rows`` to a fact whose rollup was ``previous``.

    ``counted_orders`` holds the (order_month, order_id) of new rows whose
    order already had lines in the fact, so the order is not counted twice.
    Reads only the new rows and the previous rollup, not the whole fact.
    """
    marked = new_rows.join(
        counted_orders.select("order_month", "order_id").withColumn("_seen", F.lit(True)),
        ["order_month", "order_id"],
        "left",
    )
    delta = marked.groupBy("customer_id").agg(
        F.min("order_date").alias("d_first"),
        F.max("order_date").alias("d_last"),
        F.count_distinct(F.when(F.col("_seen").isNull(), F.col("order_id"))).alias("d_orders"),
        F.count(F.lit(1)).alias("d_lines"),
        F.sum(F.coalesce(F.col("net_amount"), F.lit(0).cast("decimal(10,2)"))).alias("d_net"),
        F.sum("total_amount").alias("d_value"),
        F.count("net_amount").alias("d_net_lines"),
    )
    both = previous.join(delta, "customer_id", "full")
    return both.select(
        "customer_id",
        F.least("first_order_date", "d_first").alias("first_order_date"),
        F.greatest("last_order_date", "d_last").alias("last_order_date"),
        _add(F.col("orders"), F.col("d_orders")).cast("long").alias("orders"),
        _add(F.col("lines"), F.col("d_lines")).cast("long").alias("lines"),
        _add(F.col("net"), F.col("d_net")).cast("decimal(20,2)").alias("net"),
        _add(F.col("order_value"), F.col("d_value")).cast("decimal(20,2)").alias("order_value"),
        _add(F.col("net_lines"), F.col("d_net_lines")).cast("long").alias("net_lines"),
    )


def _roll(fact: DataFrame, rollup: DataFrame | None) -> DataFrame:
    """The stored per-customer rollup when given (a small table), else computed from the fact."""
    return rollup if rollup is not None else customer_rollup(fact)


def _as_of(fact: DataFrame, rollup: DataFrame | None, as_of):
    if as_of is not None:
        return F.lit(as_of).cast("date")
    if rollup is not None:
        return rollup.select(F.max("last_order_date")).scalar()
    return as_of_default(fact)


def _names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "full_name")


def clv_extremes(fact: DataFrame, customers: DataFrame, n: int = 5, rollup: DataFrame | None = None) -> DataFrame:
    """The ``n`` customers with highest and lowest lifetime net revenue.

    Ties at the cut go to the smaller customer_id; a customer can be in both
    lists when there are fewer than ``2n`` customers.
    """
    totals = _roll(fact, rollup).select("customer_id", round_money("net").alias("total_net_amount"))
    high = (
        totals.orderBy(F.col("total_net_amount").desc(), F.col("customer_id").asc())
        .limit(n)
        .withColumn("category", F.lit("Highest"))
    )
    low = (
        totals.orderBy(F.col("total_net_amount").asc(), F.col("customer_id").asc())
        .limit(n)
        .withColumn("category", F.lit("Lowest"))
    )
    return (
        high.unionByName(low)
        .join(_names(customers), "customer_id", "left")
        .select("customer_id", "full_name", "total_net_amount", "category")
    )


def order_span_summary(fact: DataFrame, days: int = 30, rollup: DataFrame | None = None) -> DataFrame:
    """Customers, those whose first and last order are more than ``days`` apart, and the share."""
    span = F.datediff("last_order_date", "first_order_date")
    agg = _roll(fact, rollup).agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(span > days).alias("customers_over_30d")
    )
    return agg.select(
        "total_customers",
        "customers_over_30d",
        pct("customers_over_30d", "total_customers").alias("customers_with_long_gaps_pct"),
    )


def customer_type(orders: Column) -> Column:
    return F.when(orders == 1, F.lit("One-Time")).when(orders <= 3, F.lit("Repeat")).otherwise(F.lit("Loyal"))


def repeat_breakdown(fact: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """One-Time (1 order), Repeat (2-3), Loyal (4+): customer_count and percentage."""
    types = _roll(fact, rollup).groupBy(customer_type(F.col("orders")).alias("customer_type")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    # At most three rows reach this window.
    everyone = F.sum("customer_count").over(Window.partitionBy())
    return types.select("customer_type", "customer_count", pct("customer_count", everyone).alias("percentage"))


def first_order_age(fact: DataFrame, as_of=None, rollup: DataFrame | None = None) -> DataFrame:
    """first_order_date and the month component (0-11) of the interval to ``as_of``."""
    as_of_col = _as_of(fact, rollup, as_of)
    first = _roll(fact, rollup).select("customer_id", "first_order_date")
    return first.select(
        "customer_id", "first_order_date", month_component(as_of_col, "first_order_date").alias("months_since_first_order")
    )


def customer_revenue_rank(fact: DataFrame, customers: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """All customers ranked by line-weighted order value (ties: smaller id), 1..n."""
    roll = _roll(fact, rollup).select(
        "customer_id", F.col("order_value").alias("total_revenue"), F.col("orders").alias("total_orders")
    )
    ranked = global_order(roll, [("total_revenue", False), ("customer_id", True)], position="revenue_rank")
    return ranked.join(_names(customers), "customer_id", "left").select(
        "customer_id", "full_name", "total_revenue", "total_orders", "revenue_rank"
    )


def revenue_contribution(fact: DataFrame, ties: str = "range", rollup: DataFrame | None = None) -> DataFrame:
    """Pareto table: revenue, cumulative revenue and cumulative share, largest first.

    ``ties='range'`` gives equal revenues the same cumulative value (all of
    them included); ``ties='rows'`` breaks ties by customer_id.  Only
    customers with revenue > 0.
    """
    rev = _roll(fact, rollup).select("customer_id", F.col("order_value").alias("revenue")).where(F.col("revenue") > 0)
    total = rev.select(F.sum("revenue")).scalar()
    if ties == "rows":
        cum = global_order(
            rev, [("revenue", False), ("customer_id", True)], position="_pos", running={"cumulative_revenue": "revenue"}
        ).drop("_pos")
    elif ties == "range":
        per_value = rev.groupBy("revenue").agg(F.sum("revenue").alias("_value_total"))
        steps = global_order(
            per_value, [("revenue", False)], position="_pos", running={"cumulative_revenue": "_value_total"}
        ).select("revenue", "cumulative_revenue")
        cum = rev.join(steps, "revenue", "inner")
    else:
        raise ValueError("ties must be 'range' or 'rows'")
    return cum.select(
        "customer_id",
        "revenue",
        F.col("cumulative_revenue").cast("decimal(20,2)").alias("cumulative_revenue"),
        total.cast("decimal(20,2)").alias("total_revenue"),
        pct("cumulative_revenue", total).alias("cumulative_pct"),
    )


def pareto_cut(fact: DataFrame, share: float = 80.0, rollup: DataFrame | None = None) -> DataFrame:
    """Smallest number of customers (in 'rows' order) whose cumulative share reaches ``share``."""
    rev = _roll(fact, rollup).select("customer_id", F.col("order_value").alias("revenue")).where(F.col("revenue") > 0)
    total = rev.select(F.sum("revenue")).scalar()
    ranked = global_order(
        rev, [("revenue", False), ("customer_id", True)], position="_pos", running={"_cum": "revenue"}
    )
    agg = ranked.agg(
        F.min(F.when(pct("_cum", total) >= F.lit(share), F.col("_pos"))).alias("customers_needed"),
        F.count(F.lit(1)).alias("total_customers"),
    )
    return agg.select(
        F.col("customers_needed").cast("long"),
        "total_customers",
        pct("customers_needed", "total_customers").alias("customer_share_pct"),
    )


def time_between_orders(fact: DataFrame, ranges: int | None = None) -> DataFrame:
    """Days from each fact row's order_date to the previous row of the same customer.

    Rows of a customer are ordered by order_date, order_id, product_id; lines
    of one order therefore give 0 days.
    """
    rows = fact.select("customer_id", "order_id", "product_id", "order_date")
    lagged = previous_in_group(
        rows,
        ["customer_id"],
        [("order_date", True), ("order_id", True), ("product_id", True)],
        "order_date",
        "previous_order_date",
        ranges,
    )
    return lagged.select(
        "customer_id",
        "order_id",
        "product_id",
        "order_date",
        "previous_order_date",
        F.datediff("order_date", "previous_order_date").alias("days_between_orders"),
    )


def gap_stats(gaps: DataFrame, min_days: int = 7) -> DataFrame:
    """n, mean, median and sample std of purchase gaps longer than ``min_days``."""
    long = gaps.where(F.col("days_between_orders") > min_days).select(
        F.col("days_between_orders").cast("double").alias("d")
    )
    median = exact_quantiles(long, "d", [0.5], ["median_days"])
    return long.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_days"),
        F.stddev_samp("d").alias("std_days"),
    ).select(
        "n",
        "mean_days",
        median.select("median_days").scalar().alias("median_days"),
        F.nanvl("std_days", F.lit(None).cast("double")).alias("std_days"),
    )


def rfm_segment(recency: Column, frequency: Column) -> Column:
    """Champions / Loyal / Active / At Risk / Lost by recency days and order count."""
    return (
        F.when((recency <= 30) & (frequency >= 5), F.lit("Champions"))
        .when((recency <= 60) & (frequency >= 3), F.lit("Loyal"))
        .when(recency <= 90, F.lit("Active"))
        .when(recency <= 180, F.lit("At Risk"))
        .otherwise(F.lit("Lost"))
    )


def rfm_segments(fact: DataFrame, customers: DataFrame, as_of=None, rollup: DataFrame | None = None) -> DataFrame:
    """recency_days, frequency, monetary (net) and segment per customer with monetary > 0."""
    as_of_col = _as_of(fact, rollup, as_of)
    roll = _roll(fact, rollup).select(
        "customer_id",
        F.col("last_order_date").alias("_last"),
        F.col("orders").alias("frequency"),
        F.col("net").alias("monetary"),
    )
    rfm = roll.where(F.col("monetary") > 0).select(
        "customer_id", F.datediff(as_of_col, "_last").alias("recency_days"), "frequency", "monetary"
    )
    return (
        rfm.join(_names(customers), "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            "recency_days",
            "frequency",
            "monetary",
            rfm_segment(F.col("recency_days"), F.col("frequency")).alias("segment"),
        )
    )


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customer_count and mean monetary, frequency, recency (2 places), business order."""
    order = F.when(F.col("segment") == "Champions", 1)
    for i, name in enumerate(SEGMENT_ORDER[1:], start=2):
        order = order.when(F.col("segment") == name, i)
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        exact_mean("monetary").alias("avg_monetary"),
        exact_mean("frequency").alias("avg_frequency"),
        exact_mean("recency_days").alias("avg_recency"),
    ).select("*", order.cast("int").alias("sort_order"))


def high_risk_customers(rfm: DataFrame, quantile: float = 0.9) -> DataFrame:
    """'At Risk' customers whose monetary value is above the ``quantile`` of all."""
    cut = exact_quantiles(rfm.select("monetary"), "monetary", [quantile], ["_q"]).select("_q").scalar()
    name = F.coalesce(F.col("full_name"), F.concat(F.lit("Customer "), F.col("customer_id").cast("string")))
    return rfm.where((F.col("segment") == "At Risk") & (F.col("monetary").cast("double") > cut)).select(
        "customer_id", name.alias("name"), "monetary", "recency_days"
    )


def median_segments(rfm: DataFrame) -> DataFrame:
    """Segments from the medians of recency and monetary value; the first rule that holds decides.

    'Champions' bought within half the median recency for at least twice the
    median value, 'Loyal' within the median for at least the median; 'At Risk'
    are silent for over one and a half times the median and below the median
    value; all others are 'Others'.
    """
    base = rfm.select("customer_id", "recency_days", "monetary")
    long = base.select(
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("k"), F.col("recency_days").cast("double").alias("v")),
                F.struct(F.lit("m").alias("k"), F.col("monetary").cast("double").alias("v")),
            )
        ).alias("_kv")
    ).select("_kv.k", "_kv.v")
    med = exact_quantiles(long, "v", [0.5], ["med"], by=["k"])
    mr = med.where(F.col("k") == "r").select("med").scalar()
    mm = med.where(F.col("k") == "m").select("med").scalar()
    r, m = F.col("recency_days"), F.col("monetary").cast("double")
    seg = (
        F.when((r <= mr / 2) & (m >= 2 * mm), F.lit("Champions"))
        .when((r <= mr) & (m >= mm), F.lit("Loyal"))
        .when((r > 1.5 * mr) & (m < mm), F.lit("At Risk"))
        .otherwise(F.lit("Others"))
    )
    return base.select("customer_id", seg.alias("segment"))


def tier_of(revenue: Column, q1: Column, q2: Column, q3: Column) -> Column:
    return (
        F.when(revenue <= q1, F.lit("Bronze"))
        .when(revenue <= q2, F.lit("Silver"))
        .when(revenue <= q3, F.lit("Gold"))
        .otherwise(F.lit("Platinum"))
    )


def _net_revenue(fact: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    return _roll(fact, rollup).select("customer_id", F.col("net").alias("revenue"))


def revenue_tiers(fact: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Bronze / Silver / Gold / Platinum by exact revenue quartiles (linear interpolation)."""
    rev = _net_revenue(fact, rollup)
    q = exact_quantiles(rev, "revenue", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    v = F.col("revenue").cast("double")
    return rev.select(
        "customer_id",
        "revenue",
        tier_of(v, q.select("q1").scalar(), q.select("q2").scalar(), q.select("q3").scalar()).alias("tier"),
    )


def approx_revenue_tiers(fact: DataFrame, accuracy: int = 10_000, rollup: DataFrame | None = None) -> DataFrame:
    """Quartile tiers with approximate quartiles (rank error at most n / ``accuracy``).

    One pass with a mergeable quantile sketch instead of a distributed sort.
    """
    rev = _net_revenue(fact, rollup)
    qs = rev.select(F.percentile_approx(F.col("revenue").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
    v = F.col("revenue").cast("double")
    return rev.select(
        "customer_id",
        "revenue",
        tier_of(
            v,
            qs.select(F.col("q")[0]).scalar(),
            qs.select(F.col("q")[1]).scalar(),
            qs.select(F.col("q")[2]).scalar(),
        ).alias("tier"),
    )


def tier_stats(tiers: DataFrame) -> DataFrame:
    """Per tier: customers, min, q1, median, q3, max of revenue."""
    basic = tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min(F.col("revenue").cast("double")).alias("min_revenue"),
        F.max(F.col("revenue").cast("double")).alias("max_revenue"),
    )
    q = exact_quantiles(tiers.select("tier", "revenue"), "revenue", [0.25, 0.5, 0.75], ["q1", "median", "q3"], by=["tier"])
    return basic.join(q, "tier", "left").select("tier", "customers", "min_revenue", "q1", "median", "q3", "max_revenue")


def cohort_retention(fact: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Customers active per (first-order month cohort, month number) and retention rate.

    month_number is the month component (0-11) from the customer's first
    order date to the order date.  The fact is first reduced to distinct
    (customer, order_date) pairs, which bounds the rows of even the busiest
    customer by the number of days.
    """
    days = fact.select("customer_id", "order_date").distinct()
    if rollup is not None:
        first = rollup.select("customer_id", F.col("first_order_date").alias("_first"))
    else:
        first = days.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    active = (
        days.join(first, "customer_id", "inner")
        .select(
            "customer_id",
            F.date_format("_first", "yyyy-MM").alias("cohort_month"),
            month_component("order_date", "_first").alias("month_number"),
        )
        .groupBy("cohort_month", "month_number")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    base = active.where(F.col("month_number") == 0).select("cohort_month", F.col("customers").alias("_base"))
    return active.join(base, "cohort_month", "left").select(
        "cohort_month", "month_number", "customers", pct("customers", "_base").alias("retention_rate")
    )


def weekly_cohort_retention(fact: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Customers active per (Monday of the first order's week, whole months since the first order) and retention rate."""
    days = fact.select("customer_id", "order_date").distinct()
    first = _roll(fact, rollup).select("customer_id", F.col("first_order_date").alias("_first"))
    active = (
        days.join(first, "customer_id")
        .select("customer_id", period_start("_first", "week").alias("cohort_week"), month_component("order_date", "_first", fold_years=False).alias("month_number"))
        .groupBy("cohort_week", "month_number")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )
    # Every customer is active in month 0, the month of the first order.
    everyone = active.where("month_number = 0").select("cohort_week", F.col("customers").alias("_base"))
    return active.join(everyone, "cohort_week").select("cohort_week", "month_number", "customers", pct("customers", "_base").alias("retention_rate"))


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """One row per cohort with a later month: m1..m11 = retention_rate (null where absent)."""
    later = retention.where(F.col("month_number") > 0)
    wide = later.groupBy("cohort_month").pivot("month_number", list(range(1, 12))).agg(F.first("retention_rate"))
    return wide.select(
        "cohort_month", *[F.col(str(i)).cast("decimal(10,2)").alias(f"m{i}") for i in range(1, 12)]
    )


def retention_summary(retention: DataFrame) -> DataFrame:
    """Per month_number: mean and sample std (2 places), min and max of retention."""
    r = F.col("retention_rate").cast("double")
    return retention.groupBy("month_number").agg(
        exact_mean("retention_rate").alias("mean_rate"),
        F.round(F.nanvl(F.stddev_samp(r), F.lit(None).cast("double")), 2).alias("std_rate"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
    )


def churn_list(fact: DataFrame, customers: DataFrame, as_of=None, rollup: DataFrame | None = None) -> DataFrame:
    """Customers silent for more than 30 days, with churn status and line count."""
    as_of_col = _as_of(fact, rollup, as_of)
    roll = _roll(fact, rollup).select("customer_id", "last_order_date", F.col("lines").alias("total_orders"))
    days = F.datediff(as_of_col, "last_order_date")
    silent = roll.select("customer_id", "last_order_date", days.alias("days_since_last_order"), "total_orders").where(
        F.col("days_since_last_order") > 30
    )
    status = (
        F.when(F.col("days_since_last_order") > 90, F.lit("Churned"))
        .when(F.col("days_since_last_order") > 60, F.lit("At Risk"))
        .otherwise(F.lit("Engaged"))
    )
    return silent.join(_names(customers), "customer_id", "left").select(
        "customer_id", "full_name", "last_order_date", "days_since_last_order", "total_orders", status.alias("churn_status")
    )


def aov_by_segment(fact: DataFrame, as_of=None, rollup: DataFrame | None = None) -> DataFrame:
    """Mean net line value of each recency/frequency segment's customers."""
    as_of_col = _as_of(fact, rollup, as_of)
    roll = _roll(fact, rollup).select(
        "customer_id",
        F.col("last_order_date").alias("_last"),
        F.col("orders").alias("_freq"),
        F.col("net").alias("_net"),
        F.col("net_lines").alias("_n"),
    )
    seg = rfm_segment(F.datediff(as_of_col, "_last"), F.col("_freq"))
    return roll.groupBy(seg.alias("segment")).agg(
        round_money(F.sum("_net") / F.sum("_n"), 14).alias("avg_order_value"), F.count(F.lit(1)).alias("customers")
    )


def customer_segments_table(fact: DataFrame, as_of=None, rollup: DataFrame | None = None) -> DataFrame:
    """VIP / Loyal / Churn Risk / Regular from frequency, order value and recency."""
    as_of_col = _as_of(fact, rollup, as_of)
    roll = _roll(fact, rollup).select(
        "customer_id",
        F.col("orders").alias("frequency"),
        F.col("order_value").alias("monetary"),
        F.datediff(as_of_col, "last_order_date").alias("recency_days"),
    )
    seg = (
        F.when((F.col("monetary") > 2000) & (F.col("frequency") >= 10), F.lit("VIP"))
        .when(F.col("frequency") >= 5, F.lit("Loyal"))
        .when(F.col("recency_days") > 90, F.lit("Churn Risk"))
        .otherwise(F.lit("Regular"))
    )
    return roll.select("customer_id", "frequency", "monetary", "recency_days", seg.alias("segment"))


def top_customers_by_revenue(
    fact: DataFrame, customers: DataFrame, n: int = 10, rollup: DataFrame | None = None
) -> DataFrame:
    """The ``n`` customers with largest net revenue (ties: smaller id) with a display name."""
    rev = _net_revenue(fact, rollup)
    top = rev.orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(n)
    name = F.coalesce(F.col("full_name"), F.concat(F.lit("Customer "), F.col("customer_id").cast("string")))
    return top.join(_names(customers), "customer_id", "left").select("customer_id", name.alias("name"), "revenue")
