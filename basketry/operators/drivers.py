"""Monthly revenue drivers, elasticities, what-if scenarios, anomalies and alerts.

Windows here run over one row per month or per day (optionally per city or
category), so their input is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import pct
from basketry.operators.reports import distinct_orders, join_dimension, order_rollup, total_money

DRIVERS = ("repeat_rate", "aov", "churn_rate")
DEFAULT_COEFFICIENTS = {"repeat_rate": 1.2, "aov": 1.0, "churn_rate": 0.8}


def monthly_driver_metrics(fact: DataFrame, by: str | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Per month (and ``by`` group): net revenue, customers, repeat rate, AOV, churn rate.

    From (month, customer) rollups: repeat_rate = share of customers with
    more than one order that month; aov = revenue per customer-month;
    true_aov = revenue per order; churn_rate = max(0, 100 - 1.5 x repeat_rate).
    ``orders`` is the stored order rollup; it has the city, but no category.
    """
    group = [by] if by else []
    rows = order_rollup(fact, "order_date", *group) if orders is None else orders
    per_cust = rows.groupBy(*group, F.date_format("order_date", "yyyy-MM").alias("year_month"), "customer_id").agg(
        distinct_orders().alias("_orders"), total_money("net").alias("_rev")
    )
    monthly = per_cust.groupBy(*group, "year_month").agg(
        F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_orders") > 1).alias("_repeaters"),
        F.sum("_orders").alias("_orders"),
    )
    repeat = 100.0 * F.col("_repeaters").cast("double") / F.col("customers").cast("double")
    rev = F.col("total_revenue").cast("double")
    return monthly.select(
        *group,
        "year_month",
        "total_revenue",
        "customers",
        repeat.alias("repeat_rate"),
        F.try_divide(rev, F.col("customers").cast("double")).alias("aov"),
        F.try_divide(rev, F.col("_orders").cast("double")).alias("true_aov"),
        F.greatest(F.lit(0.0), F.lit(100.0) - F.lit(1.5) * repeat).alias("churn_rate"),
    )


def driver_changes(monthly: DataFrame, by: str | None = None) -> DataFrame:
    """Month-over-month percent change of revenue and each driver (clean rows only)."""
    group = [by] if by else []
    w = Window.partitionBy(*group).orderBy("year_month")
    metrics = {"revenue_pct": "total_revenue", "repeat_rate_pct": "repeat_rate", "aov_pct": "aov", "churn_rate_pct": "churn_rate"}
    cols = []
    for out, src in metrics.items():
        cur = F.col(src).cast("double")
        prev = F.lag(cur).over(w)
        cols.append(F.try_divide(100.0 * (cur - prev), prev).alias(out))
    changes = monthly.select(*group, "year_month", *cols)
    clean = None
    for out in metrics:
        ok = F.col(out).isNotNull() & ~F.isnan(out) & (F.abs(F.col(out)) != F.lit(float("inf")))
        clean = ok if clean is None else clean & ok
    return changes.where(clean)


def driver_elasticity(
    fact: DataFrame, products: DataFrame | None = None, by: str | None = None, orders: DataFrame | None = None
) -> DataFrame:
    """Least-squares slope of revenue change on each driver's change, per group.

    ``by`` is None (whole fact), 'city' or 'category'.  churn_rate's slope
    has its sign flipped.  A group with fewer than 3 months, fewer than 2
    change rows, or a driver without variance gets the default coefficient
    (1.2, 1.0, 0.8) and ``fitted`` false.
    """
    rows = fact
    if by == "category":
        rows = join_dimension(fact, products.select("product_id", "category"), ["product_id"])
    elif by not in (None, "city"):
        raise ValueError("by must be None, 'city' or 'category'")
    return fitted_elasticity(monthly_driver_metrics(rows, by, None if by == "category" else orders), by)


def fitted_elasticity(monthly: DataFrame, by: str | None = None) -> DataFrame:
    """:func:`driver_elasticity` from the monthly metrics of each group."""
    changes = driver_changes(monthly, by)
    group = [by] if by else []
    months = monthly.groupBy(*group).agg(F.count(F.lit(1)).alias("_months"))
    per_driver = []
    for driver in DRIVERS:
        x = F.col(f"{driver}_pct")
        y = F.col("revenue_pct")
        per_driver.append(
            changes.groupBy(*group).agg(
                F.lit(driver).alias("driver"),
                F.regr_slope(y, x).alias("_slope"),
                F.var_pop(x).alias("_var"),
                F.count(F.lit(1)).alias("points"),
            )
        )
    stats = per_driver[0]
    for p in per_driver[1:]:
        stats = stats.unionByName(p)
    drivers = months.select(*group, "_months", F.explode(F.array(*[F.lit(d) for d in DRIVERS])).alias("driver"))
    joined = drivers.join(stats, [*group, "driver"], "left")
    fitted = (
        (F.col("_months") >= 3)
        & (F.coalesce(F.col("points"), F.lit(0)) >= 2)
        & (F.coalesce(F.col("_var"), F.lit(0.0)) > 0)
        & F.col("_slope").isNotNull()
    )
    default = F.when(F.col("driver") == "repeat_rate", F.lit(DEFAULT_COEFFICIENTS["repeat_rate"])).when(
        F.col("driver") == "aov", F.lit(DEFAULT_COEFFICIENTS["aov"])
    ).otherwise(F.lit(DEFAULT_COEFFICIENTS["churn_rate"]))
    signed = F.when(F.col("driver") == "churn_rate", -F.col("_slope")).otherwise(F.col("_slope"))
    group_value = F.col(by).cast("string") if by else F.lit(None).cast("string")
    return joined.select(
        group_value.alias("group_value"),
        "driver",
        F.when(fitted, signed).otherwise(default).cast("double").alias("coefficient"),
        fitted.alias("fitted"),
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"),
    )


def scenario_scoring(scenarios: DataFrame, elasticity: DataFrame, kpis: DataFrame) -> DataFrame:
    """Revenue uplift of each what-if scenario from the overall elasticities.

    uplift_pct = delta_pct x coefficient of the scenario's metric (1.0 when
    there is none); money results are rounded to 2 places.
    """
    coef = elasticity.where(F.col("group_value").isNull()).select(F.col("driver").alias("metric"), "coefficient")
    total = kpis.select(F.col("total_revenue").cast("double")).scalar()
    aov = kpis.select(F.col("avg_order_value").cast("double")).scalar()
    # The coefficient table has one row per driver: a bounded broadcast.
    s = scenarios.join(F.broadcast(coef), "metric", "left").withColumn(
        "coefficient", F.coalesce(F.col("coefficient"), F.lit(1.0))
    )
    uplift_pct = F.col("delta_pct") * F.col("coefficient")
    estimated = total * uplift_pct / 100.0
    return s.select(
        "scenario_id",
        "metric",
        "delta_pct",
        "coefficient",
        uplift_pct.alias("uplift_pct"),
        F.round(estimated, 2).alias("estimated_uplift"),
        F.round(total + estimated, 2).alias("new_total_revenue"),
        F.when(F.col("metric") == "aov", F.round(aov * (1 + F.col("delta_pct") / 100.0), 2)).alias("new_aov"),
    )


def revenue_anomalies(daily: DataFrame, threshold: float = -20.0) -> DataFrame:
    """Days whose order value changed by less than ``threshold`` percent from the previous day with data."""
    w = Window.orderBy("order_day")
    prev = F.lag("total_amount").over(w)
    days = daily.select("order_day", "total_amount", prev.alias("_prev"))
    # Compared as a product, so that no rounding decides about a day at the threshold.
    change = (F.col("total_amount") - F.col("_prev")) * F.lit(100)
    bound = F.col("_prev") * F.lit(threshold).cast("decimal(10,4)")
    fell = F.when(F.col("_prev") > 0, change < bound).when(F.col("_prev") < 0, change > bound)
    return days.where(fell).select(
        F.col("order_day").alias("date"),
        F.col("total_amount").alias("revenue"),
        pct(F.col("total_amount") - F.col("_prev"), "_prev").alias("drop_percent"),
    )


CAUSE_DIMENSIONS = ("city", "category", "payment_method", "order_status")


def anomaly_root_causes(fact: DataFrame, products: DataFrame, threshold: float = -20.0) -> DataFrame:
    """Where the drop of each anomaly day came from: the change per value of four dimensions.

    The fact rows of anomaly days and of the days they are compared with are
    read once and counted for all dimensions together.  In each dimension the
    changes add up to the change of the whole day.
    """
    daily = fact.groupBy("order_date").agg(F.sum("total_amount").alias("total_amount"))
    # One row per day of the shop's history.
    before = daily.withColumn("previous", F.lag("order_date").over(Window.orderBy("order_date")))
    fell = revenue_anomalies(daily.withColumnRenamed("order_date", "order_day"), threshold)
    pairs = before.join(fell.select(F.col("date").alias("order_date")), "order_date").select(F.col("order_date").alias("date"), "previous")
    sides = pairs.select("date", F.explode(F.array(F.struct(F.col("date").alias("order_date"), F.lit(True).alias("is_day")), F.struct(F.col("previous").alias("order_date"), F.lit(False).alias("is_day")))).alias("side"))
    rows = fact.join(sides.select("date", "side.*"), "order_date").join(products.select("product_id", "category"), "product_id", "left")
    values = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.lower(F.trim(d)).alias("value")) for d in CAUSE_DIMENSIONS]))
    amount = lambda side: F.coalesce(F.sum(F.when(side, F.col("total_amount"))), F.lit(0)).cast("decimal(20,2)")
    causes = (
        rows.select("date", "is_day", "total_amount", values.alias("of"))
        .groupBy("date", "of.dimension", "of.value")
        .agg(amount(~F.col("is_day")).alias("previous_revenue"), amount(F.col("is_day")).alias("revenue"))
        .withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast("decimal(20,2)"))
    )
    whole = causes.where(F.col("dimension") == CAUSE_DIMENSIONS[0]).groupBy("date").agg(F.sum("change").alias("_whole"))
    share = pct("change", "_whole").cast("decimal(20,2)")
    return causes.join(whole, "date").select("date", "dimension", "value", "previous_revenue", "revenue", "change", share.alias("drop_share"))


def alert_rules(anomalies: DataFrame, repeat: DataFrame, high_risk: DataFrame) -> DataFrame:
    """revenue_anomaly (> 0 days), low_repeat_rate (< 30 %), vip_churn_risk (> 5 customers)."""
    n_anom = anomalies.agg(F.count(F.lit(1)).cast("double").alias("value"))
    rep = repeat.agg(
        (
            100.0
            * F.sum(F.when(F.col("customer_type") != "One-Time", F.col("customer_count")).otherwise(0)).cast("double")
            / F.sum("customer_count").cast("double")
        ).alias("value")
    )
    n_risk = high_risk.agg(F.count(F.lit(1)).cast("double").alias("value"))
    return (
        n_anom.select(F.lit("revenue_anomaly").alias("rule"), "value", (F.col("value") > 0).alias("triggered"))
        .unionByName(
            rep.select(
                F.lit("low_repeat_rate").alias("rule"),
                "value",
                F.coalesce(F.col("value") < 30, F.lit(False)).alias("triggered"),
            )
        )
        .unionByName(n_risk.select(F.lit("vip_churn_risk").alias("rule"), "value", (F.col("value") > 5).alias("triggered")))
    )


def insight_facts(
    fact: DataFrame,
    products: DataFrame,
    repeat: DataFrame,
    clv: DataFrame,
    anomalies: DataFrame,
    high_risk: DataFrame,
) -> DataFrame:
    """The numbers behind a written business summary, as (fact, rank, label, value).

    Net revenue of the last 7 days and last 6 months before the latest order
    date, top 3 cities and top 5 categories by net revenue, repeat-customer
    rate, mean net value of the top-5 customers, anomaly days, total value of
    high-risk customers, order status split and the leading payment method.
    """
    last = fact.select(F.max("order_date")).scalar()

    def one(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(value.cast("double").alias("value")).select(
            F.lit(name).alias("fact"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("label"), "value"
        )

    def ranked(name: str, df: DataFrame, label: str, value: str, n: int) -> DataFrame:
        top = df.orderBy(F.col(value).desc(), F.col(label).asc()).limit(n)
        # At most n rows reach this window.
        w = Window.orderBy(F.col(value).desc(), F.col(label).asc())
        return top.select(
            F.lit(name).alias("fact"),
            F.row_number().over(w).alias("rank"),
            F.col(label).cast("string").alias("label"),
            F.col(value).cast("double").alias("value"),
        )

    recent7 = one("revenue_last_7_days", fact.where(F.col("order_date") > F.date_sub(last, 7)), F.sum("net_amount"))
    recent6m = one(
        "revenue_last_6_months", fact.where(F.col("order_date") > F.add_months(last, -6)), F.sum("net_amount")
    )
    cities = ranked(
        "top_city", fact.groupBy("city").agg(F.sum("net_amount").alias("v")), "city", "v", 3
    )
    per_product = fact.groupBy("product_id").agg(F.sum("net_amount").alias("_s"))
    cats = ranked(
        "top_category",
        join_dimension(per_product, products.select("product_id", "category"), ["product_id"])
        .groupBy("category")
        .agg(F.sum("_s").alias("v")),
        "category",
        "v",
        5,
    )
    rep = one(
        "repeat_rate",
        repeat,
        100.0
        * F.sum(F.when(F.col("customer_type") != "One-Time", F.col("customer_count")).otherwise(0))
        / F.sum("customer_count"),
    )
    top_clv = one("top5_clv_mean", clv.where(F.col("category") == "Highest"), F.avg("total_net_amount"))
    anom = one("anomaly_days", anomalies, F.count(F.lit(1)))
    risk = one("high_risk_value", high_risk, F.coalesce(F.sum("monetary"), F.lit(0)))
    total_rows = fact.select(F.count(F.lit(1))).scalar()
    status = fact.groupBy("order_status").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("status_share").alias("fact"),
        F.lit(1).alias("rank"),
        F.col("order_status").alias("label"),
        pct("n", total_rows).cast("double").alias("value"),
    )
    pay = ranked(
        "top_payment_method",
        fact.groupBy("payment_method").agg(F.sum("net_amount").alias("v")),
        "payment_method",
        "v",
        1,
    )
    out = recent7
    for p in [recent6m, cities, cats, rep, top_clv, anom, risk, status, pay]:
        out = out.unionByName(p)
    return out
