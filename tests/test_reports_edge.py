"""Report semantics on hand-made facts: ties, boundaries, empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketry.operators import customers, drivers, reports
from tests.factories import FACT_SCHEMA, fact


def test_kpis_on_empty_fact(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    r = reports.kpi_summary(empty).first()
    assert (r.total_revenue, r.total_orders, r.total_customers, r.avg_order_value) == (Decimal("0.00"), 0, 0, Decimal("0.00"))
    assert reports.status_distribution(empty).count() == 0
    d = reports.data_ranges(empty).first()
    assert (d.min_value, d.max_value) == (Decimal("0.00"), Decimal("10000.00"))
    s = reports.order_value_stats(empty).first()
    assert s.median_order_value is None and s.max_order_value is None


def test_pareto_ties_range_and_rows(spark):
    rows = [
        {"customer_id": 1, "total_amount": "100.00"},
        {"customer_id": 2, "total_amount": "50.00"},
        {"customer_id": 3, "total_amount": "50.00"},
        {"customer_id": 4, "total_amount": "10.00"},
    ]
    f = fact(spark, rows)
    rng = {r.customer_id: r.cumulative_revenue for r in customers.revenue_contribution(f, "range").collect()}
    assert rng == {1: Decimal("100.00"), 2: Decimal("200.00"), 3: Decimal("200.00"), 4: Decimal("210.00")}
    rws = {r.customer_id: r.cumulative_revenue for r in customers.revenue_contribution(f, "rows").collect()}
    assert rws == {1: Decimal("100.00"), 2: Decimal("150.00"), 3: Decimal("200.00"), 4: Decimal("210.00")}
    cut = customers.pareto_cut(f).first()
    assert (cut.customers_needed, cut.total_customers, cut.customer_share_pct) == (3, 4, Decimal("75.00"))
    ranks = {r.customer_id: r.revenue_rank for r in customers.customer_revenue_rank(f, spark.createDataFrame([], "customer_id long, full_name string")).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 4}


def test_quartile_tiers(spark):
    f = fact(spark, [{"customer_id": i, "net_amount": str(i)} for i in (1, 2, 3, 4)])
    tiers = {r.customer_id: r.tier for r in customers.revenue_tiers(f).collect()}
    assert tiers == {1: "Bronze", 2: "Silver", 3: "Gold", 4: "Platinum"}
    same = fact(spark, [{"customer_id": i, "net_amount": "5"} for i in (1, 2, 3)])
    assert {r.tier for r in customers.revenue_tiers(same).collect()} == {"Bronze"}
    stats = {r.tier: r for r in customers.tier_stats(customers.revenue_tiers(f)).collect()}
    assert stats["Bronze"].customers == 1 and stats["Bronze"].median == 1.0


def test_order_value_bucket_boundaries(spark):
    values = ["499.99", "500", "2000", "2000.01", None]
    f = fact(spark, [{"order_id": f"O{i}", "total_amount": v} for i, v in enumerate(values)])
    got = {r.order_value_bucket: r.order_count for r in reports.order_value_buckets(f).collect()}
    assert got == {"Low (<500)": 1, "Medium (500-2000)": 2, "High (>2000)": 2}


def test_rfm_boundaries(spark):
    as_of = dt.date(2024, 12, 31)

    def orders_for(cid, days_ago, n, net="10.00"):
        return [
            {"customer_id": cid, "order_id": f"C{cid}-{k}", "order_date": as_of - dt.timedelta(days=days_ago), "net_amount": net}
            for k in range(n)
        ]

    rows = (
        orders_for(1, 30, 5) + orders_for(2, 31, 5) + orders_for(3, 60, 3) + orders_for(4, 61, 3)
        + orders_for(5, 90, 1) + orders_for(6, 180, 1) + orders_for(7, 181, 1) + orders_for(8, 0, 1, net="0.00")
    )
    rfm = {r.customer_id: r.segment for r in customers.rfm_segments(fact(spark, rows), spark.createDataFrame([], "customer_id long, full_name string"), as_of).collect()}
    assert rfm == {1: "Champions", 2: "Loyal", 3: "Loyal", 4: "Active", 5: "Active", 6: "At Risk", 7: "Lost"}


def test_cohort_month_folds_year(spark):
    rows = [
        {"customer_id": 1, "order_id": "A", "order_date": dt.date(2024, 1, 15)},
        {"customer_id": 1, "order_id": "B", "order_date": dt.date(2025, 1, 15)},
        {"customer_id": 1, "order_id": "C", "order_date": dt.date(2024, 2, 14)},
        {"customer_id": 2, "order_id": "D", "order_date": dt.date(2024, 1, 31)},
        {"customer_id": 2, "order_id": "E", "order_date": dt.date(2024, 2, 29)},
    ]
    got = {(r.cohort_month, r.month_number): (r.customers, r.retention_rate) for r in customers.cohort_retention(fact(spark, rows)).collect()}
    assert got == {("2024-01", 0): (2, Decimal("100.00"))}


def test_anomalies_skip_gaps_and_zero(spark):
    daily = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), Decimal("100.00")),
            (dt.date(2024, 1, 5), Decimal("70.00")),
            (dt.date(2024, 1, 6), Decimal("0.00")),
            (dt.date(2024, 1, 7), Decimal("10.00")),
        ],
        "order_day date, total_amount decimal(20,2)",
    )
    got = {r.date: r.drop_percent for r in drivers.revenue_anomalies(daily).collect()}
    assert got == {dt.date(2024, 1, 5): Decimal("-30.00"), dt.date(2024, 1, 6): Decimal("-100.00")}


def test_elasticity_defaults_when_too_few_months(spark):
    f = fact(spark, [{"order_date": dt.date(2024, 1, 1)}, {"order_id": "X", "order_date": dt.date(2024, 2, 1)}])
    got = {r.driver: (r.coefficient, r.fitted) for r in drivers.driver_elasticity(f).collect()}
    assert got == {"repeat_rate": (1.2, False), "aov": (1.0, False), "churn_rate": (0.8, False)}
