"""Status periods, kept revenue, rejected lines, bundles and drops on hand-made rows, and the laws that they keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import drivers, orders, reports
from basketry.plans import jobs
from tests import factories

DAY = dt.datetime(2024, 1, 1)


def raw_orders(spark, rows):
    """Raw order rows from (order_id, hours after the first day, status)."""
    return spark.createDataFrame([(i, 1, DAY.date(), DAY, None, None, None, s, None, DAY + dt.timedelta(hours=h)) for i, h, s in rows], schemas.RAW_ORDERS)


def test_status_periods(spark):
    rows = [
        ("A", 0, None), ("A", 1, None), ("A", 2, "Shipped"), ("A", 2, "Shipped"), ("A", 3, None), ("A", 4, "Returned"), ("A", 5, "Shipped"),
        ("B", 0, "Shipped"), ("B", 0, "Cancelled"), ("B", 0, None), ("B", 1, "Cancelled"),
    ]
    found = orders.order_status_history(raw_orders(spark, rows))
    hours = lambda t: t and round((t - DAY).total_seconds() / 3600)
    periods = {(r.order_id, hours(r.valid_from)): (r.order_status, hours(r.valid_to), r.is_current) for r in found.collect()}
    assert periods == {
        ("A", 0): ("Nonupdated", 2, False), ("A", 2): ("Shipped", 4, False), ("A", 4): ("Returned", 5, False), ("A", 5): ("Shipped", None, True),
        ("B", 0): ("Cancelled", None, True),
    }
    again = orders.order_status_history(raw_orders(spark, rows[::-1] * 2))
    assert found.exceptAll(again).count() == again.exceptAll(found).count() == 0


def test_revenue_parts_follow_the_current_status(spark):
    fact = factories.fact(spark, [{"order_id": "A", "product_id": p, "payment_method": m} for p, m in [(1, "Wallet"), (2, " wallet")]] + [{"order_id": i, "net_amount": 5} for i in "BC"])
    history = orders.order_status_history(raw_orders(spark, [("A", 0, "Shipped"), ("A", 1, " RETURNED"), ("B", 0, "Delivered"), ("C", 0, "Lost?")]))
    row = orders.revenue_after_cancellations(fact, history).collect()
    assert [tuple(r) for r in row] == [("2024-01", "wallet", 3, 1, 30, 20, 5, 5)]


def test_each_line_key_is_in_the_fact_or_rejected(spark):
    clean = factories.clean_tables(spark)
    fact = factories.fact(spark, [{"order_id": "O1", "product_id": 1}, {"order_id": "O1", "product_id": 2}, {"order_id": "O2", "product_id": 1}])
    lines = clean["order_items"].select("order_item_id", "order_id", "product_id", "quantity", *[F.lit("1").alias(c) for c in ("unit_price", "discount", "net_amount")], F.lit(DAY).alias("loaded_at"))
    found = {(r.order_id, r.product_id): (r.reason, r.raw_lines) for r in orders.rejected_lines(lines.union(lines), clean, fact).collect()}
    assert found == {
        ("O2", 7): ("unknown product", 2), ("O9", 1): ("unknown order", 2), ("O3", 1): ("unknown customer", 2),
        ("O4", 1): ("incomplete order", 2), ("O1", None): ("unknown product", 2),
    }


def test_pair_counts_add_up_over_orders(spark):
    baskets = {"A": [1, 2, 3, 4], "B": [1, 2], "C": [1], "D": [2, 1, 9]}
    found = orders.products_bought_together(factories.fact(spark, [{"order_id": o, "product_id": p} for o, ps in baskets.items() for p in ps])).collect()
    assert sum(r.orders_together for r in found) == sum(len(b) * (len(b) - 1) // 2 for b in baskets.values())
    pair = next(r for r in found if (r.product_a, r.product_b) == (1, 2))
    assert (pair.orders_together, pair.confidence_a, pair.confidence_b, pair.lift) == (3, 0.75, 1.0, 1.0)


def test_changes_of_a_drop_add_up_in_every_dimension(spark):
    made = [(1, "Ama", 100), (1, " AMA", 50), (1, "Bex", None), (2, "ama ", 40), (2, "Bex", 30), (3, "Ama", 10)]
    fact = factories.fact(spark, [{"order_date": dt.date(2024, 1, d), "city": c, "total_amount": a} for d, c, a in made])
    products = spark.createDataFrame([(1, "Garden")], "product_id long, category string")
    found = drivers.anomaly_root_causes(fact, products).collect()
    changes = {}
    for r in found:
        changes[r.date.day, r.dimension] = changes.get((r.date.day, r.dimension), 0) + r.change
    assert changes == {(d, k): c for d, c in [(2, -80), (3, -60)] for k in drivers.CAUSE_DIMENSIONS}
    assert {(r.value, r.change, float(r.drop_share)) for r in found if r.date.day == 2 and r.dimension == "city"} == {("ama", -110, 137.5), ("bex", 30, -37.5)}


def test_cube_counts_orders_once_per_choice(spark):
    rows = [("A", 1, 1), ("A", 1, 2), ("B", 1, 1), ("C", 2, 2)]
    fact = factories.fact(spark, [{"order_id": o, "customer_id": c, "product_id": p} for o, c, p in rows])
    products = spark.createDataFrame([(1, "Garden"), (2, "Pets")], "product_id long, category string")
    found = {(r.order_month, r.city, r.category): (r.total_revenue, r.total_orders, r.total_customers) for r in reports.dashboard_cube(fact, products).collect()}
    assert len(found) == 12 and found[None, None, None] == (40, 3, 2)
    assert found[None, None, "Garden"] == (20, 2, 1) and found["2024-01", "ama", "Pets"] == (20, 2, 2)
    assert reports.dashboard_cube(fact.where("false"), products).count() == 0


def test_dashboard_cube_copies_no_customers_for_each_choice(spark, small_dir):
    plan = jobs.dashboard_cube_job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("customer_id" in line for line in copied)
