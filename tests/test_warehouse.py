"""Star-schema load: orphans, fact grain, idempotent reruns and stable surrogate ids."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from basketry import schemas
from basketry.operators import warehouse
from basketry.plans import etl, jobs
from tests.factories import clean_tables


def test_fact_rows_and_orphans(spark):
    clean = clean_tables(spark)
    fact = warehouse.build_fact(clean["order_items"], clean["orders"], clean["products"], clean["customers"])
    keys = sorted((r.order_id, r.product_id) for r in fact.collect())
    assert keys == [("O1", 1), ("O1", 2), ("O2", 1)]
    totals = {(r.order_id, r.product_id): r.total_amount for r in fact.collect()}
    assert totals[("O1", 1)] == totals[("O1", 2)] == Decimal("500.00")
    kept = warehouse.drop_orphan_lines(clean["order_items"], clean["products"], clean["orders"])
    assert sorted(r.order_item_id for r in kept.collect()) == [1, 2, 3, 6, 7]


def test_load_twice_adds_nothing_and_keeps_ids(spark):
    root = tempfile.mkdtemp(prefix="wh-test-")
    clean = clean_tables(spark)
    first = etl.load_warehouse(spark, clean, root)
    counts = {name: df.count() for name, df in first.tables().items()}
    ids = {r.payment_method: r.payment_id for r in first.dims["dim_payment"].collect()}
    assert None not in ids and set(ids) == {"Wallet", "Debit Card"}
    second = etl.load_warehouse(spark, clean, root)
    assert {name: df.count() for name, df in second.tables().items()} == counts
    checks = {r.check_name: (r.value, r.passed) for r in spark.read.parquet(root + "/_checks").collect()}
    assert checks["rows_fact"] == (3, True) and checks["duplicate_keys"] == (0, True)
    assert checks["orphans_customer"] == (0, True) and checks["orphans_product"] == (0, True)

    more = clean_tables(
        spark,
        extra_orders=[("O5", 2, dt.date(2024, 3, 1), "2024-03-01 09:00", "Cyr", "P3", "Gift Card", "Delivered", Decimal("70.00"))],
        extra_lines=[(9, "O5", 2, 1, Decimal("70.00"), Decimal("0.00"), Decimal("70.00"))],
    )
    third = etl.load_warehouse(spark, more, root)
    new_ids = {r.payment_method: r.payment_id for r in third.dims["dim_payment"].collect()}
    assert {k: new_ids[k] for k in ids} == ids
    assert new_ids["Gift Card"] > max(ids.values())
    assert third.fact_rows.count() == 4
    months = sorted({r[schemas.FACT_PARTITION_COLUMN] for r in third.fact.collect()})
    assert months == ["2024-01", "2024-02", "2024-03"]


def test_dimension_rows(spark):
    clean = clean_tables(spark)
    time_rows = {r.date: r for r in warehouse.load_dim_time(clean["orders"]).collect()}
    assert time_rows[dt.date(2024, 2, 5)].month_name == "February"
    loc = warehouse.load_dim_location(clean["orders"]).collect()
    assert sorted((r.city, r.state) for r in loc) == [("Ama", "P1"), ("Bex", "P2")]
    assert sorted(r.location_id for r in loc) == [1, 2]
    existing = warehouse.load_dim_customers(clean["customers"])
    assert warehouse.load_dim_customers(clean["customers"], existing).count() == 0


def test_customer_summary_is_merged_on_later_loads(spark):
    from basketry.operators import customers

    root = tempfile.mkdtemp(prefix="wh-summary-")
    etl.load_warehouse(spark, clean_tables(spark), root)
    more = clean_tables(
        spark,
        extra_orders=[("O6", 1, dt.date(2024, 4, 2), "2024-04-02 09:00", "Ama", "P1", "Wallet", "Delivered", None)],
        extra_lines=[
            (10, "O6", 1, 2, Decimal("49.00"), Decimal("0.00"), Decimal("98.00")),
            (11, "O2", 2, 1, Decimal("300.00"), Decimal("0.00"), Decimal("300.00")),  # late line of a loaded order
        ],
    )
    wh = etl.load_warehouse(spark, more, root)
    stored = {r.customer_id: r.asDict() for r in wh.customer_summary.collect()}
    full = {r.customer_id: r.asDict() for r in customers.customer_rollup(wh.fact).collect()}
    assert stored == full
    assert stored[2]["orders"] == 1 and stored[2]["lines"] == 2
    assert stored[1]["orders"] == 2 and stored[1]["last_order_date"] == dt.date(2024, 4, 2)


def test_the_fact_is_built_from_one_read_of_each_table(spark, small_dir):
    clean = jobs.clean_for(spark, small_dir)
    fact = warehouse.build_fact(clean["order_items"], clean["orders"], clean["products"], clean["customers"])
    assert fact._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 4


def test_repeated_keys_and_orders_are_counted_in_one_pass(spark, small_dir):
    wh = jobs.warehouse_for(spark, small_dir)
    rows = wh.fact_rows.limit(5)
    found = {r.check_name: (r.value, r.passed) for r in warehouse.post_load_checks(rows.unionByName(rows), wh.dims).collect()}
    orders = rows.select("order_id").distinct().count()
    assert found["distinct_orders"] == (orders, True) and found["duplicate_keys"] == (5, False)
    none = {r.check_name: (r.value, r.passed) for r in warehouse.post_load_checks(rows.where("false"), wh.dims).collect()}
    assert none["distinct_orders"] == (0, True) and none["duplicate_keys"] == (0, True)
    # Row count, two orphan checks, and one read for orders and keys; the six dimensions, and two of them again.
    plan = warehouse.post_load_checks(wh.fact_rows, wh.dims)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4 + 6 + 2


def test_reports_from_the_order_summary_count_split_orders_once(spark):
    from pyspark.sql import functions as F

    from basketry.operators import customers, drivers, reports

    root = tempfile.mkdtemp(prefix="wh-orders-")
    etl.load_warehouse(spark, clean_tables(spark), root)
    late = clean_tables(spark, extra_lines=[(11, "O2", 2, 1, Decimal("300.00"), Decimal("0.00"), Decimal("300.00"))])
    # The late line of O2 comes with another city and payment method than its first line.
    late["orders"] = late["orders"].withColumn("city", F.lit("Ama")).withColumn("payment_method", F.lit("Wallet"))
    wh = etl.load_warehouse(spark, late, root)
    assert sorted((r.order_id, r.city, r.whole, r.lines) for r in wh.order_summary.collect()) == [
        ("O1", "Ama", True, 2), ("O2", "Ama", False, 1), ("O2", "Bex", False, 1), ("O4", "Ama", True, 1),
    ]
    distinct = lambda *keys: {tuple(r) for r in wh.fact.groupBy(*keys).agg(F.count_distinct("order_id")).collect()}
    assert {(r.payment_method, r.total_orders) for r in reports.payment_share(wh.fact, wh.order_summary).collect()} == distinct("payment_method")
    assert {(r.city, r.state, r.total_orders) for r in reports.location_analysis(wh.fact, wh.order_summary).collect()} == distinct("city", "state")
    assert {(r.order_date, r.total_orders) for r in reports.core_metrics_daily(wh.fact, orders=wh.order_summary).collect()} == distinct("order_date")
    assert reports.kpi_summary(wh.fact, wh.order_summary).first().total_orders == 3
    for report in (reports.payment_analysis, reports.kpi_summary, reports.aov_by_purchase_type, customers.customer_rollup):
        assert sorted(map(tuple, report(wh.fact, wh.order_summary).collect())) == sorted(map(tuple, report(wh.fact).collect()))
    monthly = lambda **stored: sorted(map(tuple, drivers.monthly_driver_metrics(wh.fact, "city", **stored).collect()))
    assert monthly(orders=wh.order_summary) == monthly()


def test_rows_with_unknown_or_missing_keys_are_dropped(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    known = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long")
    assert sorted(r.v for r in warehouse.with_known(rows, "k", known).collect()) == ["a", "b"]
    assert warehouse.with_known(rows, "k", known.where("false")).count() == 0
