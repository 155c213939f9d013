"""Incremental loads over arriving files: held lines, replayed batches, restarts.

All rows are made up for the test and land as small Parquet files.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import cleaning
from basketry.session import new_folder
from basketry.streaming import loads, places

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def order(oid, cid, day, loaded):
    return (oid, cid, dt.date(2024, 3, day), at(24 * (day - 1)), "Ama", "P1", "Wallet", "Delivered", Decimal("100.00"), at(loaded))


def line(lid, oid, pid, loaded, net="10.00"):
    return (lid, oid, pid, 1, "10.00", "0.00", net, at(loaded))


@pytest.fixture
def setting(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    customers = spark.createDataFrame(
        [(1, "F", "Ana", "Lee", "Ana Lee", 30, "Ama", None, at(-100)), (2, "M", "Bo", "Ray", "Bo Ray", 40, "Bex", None, at(-100))],
        schemas.RAW_CUSTOMERS,
    )
    products = spark.createDataFrame(
        [(1, "B", "Cookware", "Kettle", Decimal("10.00"), at(-100)), (2, "B", "Garden", "Pruner", Decimal("20.00"), at(-100))],
        schemas.RAW_PRODUCTS,
    )
    return {
        "root": root,
        "orders": os.path.join(root, "landing", "orders"),
        "lines": os.path.join(root, "landing", "lines"),
        "load": os.path.join(root, "load"),
        "customers": customers,
        "products": products,
    }


def land(spark, setting, orders=(), lines=()):
    spark.createDataFrame(list(orders), schemas.RAW_ORDERS).write.mode("append").parquet(setting["orders"])
    spark.createDataFrame(list(lines), schemas.RAW_ORDER_ITEMS).write.mode("append").parquet(setting["lines"])


def run(spark, setting):
    loads.start_incremental_load(
        spark, setting["orders"], setting["lines"], setting["customers"], setting["products"], setting["load"]
    ).awaitTermination()
    return {(r.order_id, r.product_id): r for r in loads.read_loaded_fact(spark, setting["load"]).collect()}


def test_lines_wait_for_their_order_and_restarts_do_not_repeat(spark, setting):
    # First arrival: one complete order, plus a line whose order has not arrived.
    land(spark, setting, orders=[order("A", 1, 1, 1)], lines=[line(1, "A", 1, 2), line(2, "B", 2, 3)])
    fact = run(spark, setting)
    assert set(fact) == {("A", 1)}
    # The order of the held line arrives later, with a repeated copy of an old line and a late status change.
    land(
        spark,
        setting,
        orders=[order("B", 2, 2, 30), order("A", 1, 1, 40)[:7] + ("Returned",) + order("A", 1, 1, 40)[8:]],
        lines=[line(1, "A", 1, 41), line(3, "A", 2, 42)],
    )
    fact = run(spark, setting)
    assert set(fact) == {("A", 1), ("B", 2), ("A", 2)}
    assert fact[("A", 1)].order_status == "Delivered"  # rows already loaded never change
    # A restart with nothing new adds nothing.
    assert set(run(spark, setting)) == set(fact)
    assert loads.read_loaded_fact(spark, setting["load"]).count() == 3


def test_replaying_a_batch_changes_nothing(spark, setting):
    land(spark, setting, orders=[order("C", 1, 3, 1)], lines=[line(7, "C", 1, 2), line(8, "C", 2, 2)])
    loader = loads.IncrementalOrderLoader(setting["customers"], setting["products"], setting["load"])
    batch = loads.order_arrivals(spark, setting["orders"], setting["lines"])
    # The streaming source read as a batch gives the same envelope rows.
    static = spark.read.parquet(setting["orders"]).select(
        F.lit("order").alias("kind"), "loaded_at", F.struct(*[F.col(c) for c in loads.ORDER_FIELDS]).alias("order"),
        F.lit(None).cast(schemas.RAW_ORDER_ITEMS).alias("line"),
    ).unionByName(
        spark.read.parquet(setting["lines"]).select(
            F.lit("line").alias("kind"), "loaded_at", F.lit(None).cast(schemas.RAW_ORDERS).alias("order"),
            F.struct(*[F.col(c) for c in loads.LINE_FIELDS]).alias("line"),
        )
    )
    assert batch.isStreaming
    loader.process(static, 0)
    loader.process(static, 0)
    fact = loads.read_loaded_fact(spark, setting["load"])
    assert fact.count() == 2 and fact.select("order_id", "product_id").distinct().count() == 2


def test_daily_revenue_restarts_without_double_counting(spark, setting):
    land(spark, setting, orders=[order("D", 1, 4, 1)], lines=[line(9, "D", 1, 2)])
    run(spark, setting)
    fact_dir = os.path.join(setting["load"], "fact_orders")
    target = os.path.join(setting["root"], "daily")
    ckpt = os.path.join(setting["root"], "_daily")
    loads.start_daily_revenue(spark, fact_dir, target, ckpt).awaitTermination()
    land(spark, setting, orders=[order("E", 2, 4, 5)], lines=[line(10, "E", 1, 6), line(11, "E", 2, 6)])
    run(spark, setting)
    loads.start_daily_revenue(spark, fact_dir, target, ckpt).awaitTermination()
    loads.start_daily_revenue(spark, fact_dir, target, ckpt).awaitTermination()
    daily = {r.order_day: (r.total_amount, r.lines) for r in spark.read.parquet(target).collect()}
    assert daily == {dt.date(2024, 3, 4): (Decimal("300.00"), 3)}


def test_place_counts_do_not_depend_on_batches_or_restarts(spark):
    day = dt.datetime(2024, 1, 1)
    homes = [(1, None, None, None, None, None, "Ama", None, day), (1, None, None, None, None, None, None, None, day), (2, None, None, None, None, None, None, None, day)]
    customers = spark.createDataFrame(homes, schemas.RAW_CUSTOMERS)
    order = lambda i, customer, city, state: (f"O{i}", customer, None, day, city, state, None, None, None, day)
    rows = [
        order(1, 1, "Ama", "P1"), order(1, 1, "Ama", "P1"), order(2, 1, None, "P2"), order(3, 1, None, "P2"),
        order(4, 2, None, "P2"), order(5, 2, "Bex", None), order(6, 2, "Bex", "P2"), order(7, 9, "Bex", "P2"),
    ]
    results = []
    for parts in ([rows], [rows[5:], rows[:2], rows[2:5]]):
        root = new_folder(spark, "places")
        for part in parts:
            spark.createDataFrame(part, schemas.RAW_ORDERS).write.mode("append").parquet(f"{root}/landing")
            places.start_place_counts(spark, f"{root}/landing", customers, root).awaitTermination()
        places.start_place_counts(spark, f"{root}/landing", customers, root).awaitTermination()
        results.append({tuple(r) for r in places.read_place_counts(spark, root).collect()})
    assert results[0] == results[1] == {("Ama", "P1", 2, True, True), ("Ama", "P2", 2, False, True), ("Bex", "P2", 2, True, False)}


def test_the_lines_of_a_batch_are_deduplicated_once(spark, setting, monkeypatch):
    def again(_lines):
        raise AssertionError("these lines are unique already")

    monkeypatch.setattr(cleaning, "dedupe_raw_lines", again)
    land(spark, setting, orders=[order("A", 1, 1, 1)], lines=[line(1, "A", 1, 2), line(2, "A", 1, 3)])
    assert set(run(spark, setting)) == {("A", 1)}


def test_independent_steps_of_a_batch_run_side_by_side(spark, setting, monkeypatch):
    # Customers and lines wait for each other here, so one after the other would never meet.
    both = threading.Barrier(2, timeout=60)
    customers, lines = cleaning.first_customers, loads.IncrementalOrderLoader._open_lines
    monkeypatch.setattr(cleaning, "first_customers", lambda rows: both.wait() * 0 or customers(rows))
    monkeypatch.setattr(loads.IncrementalOrderLoader, "_open_lines", lambda *args: both.wait() * 0 or lines(*args))
    land(spark, setting, orders=[order("A", 1, 1, 1)], lines=[line(1, "A", 1, 2), line(2, "B", 2, 3)])
    assert set(run(spark, setting)) == {("A", 1)}
