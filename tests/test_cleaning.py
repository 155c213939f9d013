"""Cleaning rules on small hand-made raw rows (all names and values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketry import schemas
from basketry.operators import cleaning
from basketry.operators.imputation import apportion, bin_quotas

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ORDERS)


def order_row(oid, cid, city, state, pay="Wallet", status="Delivered", loaded=1.0, amount="100.00"):
    return (oid, cid, dt.date(2024, 1, 2), ts(30), city, state, pay, status, Decimal(amount), ts(loaded))


@pytest.fixture
def raw_customers(spark):
    rows = [
        (1, "F", "Ana", "Lee", "Ana Lee", 30, None, dt.date(2023, 1, 1), ts(1)),
        (1, "F", "Ana", "Lee", "Ana Lee", 30, "Later City", dt.date(2023, 1, 1), ts(5)),
        (2, None, "Bo", None, None, None, "Kel", None, ts(1)),
        (3, " m", None, None, "Should Go", 40, "Kel", None, ts(1)),
        (4, "M", None, "Ray", None, 50, None, None, ts(1)),
        (5, "F", "Cy", "Dee", "Cy Dee  ", 18, "Ost", None, ts(1)),
        (6, "M", "Ed", "Fox", "Ed Fox", 80, None, None, ts(1)),
    ]
    return customers_df(spark, rows)


@pytest.fixture
def raw_orders(spark):
    return orders_df(
        spark,
        [
            order_row("O1", 1, "Ama", "P1"),
            order_row("O2", 1, "Ama", "P1"),
            order_row("O3", 1, "Bex", "P2"),
            order_row("O4", 4, "Dov", "P3"),
            order_row("O5", 4, "Cal", "P3"),
        ],
    )


def test_customer_names_gender_and_city(spark, raw_customers, raw_orders):
    out = {r.customer_id: r for r in cleaning.clean_customers(raw_customers, raw_orders, seed=3).collect()}
    assert len(out) == 6
    assert out[1].city == "Ama"  # earliest row has no city: commonest order city
    assert out[2].full_name == "Bo" and out[2].last_name == "unknown" and out[2].gender == "U"
    assert (out[3].first_name, out[3].last_name, out[3].full_name) == ("unknown", "unknown", "Unknown")
    assert out[3].gender == " m"  # other gender text is kept as is
    assert out[4].full_name == "Ray" and out[4].first_name == "unknown"
    assert out[4].city == "Cal"  # tie between Cal and Dov: smallest
    assert out[5].full_name == "Cy Dee  "
    assert out[6].city == "unknown"


def test_customer_age_imputation_stays_in_range(spark, raw_customers, raw_orders):
    out = cleaning.clean_customers(raw_customers, raw_orders, seed=3).collect()
    for r in out:
        assert r.age is not None and 18 <= r.age <= 80
        lo, hi = (int(x) for x in r.age_range.split("-"))
        assert lo <= r.age <= hi + 1
    again = cleaning.clean_customers(raw_customers, raw_orders, seed=3).collect()
    assert sorted((r.customer_id, r.age) for r in out) == sorted((r.customer_id, r.age) for r in again)


def test_order_fills_in_rule_order(spark):
    customers = customers_df(
        spark,
        [
            (10, "F", "A", "B", "A B", 30, "Home", None, ts(1)),
            (10, "F", "A", "B", "A B", 30, "Moved", None, ts(9)),
            (11, "M", "C", "D", "C D", 30, None, None, ts(1)),
        ],
    )
    orders = orders_df(
        spark,
        [
            order_row("A1", 10, None, "S1", loaded=2),  # city from customer's earliest row
            order_row("A1", 10, "Late", "S9", status="Returned", loaded=9),  # later copy dropped
            order_row("A2", 11, "Home", "S1"),
            order_row("A3", 11, "Home", "S2"),
            order_row("A4", 11, "Home", None),  # state from Home's commonest state (tie: S1)
            order_row("A5", 11, None, "S2"),  # customer 11 has no home city: city from S2's commonest
            order_row("A6", 11, None, None, pay=None, status=None),
            order_row("A7", None, "Zed", None, pay="WALLET"),
        ],
    )
    out = {r.order_id: r for r in cleaning.clean_orders(orders, customers).collect()}
    assert len(out) == 7
    assert (out["A1"].city, out["A1"].state, out["A1"].order_status) == ("Home", "S1", "Delivered")
    assert out["A4"].state == "S1"
    assert out["A5"].city == "Home"
    assert (out["A6"].city, out["A6"].state, out["A6"].payment_method, out["A6"].order_status) == (
        "unknown",
        "unknown",
        "Other",
        "Nonupdated",
    )
    assert (out["A7"].city, out["A7"].state, out["A7"].payment_method) == ("Zed", None, "WALLET")
    assert out["A1"].order_ts == "2024-01-02 14:00"


def test_order_lines_dedupe_and_money(spark):
    rows = [
        (1, "X1", 7, 2, "1,000.50", None, "1,901.00 %", ts(2)),
        (2, "X1", 7, 2, "5.00", "0.00", "10.00", ts(3)),  # later copy of (X1, 7)
        (4, "X1", None, 1, "n/a", "1.00", " 9.00 ", ts(1)),
        (3, "X1", None, 1, "8.00", "0.00", "8.00", ts(1)),  # same time, smaller line id wins
        (5, "X2", 8, None, None, None, "n/a", ts(1)),
    ]
    items = spark.createDataFrame(rows, schemas.RAW_ORDER_ITEMS)
    out = {(r.order_id, r.product_id): r for r in cleaning.clean_order_items(items).collect()}
    assert len(out) == 3
    a = out[("X1", 7)]
    assert (a.order_item_id, a.unit_price, a.net_amount) == (1, Decimal("1000.50"), Decimal("1901.00"))
    assert a.discount == Decimal("100.00")  # |1901.00 - 1000.50 x 2|
    assert out[("X1", None)].order_item_id == 3
    z = out[("X2", 8)]
    assert (z.unit_price, z.discount, z.net_amount, z.quantity) == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), None)


def test_products_taxonomy_and_prices(spark):
    cat_map = spark.createDataFrame([("Kettle", "Cookware"), ("other", "Other")], schemas.CATEGORY_MAP)
    rows = [
        (1, "BrandA", "Garden", "Kettle", Decimal("100.00"), ts(1)),
        (2, "BrandA", None, "kettle", Decimal("5100.00"), ts(1)),  # case-sensitive: not mapped
        (3, "BrandA", None, None, None, ts(1)),
        (4, "BrandA", None, " plant pot ", Decimal("6000.00"), ts(1)),
        (5, None, "Garden", None, Decimal("0.00"), ts(1)),
        (6, "BrandB", None, "other", None, ts(1)),
    ]
    products = spark.createDataFrame(rows, schemas.RAW_PRODUCTS)
    out = {r.product_id: r for r in cleaning.clean_products(products, cat_map, seed=1).collect()}
    assert (out[1].category, out[1].sub_category, out[1].mrp_range) == ("Cookware", "Kettle", "0-170")
    assert (out[2].category, out[2].sub_category, out[2].mrp_range) == ("Other", "Kettle", "4930-5100")
    assert out[3].category == "Other" and out[3].sub_category == " Plant Pot "  # commonest of BrandA/Other
    assert out[4].mrp_range is None  # above the last edge
    assert (out[5].brand, out[5].sub_category, out[5].mrp_range) == ("other", "other", "0-170")
    assert out[6].category == "Other" and out[6].sub_category == "Other"
    for pid in (3, 6):
        assert Decimal("0") <= out[pid].mrp <= Decimal("5100")
        lo, hi = (int(x) for x in out[pid].mrp_range.split("-"))
        assert lo <= out[pid].mrp <= hi


def test_quota_helpers():
    assert apportion(5, [1, 1, 2]) == [1, 1, 3]
    assert sum(apportion(7, [3, 0, 4])) == 7 and apportion(7, [3, 0, 4])[1] == 0
    quotas, left = bin_quotas([5, 0, 1], total=12, missing=10)
    assert quotas == [0, 4, 3] and left == 3
    quotas, left = bin_quotas([0, 0, 0], total=30, missing=6)
    assert sum(quotas) == 6 and left == 0


def test_balanced_imputation_fills_sparse_bins(spark):
    from pyspark.sql import functions as F

    from basketry.operators.imputation import balanced_impute

    # 60 known values all in the lowest bin, 60 missing: the other bins fill up.
    rows = [(i, 1.0 if i < 60 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "id long, x double")
    edges = [0.0, 10.0, 20.0, 30.0]
    out = balanced_impute(df, "x", ["id"], edges, seed=11, output_type="double")
    counts = {
        r.b: r.n
        for r in out.select(
            F.when(F.col("x") <= 10, 1).when(F.col("x") <= 20, 2).otherwise(3).alias("b")
        ).groupBy("b").count().withColumnRenamed("count", "n").collect()
    }
    # Target 40 per bin; bins 2 and 3 ask for 40 each but only 60 are missing: 30 each.
    assert counts == {1: 60, 2: 30, 3: 30}
    assert out.where(F.col("x").isNull()).count() == 0


def test_whole_number_imputation_stays_in_quota_bins(spark):
    from pyspark.sql import functions as F

    from basketry.functions.columns import equal_width_bin
    from basketry.operators.imputation import balanced_impute, bin_quotas

    # Made-up ages: most known values sit in the lowest bins, a third are missing.
    known = [(i, 18 + (i % 9)) for i in range(200)]
    missing = [(1000 + i, None) for i in range(100)]
    df = spark.createDataFrame(known + missing, "id long, age int")
    edges = cleaning.linspace_edges(18, 80, 30)
    counts_before = [0] * 30
    for _, age in known:
        counts_before[next(k for k in range(1, 31) if age <= edges[k]) - 1] += 1
    quotas, leftover = bin_quotas(counts_before, 300, 100)
    out = balanced_impute(df, "age", ["id"], edges, seed=5, output_type="int", integral=True)
    after = {r.b: r.n for r in out.groupBy(equal_width_bin("age", edges).alias("b")).agg(F.count("*").alias("n")).collect()}
    assert leftover == 0
    for k in range(1, 31):
        assert after.get(k, 0) == counts_before[k - 1] + quotas[k - 1]


def test_repeated_rows_are_reduced_before_the_shuffle_as_plain_rows(spark, small_dir):
    lines = cleaning.dedupe_raw_lines(spark.read.parquet(f"{small_dir}/raw_order_items.parquet"))
    plan = lines._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Aggregate" not in plan
