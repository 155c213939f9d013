"""Small hand-made tables in the library's schemas (all values made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry import schemas

FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", schemas.MONEY),
        T.StructField("discount", schemas.MONEY),
        T.StructField("net_amount", schemas.MONEY),
        T.StructField("total_amount", schemas.MONEY),
    ]
)


def fact(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows from dicts; unspecified columns get plain defaults."""
    def money(value):
        return None if value is None else Decimal(str(value))

    out = []
    for i, r in enumerate(rows):
        out.append(
            (
                r.get("order_id", f"O{i}"),
                r.get("customer_id", 1),
                r.get("product_id", 1),
                r.get("order_date", dt.date(2024, 1, 1)),
                r.get("city", "Ama"),
                r.get("state", "P1"),
                r.get("payment_method", "Wallet"),
                r.get("order_status", "Delivered"),
                r.get("quantity", 1),
                money(r.get("unit_price", "10.00")),
                money(r.get("discount", "0.00")),
                money(r.get("net_amount", "10.00")),
                money(r.get("total_amount", "100.00")),
            )
        )
    return spark.createDataFrame(out, FACT_SCHEMA)


def clean_tables(spark: SparkSession, extra_orders=(), extra_lines=()) -> dict[str, DataFrame]:
    customers = spark.createDataFrame(
        [
            (1, "F", "Ana", "Lee", "Ana Lee", 30, "Ama", None, "29-31"),
            (2, "M", "Bo", "Ray", "Bo Ray", 40, "Bex", None, "39-41"),
        ],
        schemas.CLEAN_CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (1, "BrandA", "Cookware", "Kettle", Decimal("49.00"), "0-170"),
            (2, "BrandB", "Garden", "Pruner", Decimal("300.00"), "170-340"),
        ],
        schemas.CLEAN_PRODUCTS,
    )
    orders = spark.createDataFrame(
        [
            ("O1", 1, dt.date(2024, 1, 5), "2024-01-05 10:00", "Ama", "P1", "Wallet", "Delivered", Decimal("500.00")),
            ("O2", 2, dt.date(2024, 2, 5), "2024-02-05 10:00", "Bex", "P2", "Debit Card", "Shipped", Decimal("80.00")),
            ("O3", 9, dt.date(2024, 2, 6), "2024-02-06 10:00", "Bex", "P2", "Wallet", "Shipped", Decimal("80.00")),
            ("O4", 1, dt.date(2024, 2, 7), "2024-02-07 10:00", "Ama", "P1", None, "Shipped", Decimal("80.00")),
            *extra_orders,
        ],
        schemas.CLEAN_ORDERS,
    )
    lines = spark.createDataFrame(
        [
            (1, "O1", 1, 1, Decimal("49.00"), Decimal("0.00"), Decimal("49.00")),
            (2, "O1", 2, 1, Decimal("300.00"), Decimal("0.00"), Decimal("300.00")),
            (3, "O2", 1, 2, Decimal("49.00"), Decimal("8.00"), Decimal("90.00")),
            (4, "O2", 7, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),  # unknown product
            (5, "O9", 1, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),  # unknown order
            (6, "O3", 1, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),  # unknown customer
            (7, "O4", 1, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),  # no payment method
            (8, "O1", None, 1, Decimal("1.00"), Decimal("0.00"), Decimal("1.00")),  # null product
            *extra_lines,
        ],
        schemas.CLEAN_ORDER_ITEMS,
    )
    return {"customers": customers, "products": products, "orders": orders, "order_items": lines}
