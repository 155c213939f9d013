"""Declared schemas of the raw extracts, the clean tables and the warehouse.

Readers apply these schemas instead of inferring types, so a malformed
extract fails loudly or yields nulls rather than silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("mrp", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("total_amount", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RAW_ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("discount", T.StringType()),
        T.StructField("net_amount", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

CATEGORY_MAP = T.StructType(
    [
        T.StructField("sub_category", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("delta_pct", T.DoubleType()),
    ]
)

RAW_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "category_map": CATEGORY_MAP,
    "scenarios": SCENARIOS,
}

CLEAN_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("age_range", T.StringType()),
    ]
)

CLEAN_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("mrp", MONEY),
        T.StructField("mrp_range", T.StringType()),
    ]
)

CLEAN_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_ts", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("total_amount", MONEY),
    ]
)

CLEAN_ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("net_amount", MONEY),
    ]
)

# Staging keeps the clean columns but reads order_ts back as a timestamp.
STAGING_ORDERS = T.StructType(
    [f if f.name != "order_ts" else T.StructField("order_ts", T.TimestampType()) for f in CLEAN_ORDERS.fields]
)

CLEAN_TABLES = {
    "customers": CLEAN_CUSTOMERS,
    "products": CLEAN_PRODUCTS,
    "orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
}

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "city",
    "state",
    "payment_method",
    "order_status",
    "quantity",
    "unit_price",
    "discount",
    "net_amount",
    "total_amount",
]

FACT_PARTITION_COLUMN = "order_month"

# The order-line fact as stored: its business columns and the partition column.
FACT = T.StructType(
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
        T.StructField("unit_price", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("net_amount", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField(FACT_PARTITION_COLUMN, T.StringType()),
    ]
)
