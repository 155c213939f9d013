"""Star-schema operators: dimensions, the order-line fact and load checks.

Loads are written as ``(new input, existing table) -> rows to append``, so
one code path serves the first load, a daily rerun and a micro-batch of a
stream.  Rows already loaded are never changed; a rerun over the same input
appends nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.operators.ranking import global_order
from basketry.session import materialize

DIM_CUSTOMER_COLUMNS = ["customer_id", "full_name", "gender", "age", "city", "signup_date"]
DIM_PRODUCT_COLUMNS = ["product_id", "brand", "category", "sub_category", "mrp"]


def present_keys(existing: DataFrame, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` of ``candidates`` that ``existing`` already holds."""
    keys = list(keys)
    return existing.select(*keys).join(candidates.select(*keys).distinct(), keys, "left_semi").distinct()


def new_keys(candidates: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose ``keys`` are not in ``existing`` (NOT EXISTS).

    ``existing`` is usually the whole history (the fact, a dimension) and
    ``candidates`` one load.  A semi join first reduces the history to the
    load's keys.  Spark broadcasts those keys when their bytes allow it, and
    then the history is only scanned, with partition pruning when the keys
    hold the partition column.
    """
    if existing is None:
        return candidates
    return candidates.join(present_keys(existing, candidates, keys), list(keys), "left_anti")


def load_dim_customers(clean_customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Customer dimension rows to append: clean customers (one row per id) whose id is new."""
    return new_keys(clean_customers.select(*DIM_CUSTOMER_COLUMNS), existing, ["customer_id"])


def load_dim_products(clean_products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Product dimension rows to append: clean products (one row per id) whose id is new."""
    return new_keys(clean_products.select(*DIM_PRODUCT_COLUMNS), existing, ["product_id"])


def with_surrogate_ids(
    new_rows: DataFrame, existing: DataFrame | None, id_col: str, natural: Sequence[str]
) -> DataFrame:
    """Number new dimension rows after the largest existing id.

    Ids of loaded rows never change; new values get ``max(id) + position``
    in the order of their natural key.  The maximum is a scalar subquery,
    evaluated once by Spark.
    """
    if existing is None:
        start = F.lit(0).cast("long")
    else:
        start = F.coalesce(existing.select(F.max(id_col)).scalar().cast("long"), F.lit(0).cast("long"))
    ordered = global_order(new_rows, [(c, True) for c in natural], position="_pos")
    return ordered.select((start + F.col("_pos")).cast("int").alias(id_col), *natural)


def load_dim_location(clean_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New (city, state) pairs with ids above all existing ids."""
    pairs = clean_orders.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select("city", "state").distinct()
    return with_surrogate_ids(new_keys(pairs, existing, ["city", "state"]), existing, "location_id", ["city", "state"])


def load_dim_payment(clean_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New payment methods (byte-exact, nulls left out) with ids above existing ids."""
    values = clean_orders.where(F.col("payment_method").isNotNull()).select("payment_method").distinct()
    return with_surrogate_ids(new_keys(values, existing, ["payment_method"]), existing, "payment_id", ["payment_method"])


def load_dim_status(clean_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New order statuses (nulls left out) with ids above existing ids."""
    values = clean_orders.where(F.col("order_status").isNotNull()).select("order_status").distinct()
    return with_surrogate_ids(new_keys(values, existing, ["order_status"]), existing, "status_id", ["order_status"])


def load_dim_time(clean_orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New calendar rows: date, year, month, English month name (unpadded)."""
    dates = clean_orders.where(F.col("order_date").isNotNull()).select(F.col("order_date").alias("date")).distinct()
    dates = new_keys(dates, existing, ["date"])
    return dates.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
    )


def drop_orphan_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose product and order both exist (a null product never matches).

    Semi joins, not ``NOT IN``: a null in the key list must not empty the
    result.  The product side is small and broadcast at run time by adaptive
    execution; a hot product on the line side is split by skew handling.
    """
    return lines.join(products.select("product_id"), "product_id", "left_semi").join(
        orders.select("order_id"), "order_id", "left_semi"
    )


def with_known(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Rows whose ``key`` is one of ``known``; a null key never is.

    Only the distinct keys are compared with ``known``, which grows with the
    shop.  The unknown ones are written once, so Spark knows that they are few
    and need not shuffle the rows themselves.
    """
    present = rows.where(F.col(key).isNotNull())
    unknown = materialize(present.select(key).distinct().join(known.select(key), key, "left_anti"), "unknown-keys")
    return present.join(unknown, key, "left_anti")


def valid_fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that can carry fact rows: known customer and all dimensions present."""
    complete = orders.where(
        F.col("order_date").isNotNull()
        & F.col("city").isNotNull()
        & F.col("state").isNotNull()
        & F.col("payment_method").isNotNull()
        & F.col("order_status").isNotNull()
    )
    return with_known(complete, "customer_id", customers)


def build_fact(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows: one per clean line of a valid order and a known product.

    The order value ``total_amount`` is repeated on each of its lines.  The
    result carries ``order_month`` ('yyyy-MM'), the partition column.
    """
    header = valid_fact_orders(orders, customers).select(
        "order_id", "customer_id", "order_date", "city", "state", "payment_method", "order_status", "total_amount"
    )
    # The join with the headers below drops the lines without an order.
    line = with_known(lines, "product_id", products).select(
        "order_id", "product_id", "quantity", "unit_price", "discount", "net_amount"
    )
    fact = line.join(header, "order_id", "inner")
    return fact.select(*schemas.FACT_COLUMNS, F.date_format("order_date", "yyyy-MM").alias(schemas.FACT_PARTITION_COLUMN))


def new_fact_rows(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Fact rows whose (order_id, product_id) is not loaded yet.

    The month is part of the join key (an order has one date), so dynamic
    partition pruning reads only the months that the new rows touch.
    """
    keys = [schemas.FACT_PARTITION_COLUMN, "order_id", "product_id"]
    return new_keys(candidates, existing, keys)


# ------------------------------------------------------------------ checks


def orphan_counts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key has no dimension row, per dimension key."""
    specs = [
        ("customer_id", dims["dim_customers"], ["customer_id"], ["customer_id"]),
        ("product_id", dims["dim_products"], ["product_id"], ["product_id"]),
        ("location", dims["dim_location"], ["city", "state"], ["city", "state"]),
        ("payment_method", dims["dim_payment"], ["payment_method"], ["payment_method"]),
        ("order_status", dims["dim_status"], ["order_status"], ["order_status"]),
        ("order_date", dims["dim_time"].withColumnRenamed("date", "order_date"), ["order_date"], ["order_date"]),
    ]
    parts = []
    for name, dim, fact_keys, dim_keys in specs:
        missing = fact.select(*fact_keys).join(dim.select(*dim_keys), fact_keys, "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("dimension_key"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def post_load_checks(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Counts, distinct orders, orphans and duplicate keys, with a pass flag."""
    counts = [("rows_fact", fact)] + [(f"rows_{name}", df) for name, df in dims.items()]
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(n).alias("check_name"), "value", F.lit(True).alias("passed")) for n, df in counts]
    for name, dim, key in [
        ("orphans_customer", dims["dim_customers"], "customer_id"),
        ("orphans_product", dims["dim_products"], "product_id"),
    ]:
        parts.append(
            fact.select(key)
            .join(dim.select(key), key, "left_anti")
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.lit(name).alias("check_name"), "value", (F.col("value") == 0).alias("passed"))
        )
    # Dealt by order once: pairs and orders are both counted where their rows lie.
    pairs = fact.select("order_id", "product_id").repartition("order_id").groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    per_order = pairs.groupBy("order_id").agg(F.count_if(F.col("n") > 1).alias("repeated"))
    found = per_order.agg(F.count("order_id").alias("orders"), F.coalesce(F.sum("repeated"), F.lit(0)).alias("repeated"))
    check = lambda name, value, passed: F.struct(F.lit(name).alias("check_name"), value.alias("value"), passed.alias("passed"))
    parts.append(
        found.select(
            F.inline(
                F.array(
                    check("distinct_orders", F.col("orders"), F.lit(True)),
                    check("duplicate_keys", F.col("repeated"), F.col("repeated") == 0),
                )
            )
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_catalog(spark: SparkSession, tables: dict[str, DataFrame], fact_name: str = "fact_orders") -> DataFrame:
    """One row per (table, column): type name and position; the fact's date range.

    Column metadata comes from the schemas (no data read); the date range is
    one aggregate over the fact's ``order_date``.
    """
    rows = []
    for table, df in tables.items():
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((table, field.name, field.dataType.simpleString(), pos))
    meta = spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("table_name", T.StringType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("data_type", T.StringType()),
                T.StructField("position", T.IntegerType()),
            ]
        ),
    )
    fact = tables[fact_name]
    span = fact.agg(F.struct(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))).scalar()
    is_date = (F.col("table_name") == fact_name) & (F.col("column_name") == "order_date")
    return meta.select(
        "table_name",
        "column_name",
        "data_type",
        "position",
        F.when(is_date, span.getField("lo")).alias("min_date"),
        F.when(is_date, span.getField("hi")).alias("max_date"),
    )
