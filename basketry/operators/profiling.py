"""Profiling and exploration of raw and clean tables.

Whole-table profiles are single aggregations (one scan, partial aggregation
on each partition) reshaped with ``unpivot``; only per-column metadata from
the schema is built on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import pct, round_money
from basketry.operators.ranking import exact_quantiles

NUMERIC_TYPES = (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _positions(df: DataFrame) -> DataFrame:
    """Schema metadata of ``df``: column_name, data_type, position (no data read)."""
    rows = [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, position int")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of each table: table_name, column_name, missing.

    Only nulls are missing; empty strings and 'n/a' are values.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = counts.unpivot([], df.columns, "column_name", "missing")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("missing").cast("long")))
    return _union(parts)


def duplicate_counts(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows in repeated groups, whole-row and by key, counting every member.

    ``tables`` maps a table name to (DataFrame, key columns).  Nulls compare
    equal inside a group.
    """
    parts = []
    for name, (df, keys) in tables.items():
        full = (
            df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(F.sum("n").alias("v"))
        )
        by_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).agg(F.sum("n").alias("v"))
        parts.append(
            full.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("full_row_duplicates"),
                F.coalesce(by_key.select("v").scalar(), F.lit(0)).cast("long").alias("key_duplicates"),
            )
        )
    return _union(parts)


def column_profile(df: DataFrame) -> DataFrame:
    """column_name, data_type, non_null, null_pct (2 places), position."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "non_null")
    meta = _positions(df)
    return (
        long.join(F.broadcast(meta), "column_name", "inner")
        .select(
            "column_name",
            "data_type",
            F.col("non_null").cast("long").alias("non_null"),
            pct(F.col("_rows") - F.col("non_null"), "_rows").alias("null_pct"),
            "position",
        )
        .orderBy("position")
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 (exact), max per numeric column."""
    cols = numeric_columns(df)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], by=["column_name"])
    meta = _positions(df).select("column_name", "position")
    return (
        meta.join(stats, "column_name", "left")
        .join(quarts, "column_name", "left")
        .where(F.col("column_name").isin(cols))
        .orderBy("position")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean",
            F.nanvl("std", F.lit(None).cast("double")).alias("std"),
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """count, unique, top (ties: smallest), freq per text column."""
    cols = string_columns(df)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias(
            "_kv"
        )
    ).select("_kv.column_name", "_kv.value")
    per_value = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    meta = _positions(df).where(F.col("column_name").isin(cols))
    return (
        meta.join(summary, "column_name", "left")
        .orderBy("position")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
            "top",
            F.col("freq").cast("long").alias("freq"),
        )
    )


def _correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over the rows that have both values; null for a constant column."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y)))


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (long form).

    Each pair uses the rows where both values are present; fewer than two
    such rows or a constant column give null.
    """
    cols = numeric_columns(df)
    pairs = [(a, b) for a in cols for b in cols]
    one = df.agg(
        *[
            _correlation(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{i}")
            for i, (a, b) in enumerate(pairs)
        ]
    )
    long = one.unpivot([], [f"{i}" for i in range(len(pairs))], "_i", "corr")
    names = df.sparkSession.createDataFrame(
        [(str(i), a, b) for i, (a, b) in enumerate(pairs)], "_i string, col_a string, col_b string"
    )
    return long.join(F.broadcast(names), "_i").select(
        "col_a", "col_b", F.nanvl("corr", F.lit(None).cast("double")).alias("corr")
    )


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``column``: bin, lower, upper, count (empty bins too).

    Bins are right-closed and the minimum falls in bin 1; when all values are
    equal everything is in bin 1.
    """
    x = F.col(column).cast("double")
    bounds = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.when(hi == lo, F.lit(1)).otherwise(F.ceil((x - lo) / width))
    bin_of = F.least(F.greatest(F.lit(1), raw_bin), F.lit(bins)).cast("int")
    counted = df.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    axis = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        axis.join(counted, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("lower"),
            (lo + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )


def value_counts_top(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` commonest values (null is a value), ties by value, null last."""
    return (
        df.groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("_v").asc_nulls_last())
        .limit(n)
        .select(F.col("_v").cast("string").alias("value"), "count")
    )


def distinct_pairs(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Distinct (state, city) and (category, sub_category) pairs with both present."""
    sc = (
        raw_orders.where(F.col("state").isNotNull() & F.col("city").isNotNull())
        .select(F.lit("state_city").alias("pair_kind"), F.col("state").alias("first"), F.col("city").alias("second"))
        .distinct()
    )
    cs = (
        raw_products.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
        .select(
            F.lit("category_sub_category").alias("pair_kind"),
            F.col("category").alias("first"),
            F.col("sub_category").alias("second"),
        )
        .distinct()
    )
    return sc.unionByName(cs).orderBy("pair_kind", "first", "second")


def orders_per_month(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows per (year, month) of order_date; null dates dropped."""
    return (
        raw_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("year", "month")
    )


def top_product_by_units(lines: DataFrame, products: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` products with most units sold (ties: smaller id) with attributes."""
    units = lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"))
    top = units.orderBy(F.col("units").desc_nulls_last(), F.col("product_id").asc_nulls_last()).limit(n)
    return (
        top.join(products.select("product_id", "brand", "category", "sub_category"), "product_id", "left")
        .select("product_id", "units", "brand", "category", "sub_category")
        .orderBy(F.col("units").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    )


def avg_net_by_product(lines: DataFrame) -> DataFrame:
    """Mean net line amount per product_id (null id is one group), 2 places."""
    return lines.groupBy("product_id").agg(
        round_money(F.sum("net_amount") / F.count("net_amount"), 14).alias("avg_net_amount")
    )


def top_customers_by_orders(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with most order rows (ties: smaller id) with attributes."""
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    top = counts.orderBy(F.col("orders").desc(), F.col("customer_id").asc_nulls_last()).limit(n)
    return (
        top.join(customers.select("customer_id", "full_name", "gender", "age", "city"), "customer_id", "left")
        .select("customer_id", "orders", "full_name", "gender", "age", "city")
        .orderBy(F.col("orders").desc(), F.col("customer_id").asc_nulls_last())
    )


def most_active_state(orders: DataFrame, year: int, top: int = 10) -> DataFrame:
    """The state in the top ``top`` by both orders and revenue in ``year``.

    Best revenue first, then orders, then state name; no row if none.
    """
    per_state = (
        orders.where(F.year("order_date") == F.lit(year))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )
    by_orders = per_state.orderBy(F.col("orders").desc(), F.col("state").asc_nulls_last()).limit(top).select("state")
    by_revenue = (
        per_state.orderBy(F.col("revenue").desc_nulls_last(), F.col("state").asc_nulls_last()).limit(top).select("state")
    )
    both = per_state.join(by_orders, "state", "left_semi").join(by_revenue, "state", "left_semi")
    return (
        both.orderBy(F.col("revenue").desc_nulls_last(), F.col("orders").desc(), F.col("state").asc_nulls_last())
        .limit(1)
        .select("state", "orders", F.col("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def top_products_by_revenue(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with largest net revenue (ties: smaller id), with brand."""
    joined = lines.select("product_id", "net_amount").join(products.select("product_id", "brand"), "product_id")
    per = joined.groupBy("product_id", "brand").agg(F.sum("net_amount").alias("revenue"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()).limit(n)
