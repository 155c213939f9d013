"""Raw extract -> clean table operators.

Each function takes raw DataFrames and returns the clean table, one row per
business key.  Survivors of repeated keys are chosen by an explicit order
(earliest ``loaded_at``), fills follow fixed rules, and random imputations
are seeded hashes, so a rerun over the same input gives the same table.
Text is compared byte for byte: nothing is trimmed or case-folded unless a
rule says so.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry import schemas
from basketry.functions.columns import money_text_to_decimal, title_case
from basketry.operators.dedupe import (
    commonest_partner,
    fill_from_lookup,
    first_loaded,
    mode_by,
)
from basketry.operators.imputation import balanced_impute, with_range_label
from basketry.session import materialize

AGE_BINS = 30
MRP_BINS = 30
MRP_LOW, MRP_HIGH = 0.0, 5100.0
DEFAULT_SEED = 20240101


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def linspace_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Equal-width bin edges from ``lo`` to ``hi`` (``bins + 1`` values)."""
    return [float(x) for x in np.linspace(lo, hi, bins + 1)]


# ---------------------------------------------------------------- customers


def fill_customer_names(customers: DataFrame) -> DataFrame:
    """Compose missing full names and fill gender / name defaults.

    full_name null -> trim(first + ' ' + last) with nulls read as empty, an
    empty result staying null.  gender null -> 'U'.  Both names null ->
    'unknown' / 'unknown' / 'Unknown'; then remaining nulls -> 'Unknown'
    (full_name) or 'unknown' (first_name, last_name).
    """
    composed = F.nullif(
        F.trim(F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))),
        F.lit(""),
    )
    both_missing = F.col("first_name").isNull() & F.col("last_name").isNull()
    return (
        customers.withColumn("full_name", F.coalesce(F.col("full_name"), composed))
        .withColumn("gender", F.coalesce(F.col("gender"), F.lit("U")))
        .withColumn(
            "full_name", F.when(both_missing, F.lit("Unknown")).otherwise(F.coalesce("full_name", F.lit("Unknown")))
        )
        .withColumn("first_name", F.coalesce(F.col("first_name"), F.lit("unknown")))
        .withColumn("last_name", F.coalesce(F.col("last_name"), F.lit("unknown")))
    )


def first_customers(raw_customers: DataFrame) -> DataFrame:
    """The earliest-loaded raw row of each customer, written once and read back."""
    return materialize(first_loaded(raw_customers, ["customer_id"]), "customers-first")


def clean_customers(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    seed: int = DEFAULT_SEED,
    earliest: DataFrame | None = None,
) -> DataFrame:
    """One clean row per customer_id.

    The earliest-loaded raw row survives.  Missing names and gender follow
    :func:`fill_customer_names`.  A missing city becomes the commonest
    non-null city of that customer's raw orders (ties: smallest), else
    'unknown'.  Missing ages are drawn so that the 30 equal-width age bins
    between the smallest and largest known age fill towards equal counts;
    ``age_range`` labels the right-closed bin of the age.  ``earliest`` is
    :func:`first_customers` of the same input when already computed.
    """
    c = (earliest if earliest is not None else first_customers(raw_customers)).drop("loaded_at")
    c = fill_customer_names(c)
    # Only the orders of customers without a city matter; filter them before aggregating.
    needy = materialize(c.where(F.col("city").isNull()).select("customer_id"), "customers-without-city")
    orders_for = raw_orders.select("customer_id", "city").join(needy, "customer_id", "left_semi")
    order_city = mode_by(orders_for, ["customer_id"], "city", "_order_city")
    c = fill_from_lookup(c, F.col("city").isNull(), order_city, ["customer_id"], "city", "_order_city")
    c = c.withColumn("city", F.coalesce(F.col("city"), F.lit("unknown")))
    # Several passes follow (bounds, bin counts, ranking); materialise once.
    c = materialize(c, "customers-filled")
    bounds = c.agg(F.min("age").alias("lo"), F.max("age").alias("hi")).first()
    if bounds["lo"] is None:
        c = c.withColumn("age_range", F.lit(None).cast("string"))
        return _conform(c, schemas.CLEAN_CUSTOMERS)
    edges = linspace_edges(int(bounds["lo"]), int(bounds["hi"]), AGE_BINS)
    c = balanced_impute(c, "age", ["customer_id"], edges, seed, T.IntegerType(), integral=True)
    c = with_range_label(c, "age", edges, "age_range")
    return _conform(c, schemas.CLEAN_CUSTOMERS)


# ----------------------------------------------------------------- products


def standardize_category(products: DataFrame, category_map: DataFrame) -> DataFrame:
    """category := the mapped category of the raw sub_category, else 'Other'.

    The match is exact and case-sensitive.  The map is a reference
    table that Spark broadcasts while its size allows it.
    """
    mapping = category_map.select(F.col("sub_category").alias("_sub"), F.col("category").alias("_mapped"))
    joined = products.join(mapping, products["sub_category"] == mapping["_sub"], "left")
    return joined.withColumn("category", F.coalesce(F.col("_mapped"), F.lit("Other"))).drop("_sub", "_mapped")


def clean_products(raw_products: DataFrame, category_map: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One clean row per product_id.

    Earliest-loaded row survives; category is standardised from the raw
    sub_category; sub_category is title-cased; a missing sub_category takes
    the commonest one among products of the same brand and category (ties:
    smallest), else 'other'; a missing brand becomes 'other'.  Missing list
    prices are drawn so that 30 equal-width bins over 0..5100 fill towards
    equal counts; ``mrp_range`` labels the bin (null above 5100).
    """
    p = first_loaded(raw_products, ["product_id"]).drop("loaded_at")
    p = standardize_category(p, category_map)
    p = p.withColumn("sub_category", title_case("sub_category"))
    commonest = mode_by(p, ["brand", "category"], "sub_category", "_common_sub")
    p = fill_from_lookup(
        p,
        F.col("sub_category").isNull() & F.col("brand").isNotNull(),
        commonest,
        ["brand", "category"],
        "sub_category",
        "_common_sub",
    )
    p = p.withColumn("sub_category", F.coalesce(F.col("sub_category"), F.lit("other"))).withColumn(
        "brand", F.coalesce(F.col("brand"), F.lit("other"))
    )
    edges = linspace_edges(MRP_LOW, MRP_HIGH, MRP_BINS)
    p = materialize(p, "products-filled")
    p = balanced_impute(p, "mrp", ["product_id"], edges, seed, schemas.MONEY)
    p = with_range_label(p, "mrp", edges, "mrp_range")
    return _conform(p, schemas.CLEAN_PRODUCTS)


# ------------------------------------------------------------------- orders


def place_pairs(raw_orders: DataFrame, home: DataFrame) -> DataFrame:
    """How often each (city, state) pair occurs in raw orders: columns city, state, n.

    Every row counts, repeated and re-sent ones too.  A missing city takes the
    customer's home city (``home``: customer_id, city) first.  Rows are counted
    before the join, so it sees few rows of a customer with very many orders.
    """
    rows = raw_orders.where(F.col("state").isNotNull())
    known = rows.where(F.col("city").isNotNull()).groupBy("city", "state").agg(F.count(F.lit(1)).alias("n"))
    homeless = rows.where(F.col("city").isNull()).groupBy("customer_id", "state").agg(F.count(F.lit(1)).alias("n"))
    filled = homeless.join(home.where(F.col("city").isNotNull()), "customer_id").select("city", "state", "n")
    return known.unionByName(filled).groupBy("city", "state").agg(F.sum("n").alias("n"))


def fill_city_state(orders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cross-fill city and state from the commonest ``pairs`` (city, state, n).

    State is filled first with the city's commonest state, then city with the
    state's commonest city (ties: smallest).
    """
    pairs = materialize(pairs, "city-state-pairs")
    state_of_city = commonest_partner(pairs, "city", "state", "n", "_state_of_city")
    city_of_state = commonest_partner(pairs, "state", "city", "n", "_city_of_state")
    o = fill_from_lookup(
        orders,
        F.col("state").isNull() & F.col("city").isNotNull(),
        state_of_city,
        ["city"],
        "state",
        "_state_of_city",
    )
    return fill_from_lookup(
        o,
        F.col("city").isNull() & F.col("state").isNotNull(),
        city_of_state,
        ["state"],
        "city",
        "_city_of_state",
    )


def fill_order_defaults(orders: DataFrame) -> DataFrame:
    """payment -> 'Other'; city and state both missing -> 'unknown'; status -> 'Nonupdated'."""
    both_missing = F.col("city").isNull() & F.col("state").isNull()
    return (
        orders.withColumn("_no_place", both_missing)
        .withColumn("payment_method", F.coalesce(F.col("payment_method"), F.lit("Other")))
        .withColumn("city", F.when(F.col("_no_place"), F.lit("unknown")).otherwise(F.col("city")))
        .withColumn("state", F.when(F.col("_no_place"), F.lit("unknown")).otherwise(F.col("state")))
        .withColumn("order_status", F.coalesce(F.col("order_status"), F.lit("Nonupdated")))
        .drop("_no_place")
    )


def clean_orders(
    raw_orders: DataFrame,
    raw_customers: DataFrame,
    pairs: DataFrame | None = None,
    earliest_customers: DataFrame | None = None,
) -> DataFrame:
    """One clean row per order_id.

    Earliest-loaded row survives.  (1) A missing city takes the city of the
    customer's earliest raw customer row.  (2) City and state cross-fill
    from the commonest pairs of all raw rows, or from ``pairs`` if counts are
    kept elsewhere.  (3) Defaults for payment, location and status.  order_ts
    becomes text ``yyyy-MM-dd HH:mm``.
    """
    earliest = earliest_customers if earliest_customers is not None else first_loaded(raw_customers, ["customer_id"])
    # Only the customers of orders without a city lend theirs.
    homeless = raw_orders.where(F.col("city").isNull()).select("customer_id").distinct()
    home = materialize(earliest.select("customer_id", "city").join(homeless, "customer_id", "left_semi"), "home-cities")
    if pairs is None:
        pairs = place_pairs(raw_orders, home)
    return fill_orders(first_loaded(raw_orders, ["order_id"]), home, pairs)


def fill_orders(orders: DataFrame, earliest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Steps (1) to (3) of :func:`clean_orders` for raw orders whose ids are unique already."""
    o = orders.drop("loaded_at")
    home = earliest.select("customer_id", F.col("city").alias("_home_city"))
    o = fill_from_lookup(
        o,
        F.col("city").isNull() & F.col("customer_id").isNotNull(),
        home,
        ["customer_id"],
        "city",
        "_home_city",
    )
    o = fill_city_state(o, pairs)
    o = fill_order_defaults(o)
    # Render the instant as UTC wall-clock time whatever the session time zone.
    utc_wall_clock = F.to_utc_timestamp("order_ts", F.current_timezone())
    o = o.withColumn("order_ts", F.date_format(utc_wall_clock, "yyyy-MM-dd HH:mm"))
    return _conform(o, schemas.CLEAN_ORDERS)


# -------------------------------------------------------------- order lines


def parse_line_money(items: DataFrame) -> DataFrame:
    """Parse the money text of order lines and impute missing discounts.

    discount null -> |net_amount - unit_price x quantity| when all three are
    known; afterwards null money becomes 0.
    """
    parsed = (
        items.withColumn("unit_price", money_text_to_decimal("unit_price"))
        .withColumn("discount", money_text_to_decimal("discount"))
        .withColumn("net_amount", money_text_to_decimal("net_amount"))
    )
    implied = F.round(F.abs(F.col("net_amount") - F.col("unit_price") * F.col("quantity")), 2).try_cast(schemas.MONEY)
    zero = F.lit(0).cast(schemas.MONEY)
    return (
        parsed.withColumn("discount", F.coalesce(F.col("discount"), implied))
        .withColumn("unit_price", F.coalesce(F.col("unit_price"), zero))
        .withColumn("discount", F.coalesce(F.col("discount"), zero))
        .withColumn("net_amount", F.coalesce(F.col("net_amount"), zero))
    )


def dedupe_raw_lines(raw_items: DataFrame) -> DataFrame:
    """One raw line per (order_id, product_id): earliest loaded, then smallest line id."""
    return first_loaded(raw_items, ["order_id", "product_id"], "order_item_id")


def clean_order_items(raw_items: DataFrame) -> DataFrame:
    """One typed line per (order_id, product_id) with parsed money."""
    return typed_lines(dedupe_raw_lines(raw_items))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Clean lines from raw ones that are unique by order and product already."""
    return _conform(parse_line_money(lines.drop("loaded_at")), schemas.CLEAN_ORDER_ITEMS)
