"""A warehouse that lasts between runs and takes in the shop's extracts day by day.

:func:`load_days` loads every day that is in the extract folder and not in the
warehouse yet, one or many, in one pass: each order line lands on the first day
by which its order, product and customer have arrived and its order's city and
state are known or can be filled from the pairs seen until then.  So the result
does not depend on how the days are spread over runs.  Lines that can't land
yet are held for later runs; loaded days and landed rows never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import cleaning, places, warehouse
from basketry.operators.dedupe import first_loaded
from basketry.plans import stored_reports
from basketry.plans.etl import run_concurrently
from basketry.session import materialize
from basketry.sources.extracts import DAY, TABLES, read_extracts
from basketry.sources.versions import LOG, VersionedTables

LINE_COLUMNS = ["order_id", "product_id", "quantity", "unit_price", "discount", "net_amount", "line_day"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "city", "state", "payment_method", "order_status", "total_amount", "order_day"]


def load_days(spark: SparkSession, extracts: str, category_map: DataFrame, root: str, until: dt.date | None = None) -> None:
    """Load the days after the last loaded one, up to ``until``, into the warehouse at ``root``.

    A run that fails leaves the warehouse as it was; the next one starts over
    with the same days.  Without new days nothing happens.
    """
    store = VersionedTables(spark, root)
    last = load_log(spark, root).agg(F.max(DAY)).first()[0] if store.loads else None

    def arrived(name: str) -> DataFrame:
        rows = read_extracts(spark, extracts, name)
        rows = rows.where(F.col(DAY) > F.lit(last)) if last else rows
        return materialize(rows.where(F.col(DAY) <= F.lit(until)) if until else rows, name)

    raw = run_concurrently({name: lambda name=name: arrived(name) for name in TABLES})
    days = raw["raw_order_items"].groupBy(DAY).agg(F.count(F.lit(1)).alias("raw_lines"))
    for name in ("raw_customers", "raw_products", "raw_orders"):
        days = days.unionByName(raw[name].select(DAY).distinct().withColumn("raw_lines", F.lit(0).cast("long")))
    days = materialize(days.groupBy(DAY).agg(F.sum("raw_lines").alias("raw_lines")), "days")
    newest = days.agg(F.max(DAY)).first()[0]
    if newest is None:
        return
    load = store.new_load(newest)

    def unseen(table: str, name: str, keys: list[str], *then: str) -> DataFrame:
        """The first row of each key that no earlier day had; rows of known keys are dropped before the others are compared."""
        return first_loaded(warehouse.new_keys(raw[name].dropna(subset=keys), store.every(table), keys), keys, *then)

    def add_lines() -> DataFrame:
        fresh = materialize(unseen("line_keys", "raw_order_items", ["order_id", "product_id"], "order_item_id"), "new-lines")
        store.add("line_keys", load, fresh.select("order_id", "product_id"))
        return fresh

    customers = lambda: cleaning.fill_customer_names(unseen("dim_customers", "raw_customers", ["customer_id"]))
    products = lambda: cleaning.standardize_category(unseen("dim_products", "raw_products", ["product_id"]), category_map)
    fresh = run_concurrently({
        "lines": add_lines,
        "customers": lambda: store.add("dim_customers", load, customers().select(*warehouse.DIM_CUSTOMER_COLUMNS, F.col(DAY).alias("customer_day"))),
        "products": lambda: store.add("dim_products", load, products().fillna({"brand": "other"}).select(*warehouse.DIM_PRODUCT_COLUMNS, F.col(DAY).alias("product_day"))),
        "orders": lambda: store.add("orders", load, unseen("orders", "raw_orders", ["order_id"]).withColumnRenamed(DAY, "order_day").select(*ORDER_COLUMNS)),
    })["lines"]
    homes = store.every("dim_customers", load).select("customer_id", F.col("city").alias("home"), "customer_day")
    _count_places(store, load, raw["raw_orders"], homes)

    lines = materialize(_placed(store, load, _with_held(store, fresh), homes), "open-lines")
    nowhere = F.col("city").isNull() & F.col("state").isNull()
    fact = lines.where("land_day is not null").select(
        *LINE_COLUMNS[:-1], "customer_id", "order_date", "total_amount",
        F.when(nowhere, "unknown").otherwise(F.coalesce("city", "filled_city")).alias("city"),
        F.when(nowhere, "unknown").otherwise(F.coalesce("state", "filled_state")).alias("state"),
        F.coalesce("payment_method", F.lit("Other")).alias("payment_method"), F.coalesce("order_status", F.lit("Nonupdated")).alias("order_status"),
        F.col("land_day").alias(DAY), F.date_format("order_date", "yyyy-MM").alias(schemas.FACT_PARTITION_COLUMN),
    )
    fact = fact.select(*schemas.FACT_COLUMNS, DAY, schemas.FACT_PARTITION_COLUMN)
    store.add("fact_orders", load, fact.hint("rebalance", schemas.FACT_PARTITION_COLUMN), schemas.FACT_PARTITION_COLUMN)
    # A line whose order has no date can never land, so it isn't held any longer once everything else is there.
    held = lines.where("land_day is null and (ready_day is null or order_date is not null)")
    run_concurrently({
        "held": lambda: store.add("held_lines", load, held.select(*LINE_COLUMNS)),
        "reports": lambda: stored_reports.refresh(store, load),
    })
    store.add(LOG, load, _log(days, lines, load_log(spark, root) if store.loads else None))


def _with_held(store: VersionedTables, fresh: DataFrame) -> DataFrame:
    """New lines with parsed money, and the lines held from earlier days."""
    money = [F.col(c).cast(schemas.MONEY).alias(c) for c in ("unit_price", "discount", "net_amount")]
    lines = cleaning.parse_line_money(fresh).select("order_id", "product_id", "quantity", *money, F.col(DAY).alias("line_day"))
    held = store.latest("held_lines")
    return lines if held is None else lines.unionByName(held)


def _count_places(store: VersionedTables, load: str, raw_orders: DataFrame, homes: DataFrame) -> None:
    """Add the (city, state) pairs of new order rows to the counts by day.

    A row without a city takes the customer's home city, so it counts from the
    day on which both are there; until then it is held.
    """
    rows = raw_orders.where("state is not null").groupBy("city", "state", F.when(F.col("city").isNull(), F.col("customer_id")).alias("customer_id"), F.col(DAY).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    homeless = rows.where("city is null").drop("city")
    held = store.latest("held_places")
    if held is not None:
        homeless = homeless.unionByName(held)
    found = materialize(homeless.join(homes, "customer_id", "left"), "homeless")
    counted = found.where("home is not null").select(F.col("home").alias("city"), "state", F.greatest("day", "customer_day").alias("day"), "n")
    store.add("place_counts", load, rows.where("city is not null").drop("customer_id").unionByName(counted).groupBy("city", "state", "day").agg(F.sum("n").alias("n")))
    store.add("held_places", load, found.where("customer_day is null").select("state", "customer_id", "day", "n"))


def _placed(store: VersionedTables, load: str, lines: DataFrame, homes: DataFrame) -> DataFrame:
    """Open lines with their order, the day on which all their parts were there (``ready_day``) and the day on which they land."""
    orders = store.every("orders", load).select(*ORDER_COLUMNS)
    # Only the orders of open lines are shuffled, not all orders ever loaded.
    orders = orders.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    products = store.every("dim_products", load).select("product_id", "product_day")
    joined = lines.join(orders, "order_id", "left").join(products, "product_id", "left").join(homes, "customer_id", "left")
    parts = [F.col(c) for c in ("order_day", "product_day", "customer_day")]
    complete = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    joined = joined.withColumn("city", F.coalesce("city", "home")).withColumn("ready_day", F.when(complete, F.greatest("line_day", *parts)))

    pairs = store.every("place_counts", load)
    cities = materialize(places.partner_history(pairs, "city", "state"), "state-of-city")
    states = materialize(places.partner_history(pairs, "state", "city"), "city-of-state")
    joined = joined.withColumn("_city", F.when(F.col("state").isNull(), F.col("city"))).withColumn("_state", F.when(F.col("city").isNull(), F.col("state")))
    filled = places.partner_on(joined, "_city", "ready_day", cities, "filled_state", "state_day")
    filled = places.partner_on(filled, "_state", "ready_day", states, "filled_city", "city_day")
    place_day = F.when(F.col("_city").isNotNull(), F.col("state_day")).when(F.col("_state").isNotNull(), F.col("city_day")).otherwise(F.col("ready_day"))
    return filled.withColumn("land_day", F.when(F.col("order_date").isNotNull(), place_day))


def _log(days: DataFrame, lines: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """One row per new day: raw lines, landed fact rows, and lines still waiting for their order, product or customer."""
    waiting = 0 if earlier is None else earlier.agg(F.max_by("waiting_lines", DAY)).first()[0]
    waited = F.col("ready_day").isNull() | (F.col("ready_day") > F.col("line_day"))
    starts = lines.where(waited).select(F.col("line_day").alias(DAY), F.lit(1).alias("change"))
    ends = lines.where(waited & F.col("ready_day").isNotNull()).select(F.col("ready_day").alias(DAY), F.lit(-1).alias("change"))
    changes = starts.unionByName(ends).groupBy(DAY).agg(F.sum("change").alias("change"))
    landed = lines.where("land_day is not null").groupBy(F.col("land_day").alias(DAY)).agg(F.count(F.lit(1)).alias("fact_rows"))
    # Changes on days of earlier runs are in ``waiting`` already and find no day here.
    # One row per day, so one window task is enough.
    upto = Window.orderBy(DAY)
    return days.join(landed, DAY, "left").join(changes, DAY, "left").select(
        DAY, "raw_lines", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        (F.lit(waiting) + F.sum(F.coalesce("change", F.lit(0))).over(upto)).cast("long").alias("waiting_lines"),
    )


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per loaded day: load_day, raw_lines, fact_rows, waiting_lines."""
    return VersionedTables(spark, root).every(LOG).drop("load")


def loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact as loaded so far, with the day on which each row landed."""
    return VersionedTables(spark, root).every("fact_orders").select(*schemas.FACT_COLUMNS, DAY, schemas.FACT_PARTITION_COLUMN)
