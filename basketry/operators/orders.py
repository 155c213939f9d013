"""Reports on what happens to orders and their lines: status over time, kept revenue, rejected lines, bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry import schemas


def plain(column: str):
    """Text in lower case without outer blanks."""
    return F.lower(F.trim(column))


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """Each order's statuses with the time from and to which they held.

    Of the rows of one moment the smallest known status counts; a moment without
    any keeps the status that was, or starts with 'Nonupdated'.  Moments that
    change nothing start no period, so repeated rows don't matter.  ``valid_to``
    is null for the current status.
    """
    moments = raw_orders.groupBy("order_id", "loaded_at").agg(F.min("order_status").alias("order_status"))
    by_time = Window.partitionBy("order_id").orderBy("loaded_at")
    known = F.coalesce(F.last("order_status", ignorenulls=True).over(by_time), F.lit("Nonupdated"))
    statuses = moments.select("order_id", "loaded_at", known.alias("order_status"))
    changes = statuses.withColumn("_before", F.lag("order_status").over(by_time)).where("_before is null or _before <> order_status")
    until = F.lead("loaded_at").over(by_time)
    return changes.select("order_id", "order_status", F.col("loaded_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def revenue_after_cancellations(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Booked net revenue per order month and payment method: lost, kept or still open by the orders' current status.

    Cancelled and returned orders are lost, delivered ones kept, all others open.
    """
    orders = fact.groupBy("order_id", F.date_format("order_date", "yyyy-MM").alias("order_month"), plain("payment_method").alias("payment_method")).agg(
        F.sum("net_amount").alias("net")
    )
    status = history.where("is_current").select("order_id", plain("order_status").alias("now"))
    lost, kept = F.col("now").isin("cancelled", "returned"), F.col("now") == "delivered"
    revenue = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("net"))), F.lit(0)).cast("decimal(20,2)")
    return orders.join(status, "order_id").groupBy("order_month", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(lost).alias("lost_orders"), revenue(F.lit(True)).alias("booked_revenue"),
        revenue(lost).alias("lost_revenue"), revenue(kept).alias("kept_revenue"), revenue(~lost & ~kept).alias("open_revenue"),
    )


def rejected_lines(raw_items: DataFrame, clean: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Every distinct (order, product) of the raw lines that has no fact row, with the first rule that it fails.

    With the fact, the result covers each pair exactly once; a null product is a
    pair like any other.
    """
    pairs = raw_items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("raw_lines"), F.min("loaded_at").alias("first_loaded_at"))
    # What landed leaves first, so the other joins see only the rejected lines.
    rejected = pairs.join(fact.select("order_id", "product_id"), ["order_id", "product_id"], "left_anti")
    lines = clean["order_items"].select(F.col("order_id").alias("_order"), F.col("product_id").alias("_product"), "net_amount")
    same = (F.col("order_id") == F.col("_order")) & F.col("product_id").eqNullSafe(F.col("_product"))
    known = lambda table, key, flag: clean[table].select(key, F.lit(True).alias(flag))
    checked = (
        rejected.join(lines, same, "left")
        .join(known("products", "product_id", "_has_product"), "product_id", "left")
        .join(clean["orders"].select("order_id", "customer_id", F.lit(True).alias("_has_order")), "order_id", "left")
        .join(known("customers", "customer_id", "_has_customer"), "customer_id", "left")
    )
    reason = (
        F.when(F.col("_has_product").isNull(), "unknown product")
        .when(F.col("_has_order").isNull(), "unknown order")
        .when(F.col("_has_customer").isNull(), "unknown customer")
        .otherwise("incomplete order")
    )
    return checked.select("order_id", "product_id", reason.alias("reason"), "raw_lines", "first_loaded_at", F.col("net_amount").cast(schemas.MONEY).alias("net_amount"))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """How often each two products are in one order, and how much more often than by chance.

    Pairs are made order by order and counted before the shuffle, so a product
    that is in very many orders gathers nowhere: its pairs spread over as many
    keys as it has partners.
    """
    baskets = fact.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    first = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = first.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    # The fact has a product once per order.
    single = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    side = lambda name: single.select(F.col("product_id").alias(f"product_{name}"), F.col("n").cast("double").alias(f"orders_{name}"))
    orders = fact.agg(F.count_distinct("order_id").cast("double")).scalar()
    return together.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "orders_together",
        (F.col("orders_together") / F.col("orders_a")).alias("confidence_a"), (F.col("orders_together") / F.col("orders_b")).alias("confidence_b"),
        (F.col("orders_together") * orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
    )
