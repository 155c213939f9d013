"""Running counts of (city, state) pairs while raw orders stream in.

Spark keeps one state row per pair in the stream's checkpoint, so the work of a
batch follows its own orders, and a restart goes on where the last run stopped
without losing or repeating a row.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.operators.places import place_fills


def home_cities(raw_customers: DataFrame) -> DataFrame:
    """The city of each customer's earliest row: customer_id, home; of equally early rows the smallest known city."""
    order = F.struct("loaded_at", F.col("city").isNull(), "city")
    return raw_customers.groupBy("customer_id").agg(F.min_by("city", order).alias("home"))


def start_place_counts(spark: SparkSession, orders_dir: str, raw_customers: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Count the pairs of all order files in ``orders_dir``, and of those that arrive.

    Every row counts; a missing city is first filled with the customer's home
    city.  After each batch the table of places is written to a new folder under
    ``root/places``; :func:`read_place_counts` reads the newest.  Starting again
    with the same ``root`` resumes the counts.
    """
    orders = spark.readStream.schema(schemas.RAW_ORDERS).parquet(orders_dir).where("state is not null").select("city", "state", "customer_id")
    city = F.coalesce("city", "home")
    counts = orders.join(home_cities(raw_customers), "customer_id", "left").where(city.isNotNull()).groupBy(city.alias("city"), "state").agg(F.count(F.lit(1)).alias("order_rows"))

    def publish(table: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same table once more, beside the first.
        table.write.parquet(os.path.join(root, "places", f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"))

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_place_counts(spark: SparkSession, root: str) -> DataFrame:
    """The newest counts, and which pair fills a missing state or city."""
    every = spark.read.parquet(os.path.join(root, "places"))
    newest = every.agg(F.max("batch")).first()[0]
    return place_fills(every.where(F.col("batch") == newest).select("city", "state", "order_rows"))
