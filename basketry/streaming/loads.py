"""Incremental, restartable loads of arriving orders and lines.

Raw order headers and order lines land as Parquet files in two folders, in
load-time order.  :func:`start_incremental_load` reads both folders as one
Structured Streaming source and, per micro-batch (``foreachBatch``):

1. adds the batch's (city, state) pairs to the running counts, keeps the
   first arrival of each order id, cleans it as the batch job does with the
   counts so far, and appends it to the clean-order state;
2. joins the held lines plus the batch's lines to all clean orders so far;
3. appends fact rows whose (order_id, product_id) is not in the fact yet;
4. holds lines whose order, product or customer has not arrived yet.

Every write is keyed so that replaying a batch after a failure changes
nothing: held lines are a partition per batch id (overwritten on replay),
clean orders and fact rows are appended only for keys not yet present.
The stream's checkpoint records which files each batch consumed, so a
restart neither loses nor repeats input.

:func:`start_daily_revenue` reads the growing fact folder as a stream and
keeps a running per-day order value; late rows update their day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry import schemas
from basketry.operators import cleaning, warehouse
from basketry.operators.dedupe import first_loaded
from basketry.plans.etl import run_concurrently
from basketry.session import materialize
from basketry.sources.tables import read_if_present, write_table

ORDER_FIELDS = [f.name for f in schemas.RAW_ORDERS.fields]
LINE_FIELDS = [f.name for f in schemas.RAW_ORDER_ITEMS.fields]


def order_arrivals(spark: SparkSession, orders_dir: str, lines_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One stream of arriving raw orders and lines in an envelope.

    Columns: kind ('order' or 'line'), loaded_at, order (struct of a raw
    order row, null for lines), line (struct of a raw line, null for orders).
    """
    def reader(schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    o = reader(schemas.RAW_ORDERS).parquet(orders_dir)
    li = reader(schemas.RAW_ORDER_ITEMS).parquet(lines_dir)
    order_struct = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    line_struct = F.struct(*[F.col(c) for c in LINE_FIELDS])
    null_order = F.lit(None).cast(schemas.RAW_ORDERS)
    null_line = F.lit(None).cast(schemas.RAW_ORDER_ITEMS)
    return o.select(
        F.lit("order").alias("kind"), "loaded_at", order_struct.alias("order"), null_line.alias("line")
    ).unionByName(
        li.select(F.lit("line").alias("kind"), "loaded_at", null_order.alias("order"), line_struct.alias("line"))
    )


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a batch as a partition of their own; a replay of the batch replaces it."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


class IncrementalOrderLoader:
    """The per-batch work of the incremental fact load (see module doc).

    ``raw_customers`` and ``raw_products`` are read as of each batch: only
    rows loaded no later than the batch's newest arrival count.
    """

    def __init__(self, raw_customers: DataFrame, raw_products: DataFrame, root: str):
        self.raw_customers = raw_customers
        self.raw_products = raw_products
        self.root = root
        self.fact_path = os.path.join(root, "fact_orders")
        self.orders_path = os.path.join(root, "state", "clean_orders")
        self.places_path = os.path.join(root, "state", "place_counts")
        self.held_path = os.path.join(root, "state", "held_lines")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            newest = batch.agg(F.max("loaded_at")).first()[0]
            if newest is None:
                return
            customers = self.raw_customers.where(F.col("loaded_at") <= F.lit(newest))
            products = self.raw_products.where(F.col("loaded_at") <= F.lit(newest))
            # None of these needs another, so they run side by side.
            ready = run_concurrently({
                "customers": lambda: cleaning.first_customers(customers),
                "orders": lambda: self._first_orders(batch),
                "lines": lambda: self._open_lines(batch, batch_id),
                "products": lambda: materialize(products.select("product_id").distinct(), "known-products"),
            })
            self._load_orders(batch, batch_id, ready["orders"], ready["customers"])
            self._load_lines(spark, batch_id, ready["lines"], ready["customers"].select("customer_id"), ready["products"])
        finally:
            batch.unpersist()

    def _places(self, raw: DataFrame, batch_id: int, homes: DataFrame) -> DataFrame:
        """Counts of (city, state) pairs so far: one small partition per batch, so earlier orders aren't read again."""
        _write_batch(cleaning.place_pairs(raw, homes), self.places_path, batch_id)
        counts = raw.sparkSession.read.schema("city string, state string, n long, batch_id long").parquet(self.places_path)
        return counts.where(F.col("batch_id") <= batch_id).groupBy("city", "state").agg(F.sum("n").alias("n"))

    def _first_orders(self, batch: DataFrame) -> DataFrame:
        """The batch's first row of each order; read twice: for the ids to look up and for the rows that are new."""
        return materialize(first_loaded(batch.where(F.col("kind") == "order").select("order.*"), ["order_id"]), "arrived-orders")

    def _load_orders(self, batch: DataFrame, batch_id: int, first: DataFrame, earliest: DataFrame) -> None:
        raw = batch.where(F.col("kind") == "order").select("order.*")
        places = self._places(raw, batch_id, earliest.select("customer_id", "city"))
        fresh = warehouse.new_keys(first, read_if_present(batch.sparkSession, self.orders_path), ["order_id"])
        clean = cleaning.fill_orders(fresh, earliest, places)
        # Sorted by order id inside each file, so lookups of a batch's orders skip row groups.
        write_table(clean.sortWithinPartitions("order_id"), self.orders_path, mode="append")

    def _open_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's lines and those held so far, one per order and product."""
        arrived = batch.where(F.col("kind") == "line").select("line.*")
        held = read_if_present(batch.sparkSession, self.held_path)
        if held is not None:
            earlier = held.where(F.col("batch_id") < batch_id)
            last = earlier.agg(F.max("batch_id")).first()[0]
            if last is not None:
                arrived = arrived.unionByName(earlier.where(F.col("batch_id") == last).drop("batch_id"))
        return materialize(first_loaded(arrived, ["order_id", "product_id"], "order_item_id"), "arrived-lines")

    def _load_lines(
        self, spark: SparkSession, batch_id: int, candidates: DataFrame, known_customers: DataFrame, known_products: DataFrame
    ) -> None:
        # Only the loaded orders that these lines refer to; the fact and the held lines both need them.
        wanted = candidates.select("order_id").distinct()
        orders = materialize(spark.read.parquet(self.orders_path).join(wanted, "order_id", "left_semi"), "wanted-orders")
        run_concurrently({
            "fact": lambda: self._add_fact_rows(spark, candidates, orders, known_products, known_customers),
            "held": lambda: self._hold_lines(batch_id, candidates, orders, known_products, known_customers),
        })

    def _add_fact_rows(
        self, spark: SparkSession, candidates: DataFrame, orders: DataFrame, known_products: DataFrame, known_customers: DataFrame
    ) -> None:
        fact = warehouse.build_fact(cleaning.typed_lines(candidates), orders, known_products, known_customers)
        existing = read_if_present(spark, self.fact_path)
        if existing is not None:
            fact = materialize(fact, "fact-candidates")  # read twice below
        write_table(
            warehouse.new_fact_rows(fact, existing).hint("rebalance", schemas.FACT_PARTITION_COLUMN),
            self.fact_path,
            partition_by=[schemas.FACT_PARTITION_COLUMN],
            mode="append",
        )

    def _hold_lines(
        self, batch_id: int, candidates: DataFrame, orders: DataFrame, known_products: DataFrame, known_customers: DataFrame
    ) -> None:
        """Hold lines that could still land: order, product or buyer not arrived yet."""
        buyers = known_customers.withColumn("_buyer", F.lit(True))
        arrived_orders = orders.select("order_id", "customer_id").join(buyers, "customer_id", "left").select(
            "order_id", (F.col("customer_id").isNull() | F.col("_buyer").isNotNull()).alias("_settled")
        )
        still = (
            candidates.join(arrived_orders, "order_id", "left")
            .join(known_products.withColumn("_product", F.lit(True)), "product_id", "left")
            .where(~F.coalesce("_settled", F.lit(False)) | F.col("_product").isNull())
            .select(*candidates.columns)
        )
        _write_batch(still, self.held_path, batch_id)


def start_incremental_load(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    raw_customers: DataFrame,
    raw_products: DataFrame,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the incremental fact load; the fact lands in ``root/fact_orders``.

    The checkpoint lives in ``root/_checkpoint``; starting again with the
    same ``root`` resumes where the last run stopped.
    """
    loader = IncrementalOrderLoader(raw_customers, raw_products, root)
    writer = (
        order_arrivals(spark, orders_dir, lines_dir, max_files_per_trigger)
        .writeStream.foreachBatch(loader.process)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact written by the incremental load (business columns only)."""
    return spark.read.schema(schemas.FACT).parquet(os.path.join(root, "fact_orders")).select(*schemas.FACT_COLUMNS)


def start_daily_revenue(
    spark: SparkSession, fact_dir: str, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running order value and line count per order day over the growing fact.

    The fact folder is read as a file stream; a streaming aggregation keeps
    one state row per day, so late lines update their day.  Each batch
    rewrites ``target`` with the complete per-day table (one row per day).
    """
    stream = spark.readStream.schema(schemas.FACT).parquet(fact_dir)
    daily = stream.groupBy(F.col("order_date").alias("order_day")).agg(
        F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("lines")
    )

    def publish(df: DataFrame, _batch_id: int) -> None:
        df.write.mode("overwrite").parquet(target)

    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
