"""Which city goes with which state, as counts of order rows that grow day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.dedupe import commonest_partner


def place_fills(counts: DataFrame) -> DataFrame:
    """Mark each city's commonest state and each state's commonest city (ties: smallest) in ``city, state, order_rows``."""
    states = commonest_partner(counts, "city", "state", "order_rows", "_state")
    cities = commonest_partner(counts, "state", "city", "order_rows", "_city")
    return counts.join(states, "city").join(cities, "state").select(
        "city", "state", "order_rows", (F.col("state") == F.col("_state")).alias("fills_state"), (F.col("city") == F.col("_city")).alias("fills_city")
    )


def partner_history(pairs: DataFrame, key: str, partner: str) -> DataFrame:
    """From when to when which ``partner`` was the commonest of each ``key``.

    ``pairs`` has columns city, state, day and n.  Returns ``key``, ``partner``,
    ``from_day``, ``to_day`` (exclusive; null for the last) and ``is_first``.
    Ties go to the smallest partner.  All tables here have one row per place and
    day, however many orders there are.
    """
    counts = pairs.groupBy(F.col(key).alias("key"), F.col(partner).alias("partner"), "day").agg(F.sum("n").alias("n"))
    grid = counts.select("key", "day").distinct().join(counts.select("key", "partner").distinct(), "key")
    upto = Window.partitionBy("key", "partner").orderBy("day")
    running = grid.join(counts, ["key", "partner", "day"], "left").withColumn("sum", F.sum(F.coalesce("n", F.lit(0))).over(upto))
    best = running.where("sum > 0").groupBy("key", "day").agg(F.min_by("partner", F.struct(-F.col("sum"), "partner")).alias("partner"))
    by_day = Window.partitionBy("key").orderBy("day")
    changes = best.withColumn("before", F.lag("partner").over(by_day)).where("before is null or before <> partner")
    return changes.select(
        "key", "partner", F.col("day").alias("from_day"), F.lead("day").over(by_day).alias("to_day"), F.col("before").isNull().alias("is_first")
    )


def partner_on(rows: DataFrame, key: str, day: str, history: DataFrame, partner: str, since: str) -> DataFrame:
    """Add each row's ``partner`` of its ``key`` as of ``day``, or the first one if there was none yet.

    ``since`` is the day from which on that partner is known: ``day`` or later.
    Rows without key, day or any partner get nulls.
    """
    names = history.select(F.col("key").alias("_key"), F.col("partner").alias("_partner"), "from_day", "to_day", "is_first")
    holds = (F.col(day) >= F.col("from_day")) & (F.col("to_day").isNull() | (F.col(day) < F.col("to_day")))
    joined = rows.join(names, (F.col(key) == F.col("_key")) & (holds | (F.col("is_first") & (F.col(day) < F.col("from_day")))), "left")
    return joined.select(rows["*"], F.col("_partner").alias(partner), F.when(F.col("_key").isNotNull(), F.greatest(day, "from_day")).alias(since))
