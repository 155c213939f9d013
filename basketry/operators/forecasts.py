"""Predictions learnt from the shop's own order history: who will stay away, what will be ordered.

Both look at the history as it was on past days, learn from what followed, and
apply that to ``as_of``.  Fact rows after ``as_of`` are left out first, so they
can't matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

CHURN_DAYS = 90
#: Past days to learn from, each so long before the next that what followed is known.
CHURN_SNAPSHOTS = 2
DEMAND_DAYS = 28
DEMAND_SNAPSHOTS = 13
#: A little shrinkage keeps coefficients finite when few customers or products are known.
SHRINKAGE = 1e-3


def latest_known(fact: DataFrame, days: int) -> dt.date | None:
    """The last day whose next ``days`` days the fact covers; None for an empty fact."""
    newest = fact.agg(F.max("order_date")).first()[0]
    return newest and newest - dt.timedelta(days=days)


def _with_vector(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="_features").transform(rows)


def churn_probability(fact: DataFrame, customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """For each customer with an order up to ``as_of``: the probability of no order in the 90 days after it.

    A logistic regression on recency, age and frequency of the orders, fitted on
    the customers as they were 90 and 180 days earlier.  ``as_of`` is by default
    90 days before the last order date.  Without any earlier customer the
    probability is one half; where all or none stayed away before, it follows
    their share.  ``risk_category`` is 'High' from 0.7, 'Medium' from 0.4, else 'Low'.
    """
    as_of = as_of or latest_known(fact, CHURN_DAYS) or dt.date(1970, 1, 1)
    days = [as_of - dt.timedelta(days=CHURN_DAYS * k) for k in range(CHURN_SNAPSHOTS + 1)]
    orders = fact.where(F.col("order_date") <= F.lit(as_of)).select("customer_id", "order_date", "order_id").distinct()
    seen = orders.select("*", F.explode(F.array(*[F.lit(d) for d in days])).alias("day")).withColumn("age", F.datediff("day", "order_date"))
    within = lambda limit: F.count_if((F.col("age") >= 0) & (F.col("age") < limit))
    known = F.when(F.col("age") >= 0, F.col("age"))
    features = {"recency": F.min(known), "tenure": F.max(known), "orders": F.count(known), "quarter": within(90), "year": within(365)}
    snapshots = (
        seen.where(F.col("age") >= -CHURN_DAYS)
        .groupBy("customer_id", "day")
        .agg((F.count_if(F.col("age") < 0) == 0).cast("double").alias("churned"), *[f.alias(n) for n, f in features.items()])
        .where("orders > 0")
    )
    # Written once: counting, fitting and scoring each read the snapshots.
    snapshots = materialize(snapshots, "churn-snapshots")
    # Doubling a count matters as much for few orders as for many.
    snapshots = _with_vector(snapshots.withColumns({f"_{n}": F.log1p(n) for n in features}), [f"_{n}" for n in features])
    now, past = snapshots.where(F.col("day") == F.lit(as_of)), snapshots.where(F.col("day") < F.lit(as_of))
    rows, churned = past.agg(F.count(F.lit(1)), F.sum("churned")).first()
    if rows and 0 < churned < rows:
        model = LogisticRegression(featuresCol="_features", labelCol="churned", probabilityCol="_chances", regParam=SHRINKAGE).fit(past)
        scored = model.transform(now).withColumn("churn_probability", F.round(vector_to_array("_chances")[1], 6))
    else:
        scored = now.withColumn("churn_probability", F.lit(((churned or 0) + 1) / (rows + 2)))
    chance = F.col("churn_probability")
    risk = F.when(chance >= 0.7, "High").when(chance >= 0.4, "Medium").otherwise("Low")
    return scored.join(customers.select("customer_id", "full_name"), "customer_id", "left").select(
        "customer_id", "full_name", F.col("recency").cast("int").alias("days_since_last_order"), "churn_probability", risk.alias("risk_category")
    )


def product_demand_forecast(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """For each product ordered up to ``as_of``: units of the last 28 days, and those expected in the next 28.

    The history is cut into periods of 28 days that end on ``as_of``.  A linear
    regression learns from the last 13 periods how much a product's last period,
    its last three and its last year tell about the next one.  ``as_of`` is by
    default 28 days before the last order date.  Without an earlier period the
    last units are the prediction.
    """
    as_of = as_of or latest_known(fact, DEMAND_DAYS) or dt.date(1970, 1, 1)
    period = F.floor(F.datediff(F.lit(as_of), "order_date") / DEMAND_DAYS).cast("int")
    units = fact.where(F.col("order_date") <= F.lit(as_of)).groupBy("product_id", period.alias("period")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    every = units.groupBy("product_id").agg(F.max("period").alias("oldest")).select("product_id", F.explode(F.sequence(F.lit(0), "oldest")).alias("period"))
    history = every.join(units, ["product_id", "period"], "left").fillna(0, ["units"])
    back = Window.partitionBy("product_id").orderBy("period")  # from a period into the past
    mean = lambda periods: F.avg("units").over(back.rowsBetween(0, periods - 1))
    features = ["_last", "_quarter", "_year"]
    snapshots = history.withColumns({"_next": F.lag("units").over(back).cast("double"), "_last": F.col("units").cast("double"), "_quarter": mean(3), "_year": mean(13)})
    snapshots = _with_vector(snapshots.where(F.col("period") <= DEMAND_SNAPSHOTS), features)
    now, past = snapshots.where("period = 0"), snapshots.where("period > 0")
    if past.isEmpty():
        expected = now.withColumn("_expected", F.col("_last"))
    else:
        expected = LinearRegression(featuresCol="_features", labelCol="_next", predictionCol="_expected", fitIntercept=False, regParam=SHRINKAGE).fit(past).transform(now)
    return expected.select("product_id", F.col("units").cast("long").alias("units_last_28_days"), F.round(F.greatest(F.lit(0.0), "_expected"), 4).alias("predicted_units"))
