"""Predictions beat simple guesses, ignore the future and have a defined result for little history."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from basketry.operators import forecasts
from basketry.plans import jobs
from tests import factories


def test_churn_probability_beats_the_previous_share(spark, small_dir):
    fact, customers = jobs.load_warehouse_job(spark, small_dir), jobs.dim_customers_incremental_job(spark, small_dir)
    as_of = forecasts.latest_known(fact, 90)
    found = forecasts.churn_probability(fact, customers).toPandas().set_index("customer_id")
    dates = fact.select("customer_id", "order_date").distinct().toPandas()
    earlier = as_of - dt.timedelta(days=90)

    def churned(day):
        known = set(dates.customer_id[dates.order_date <= day])
        back = set(dates.customer_id[(dates.order_date > day) & (dates.order_date <= day + dt.timedelta(days=90))])
        return {c: c not in back for c in known}

    truth, before = churned(as_of), churned(earlier)
    share = sum(before.values()) / len(before)
    assert set(found.index) == set(truth) and len(truth) >= 1000
    chance = found.churn_probability.to_dict()
    loss = lambda p: -sum(math.log(p(c) if truth[c] else 1 - p(c)) for c in truth) / len(truth)
    assert loss(chance.get) < loss(lambda _: share)
    ranks = found.churn_probability.rank()
    out = [c for c in truth if truth[c]]
    area = (ranks[out].sum() - len(out) * (len(out) + 1) / 2) / (len(out) * (len(truth) - len(out)))
    assert area >= 0.57
    assert found.groupby("risk_category").churn_probability.agg(["min", "max"]).sort_values("min")["max"].is_monotonic_increasing

    blind = forecasts.churn_probability(fact.where(F.col("order_date") <= F.lit(as_of)), customers, as_of)
    assert blind.toPandas().set_index("customer_id").churn_probability.to_dict() == chance


def test_demand_forecast_beats_repeating_the_last_period(spark, small_dir):
    fact = jobs.load_warehouse_job(spark, small_dir)
    as_of = forecasts.latest_known(fact, 28)
    found = forecasts.product_demand_forecast(fact).toPandas().set_index("product_id")
    truth = fact.where(F.col("order_date") > F.lit(as_of)).groupBy("product_id").agg(F.sum("quantity")).toPandas().set_index("product_id").iloc[:, 0]
    truth = truth.reindex(found.index).fillna(0).astype(float)
    error = lambda column: (found[column].astype(float) - truth).abs().sum()
    assert len(found) >= 100 and (found.predicted_units >= 0).all()
    assert error("predicted_units") <= 0.85 * error("units_last_28_days")
    blind = forecasts.product_demand_forecast(fact.where(F.col("order_date") <= F.lit(as_of)), as_of).toPandas().set_index("product_id")
    assert blind.predicted_units.to_dict() == found.predicted_units.to_dict()


def test_little_history_has_a_defined_result(spark):
    customers = spark.createDataFrame([(1, "Ana Lee")], "customer_id long, full_name string")
    one = factories.fact(spark, [{"order_date": dt.date(2024, 5, 1)}])
    day = dt.date(2024, 5, 2)
    assert [tuple(r) for r in forecasts.churn_probability(one, customers, day).collect()] == [(1, "Ana Lee", 1, 0.5, "Medium")]
    assert [tuple(r) for r in forecasts.product_demand_forecast(one, day).collect()] == [(1, 1, 1.0)]
    none = one.where("false")
    assert forecasts.churn_probability(none, customers).count() == forecasts.product_demand_forecast(none).count() == 0


def test_scoring_churn_reads_the_stored_snapshots(spark, small_dir):
    fact, customers = jobs.load_warehouse_job(spark, small_dir), jobs.dim_customers_incremental_job(spark, small_dir)
    read = forecasts.churn_probability(fact, customers).inputFiles()
    assert read and not any("fact_orders" in file for file in read)
