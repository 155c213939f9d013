"""Distributed ordering recipes against brute force, with many buckets forced."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketry.operators import ranking
from basketry.operators.ranking import exact_quantiles, global_order, previous_in_group


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(5)
    n = 3000
    # A third of all rows share one value, the rest spread out, some ties.
    values = np.where(rng.random(n) < 0.34, 500, rng.integers(0, 400, n))
    groups = rng.choice(["a", "b", "c"], n)
    pdf = pd.DataFrame({"id": np.arange(n, dtype="int64"), "v": values.astype("int64"), "g": groups})
    return spark.createDataFrame(pdf), pdf


def test_global_order_matches_sorted_positions(skewed):
    df, pdf = skewed
    got = global_order(df, [("v", False), ("id", True)], position="pos", running={"cum": "v"}, ranges=15)
    out = got.toPandas().sort_values("pos")
    expected = pdf.sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    assert list(out["id"]) == list(expected["id"])
    assert list(out["pos"]) == list(range(1, len(pdf) + 1))
    assert list(out["cum"]) == list(expected["v"].cumsum())


def test_global_order_within_groups(skewed):
    df, pdf = skewed
    got = global_order(df, [("v", True), ("id", True)], by=["g"], position="pos", ranges=12).toPandas()
    for g, part in got.groupby("g"):
        exp = pdf[pdf.g == g].sort_values(["v", "id"]).reset_index(drop=True)
        assert list(part.sort_values("pos")["id"]) == list(exp["id"])


def test_exact_quantiles_match_numpy(skewed):
    df, pdf = skewed
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, ranges=10).first()
    for i, p in enumerate(probs):
        assert got[i] == pytest.approx(np.quantile(pdf["v"], p))
    by = exact_quantiles(df, "v", [0.25, 0.5], ["a", "b"], by=["g"], ranges=10).toPandas()
    for _, r in by.iterrows():
        vals = pdf[pdf.g == r.g]["v"]
        assert r.a == pytest.approx(np.quantile(vals, 0.25))
        assert r.b == pytest.approx(np.quantile(vals, 0.5))


def test_quantiles_of_small_and_empty_inputs(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    assert (r[0], r[1], r[2]) == (1.75, 2.5, 3.25)
    empty = spark.createDataFrame([], "v double")
    assert exact_quantiles(empty, "v", [0.5]).first()[0] is None


def test_previous_in_group_with_a_hot_group(spark):
    rng = np.random.default_rng(9)
    n = 2000
    cust = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 50, n))
    pdf = pd.DataFrame({"c": cust.astype("int64"), "d": rng.integers(0, 500, n).astype("int64"), "k": np.arange(n)})
    df = spark.createDataFrame(pdf)
    got = previous_in_group(df, ["c"], [("d", True), ("k", True)], "d", "prev", ranges=14).toPandas()
    exp = pdf.sort_values(["c", "d", "k"]).copy()
    exp["prev"] = exp.groupby("c")["d"].shift(1)
    merged = got.merge(exp, on="k", suffixes=("", "_e"))
    assert len(merged) == n
    assert ((merged["prev"].isna() & merged["prev_e"].isna()) | (merged["prev"] == merged["prev_e"])).all()


def test_a_value_on_most_rows_is_one_row_after_counting(spark, monkeypatch):
    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("v"))
    seen = []
    order = ranking.global_order
    monkeypatch.setattr(ranking, "global_order", lambda counts, *a, **b: seen.append(counts.count()) or order(counts, *a, **b))
    got = exact_quantiles(df, "v", [0.5, 0.9], ranges=6).first()
    values = df.toPandas()["v"]
    assert (got[0], got[1]) == (np.quantile(values, 0.5), np.quantile(values, 0.9))
    assert seen == [values.nunique()]


def test_a_group_without_a_name_keeps_its_rows(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 5)], "g string, v long")
    got = {(r.g, r.v): r.pos for r in global_order(df, [("v", True)], by=["g"], position="pos", ranges=3).collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 5): 1}
