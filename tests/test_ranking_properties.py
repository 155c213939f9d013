"""Property tests: the distributed ordering recipes equal a plain sort for any number of ranges."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators.ranking import exact_quantiles, global_order

values = st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, ranges=st.integers(min_value=1, max_value=25), descending=st.booleans())
def test_positions_and_running_sums(spark, vals, ranges, descending):
    pdf = pd.DataFrame({"id": np.arange(len(vals), dtype="int64"), "v": np.array(vals, dtype="int64")})
    df = spark.createDataFrame(pdf)
    got = global_order(
        df, [("v", not descending), ("id", True)], position="pos", running={"cum": "v"}, ranges=ranges
    ).toPandas()
    exp = pdf.sort_values(["v", "id"], ascending=[not descending, True]).reset_index(drop=True)
    got = got.sort_values("pos").reset_index(drop=True)
    assert list(got["pos"]) == list(range(1, len(vals) + 1))
    assert list(got["id"]) == list(exp["id"])
    assert list(got["cum"]) == list(exp["v"].cumsum())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, ranges=st.integers(min_value=1, max_value=25), p=st.floats(min_value=0.0, max_value=1.0))
def test_quantile_matches_numpy(spark, vals, ranges, p):
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = exact_quantiles(df, "v", [p], ["q"], ranges=ranges).first()["q"]
    assert abs(got - float(np.quantile(np.array(vals, dtype=float), p))) < 1e-9
