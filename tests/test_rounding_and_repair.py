"""Ratios are rounded once; tables without rows and half-finished loads are handled."""

from __future__ import annotations

import os
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.columns import exact_ratio, pct
from basketry.operators import customers, profiling, reports
from basketry.plans import etl
from basketry.sources.tables import read_raw_tables


def test_shares_are_rounded_once(spark):
    rng = random.Random(1)
    pairs = [(Decimal("1234499.97"), Decimal("10000000.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("3.00"), Decimal("40.00"))]
    pairs += [(Decimal(rng.randrange(10**9)) / 100, Decimal(rng.randrange(1, 10**9)) / 100) for _ in range(300)]
    rows = spark.createDataFrame([*pairs, (Decimal(1), Decimal(0))], "a decimal(14,2), b decimal(14,2)").select("a", "b", pct("a", "b", 20).alias("p"), exact_ratio("a", "b").alias("r")).collect()
    cent = Decimal("0.01")
    for row in rows[:-1]:
        assert row.p == (100 * row.a / row.b).quantize(cent, ROUND_HALF_UP)
        assert row.r == float((row.a / row.b).quantize(cent, ROUND_HALF_UP))
    assert rows[0].p == Decimal("12.34") and rows[-1].p is None and rows[-1].r is None


def test_correlation_of_a_constant_column_is_null(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    found = {(r.col_a, r.col_b): r["corr"] for r in profiling.correlation_matrix(rows).collect()}
    assert found["a", "b"] == pytest.approx(1.0) and found["a", "c"] is None and found["c", "c"] is None


def test_reports_over_a_fact_without_rows(spark):
    fact = spark.createDataFrame([], schemas.FACT)
    assert reports.kpi_summary(fact).count() == 1
    assert reports.order_value_stats(fact).count() <= 1
    assert customers.order_span_summary(fact).count() <= 1


def test_load_repairs_the_customer_summary_of_a_stopped_load(spark, data_root, tmp_path):
    clean = etl.clean_all(read_raw_tables(spark, os.path.join(data_root, "sf0.001")))
    half = {**clean, "orders": clean["orders"].where(F.crc32("order_id") % 2 == 0)}
    root = str(tmp_path / "warehouse")
    loaded = etl.load_warehouse(spark, half, root)
    assert {f.name: f.dataType for f in spark.read.parquet(f"{root}/fact_orders").schema} == {f.name: f.dataType for f in schemas.FACT}
    # The summary as it stood before the second load stands for a stop right after the fact was appended.
    before = loaded.customer_summary.collect()
    schema = loaded.customer_summary.schema
    etl.load_warehouse(spark, clean, root)
    spark.createDataFrame(before, schema).write.mode("overwrite").parquet(f"{root}/customer_summary")
    again = etl.load_warehouse(spark, clean, root)
    expected = customers.customer_rollup(again.fact)
    assert again.customer_summary.exceptAll(expected).count() == 0 and expected.exceptAll(again.customer_summary).count() == 0
