"""Column expressions: month component, title case, money text, binning, periods."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketry.functions.columns import (
    bin_labels,
    equal_width_bin,
    money_text_to_decimal,
    month_component,
    pct,
    period_start,
    strip_tags,
    title_case,
)


def test_month_component_folds_years_and_respects_day_of_month(spark):
    rows = [
        (dt.date(2024, 2, 29), dt.date(2024, 1, 31), 0, 0),
        (dt.date(2025, 1, 15), dt.date(2024, 1, 15), 0, 12),
        (dt.date(2024, 12, 14), dt.date(2024, 1, 15), 10, 10),
        (dt.date(2024, 3, 1), dt.date(2024, 1, 31), 1, 1),
        (dt.date(2024, 1, 31), dt.date(2024, 1, 31), 0, 0),
    ]
    df = spark.createDataFrame(rows, "a date, b date, folded int, elapsed int")
    out = df.select(
        month_component("a", "b").alias("f"), month_component("a", "b", fold_years=False).alias("e"), "folded", "elapsed"
    ).collect()
    for r in out:
        assert r.f == r.folded and r.e == r.elapsed


def test_title_case_starts_every_letter_run(spark):
    df = spark.createDataFrame(
        [("it's a-b c",), ("aquarium pump",), (" baking TRAY ",), ("other",), (None,), ("",)], "s string"
    )
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == ["It'S A-B C", "Aquarium Pump", " Baking Tray ", "Other", None, ""]


def test_money_text_parsing(spark):
    # Made-up money texts with the defects the extracts carry.
    values = ["764.57", "1,649.87", " 98.10 ", "n/a", "12.50 %", "", None, "0.005", "1e3", "abc"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.m for r in df.select(money_text_to_decimal("s").alias("m")).collect()]
    assert got == [
        Decimal("764.57"),
        Decimal("1649.87"),
        Decimal("98.10"),
        None,
        Decimal("12.50"),
        None,
        None,
        Decimal("0.01"),
        Decimal("1000.00"),
        None,
    ]


def test_equal_width_bins_are_right_closed_with_lowest_included(spark):
    edges = [0.0, 170.0, 340.0, 510.0]
    df = spark.createDataFrame([(0.0,), (170.0,), (170.01,), (510.0,), (510.5,), (None,), (-1.0,)], "x double")
    got = [r.b for r in df.select(equal_width_bin("x", edges).alias("b")).collect()]
    assert got == [1, 1, 2, 3, None, None, None]
    assert bin_labels(edges) == ["0-170", "170-340", "340-510"]


def test_pct_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 0), (None, 5)], "a long, b long")
    got = [r.p for r in df.select(pct("a", "b").alias("p")).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("66.67"), None, None]


def test_period_start_uses_monday_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    out = df.select(period_start("d", "week").alias("w"), period_start("d", "month").alias("m")).collect()
    assert [r.w for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert [r.m for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 1, 1)]


def test_strip_tags(spark):
    df = spark.createDataFrame([("<b>Ana</b> <i>Lee</i>",), ("plain",), (None,)], "s string")
    assert [r.s for r in df.select(strip_tags("s").alias("s")).collect()] == ["Ana Lee", "plain", None]


def test_exact_ratio_rounds_true_halves_up(spark):
    from basketry.functions.columns import exact_ratio

    df = spark.createDataFrame([(3, 40), (1, 8), (2, 3), (5, 0)], "a long, b long")
    got = [r.q for r in df.select(exact_ratio("a", "b").alias("q")).collect()]
    assert got == [0.08, 0.13, 0.67, None]
