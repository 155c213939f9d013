"""Column expressions shared by the operators (all JVM-side built-ins)."""

from basketry.functions.columns import (
    equal_width_bin,
    money_text_to_decimal,
    month_component,
    pct,
    period_start,
    round_money,
    strip_tags,
    title_case,
)

__all__ = [
    "equal_width_bin",
    "money_text_to_decimal",
    "month_component",
    "pct",
    "period_start",
    "round_money",
    "strip_tags",
    "title_case",
]
