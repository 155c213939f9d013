"""Column-level building blocks.

Everything here returns a ``Column`` made of Spark built-ins, so it stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text_to_decimal(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Parse a money text such as ``" 1,649.87 "`` or ``"12.50 %"``.

    Every ``,`` and ``%`` is removed and blanks are trimmed; the rest is read
    as a decimal number and rounded half-up to ``scale`` places.  Anything
    unreadable (``"n/a"``, empty, too large) becomes null.  A ``%`` sign does
    not divide by 100: the extracts put it on amounts by mistake.
    """
    cleaned = F.trim(F.regexp_replace(_col(c), "[,%]", ""))
    wide = cleaned.try_cast(T.DecimalType(38, 10))
    return F.round(wide, scale).try_cast(T.DecimalType(precision, scale))


def round_money(c: ColumnOrName, precision: int = 20, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places and fix the decimal type."""
    return F.round(_col(c), scale).cast(T.DecimalType(precision, scale))


def _divide_rounded(numerator: Column, denominator: Column, places: int) -> Column:
    """Quotient rounded half away from zero to ``places``, in one step.

    Both sides become whole millionths and the division is one of integers.  A
    decimal division would first round the quotient to a few places, and
    rounding that again can move the last digit.
    """
    whole = T.DecimalType(38, 0)
    num = (numerator.cast(T.DecimalType(38, 6)) * F.lit(10**6)).cast(whole)
    den = F.nullif((denominator.cast(T.DecimalType(38, 6)) * F.lit(10**6)).cast(whole), F.lit(0).cast(whole))
    twice = F.abs(num) * F.lit(2 * 10**places) + F.abs(den)
    size = F.call_function("div", twice.cast(whole), (F.abs(den) * F.lit(2)).cast(whole))
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return (size * sign).cast(T.DecimalType(38, 6)) / F.lit(10**places)


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``places`` in exact decimals, as a double.

    Null when the denominator is 0 or null.
    """
    return _divide_rounded(_col(numerator), _col(denominator), places).cast("double")


def exact_mean(c: ColumnOrName, places: int = 2) -> Column:
    """Aggregate: mean of ``c`` rounded half-up to ``places`` in exact decimals, as a double."""
    return exact_ratio(F.sum(_col(c).cast(T.DecimalType(38, 6))), F.count(_col(c)), places)


def pct(numerator: ColumnOrName, denominator: ColumnOrName, precision: int = 10) -> Column:
    """``100 * numerator / denominator`` rounded half-up to 2 places, exact decimals.

    Null when the denominator is 0 or null (no division error under ANSI mode).
    """
    share = _divide_rounded(_col(numerator).cast(T.DecimalType(38, 6)) * F.lit(100), _col(denominator), 2)
    return share.cast(T.DecimalType(precision, 2))


def title_case(c: ColumnOrName) -> Column:
    """Title-case text: each run of letters starts upper case, the rest is lower.

    A letter is upper-cased when it opens the text or follows a non-letter
    (blank, apostrophe, hyphen, digit ...); blanks are kept as they are.
    So ``"it's a-b"`` becomes ``"It'S A-B"``, unlike ``initcap``.
    """
    chars = F.split(_col(c), "")
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.get(chars, i - 1).rlike("\\p{L}"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def month_component(later: ColumnOrName, earlier: ColumnOrName, fold_years: bool = True) -> Column:
    """Month part of the calendar interval from ``earlier`` to ``later``.

    Whole months elapsed are ``12 * years + months``, minus one when the day
    of month of ``later`` is smaller than that of ``earlier``.  With
    ``fold_years`` the result is that number modulo 12 (the month component
    of an age interval, 0..11); otherwise the elapsed months themselves.
    2024-01-31 to 2024-02-29 gives 0, 2024-01-15 to 2025-01-15 gives 0 (12).
    """
    a, b = _col(later), _col(earlier)
    months = (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b)) - F.when(
        F.dayofmonth(a) < F.dayofmonth(b), 1
    ).otherwise(0)
    if fold_years:
        return F.pmod(months, F.lit(12)).cast("int")
    return months.cast("int")


def period_start(c: ColumnOrName, granularity: str) -> Column:
    """First day of the day / Monday week / month holding date ``c``."""
    g = granularity.lower()
    if g == "day":
        return _col(c).cast("date")
    if g == "week":
        return F.date_trunc("week", _col(c)).cast("date")
    if g == "month":
        return F.trunc(_col(c), "month")
    raise ValueError(f"granularity must be day, week or month, not {granularity!r}")


def equal_width_bin(c: ColumnOrName, edges: Sequence[float]) -> Column:
    """1-based index of the right-closed bin of ``c`` among ascending ``edges``.

    Bin k holds ``edges[k-1] < x <= edges[k]``; the lowest edge belongs to bin 1.
    Values outside ``[edges[0], edges[-1]]`` and nulls give null.
    """
    x = _col(c).cast("double")
    inside = (x >= F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    # CASE takes the first true branch, so testing edges upwards gives the smallest k.
    chain = None
    for k in range(1, len(edges)):
        cond = x <= F.lit(float(edges[k]))
        chain = F.when(cond, F.lit(k)) if chain is None else chain.when(cond, F.lit(k))
    return F.when(inside, chain).cast("int")


def bin_labels(edges: Sequence[float]) -> list[str]:
    """Labels ``"lo-hi"`` from the integer parts of consecutive edges."""
    return [f"{int(edges[i])}-{int(edges[i + 1])}" for i in range(len(edges) - 1)]


def label_of_bin(bin_col: ColumnOrName, labels: Sequence[str]) -> Column:
    """Map a 1-based bin index to its label (null index gives null).

    The null test is explicit: ``element_at`` over a CASE expression that
    yields null returned the last element in this Spark version.
    """
    idx = _col(bin_col)
    return F.when(idx.isNotNull(), F.element_at(F.array(*[F.lit(s) for s in labels]), idx))


def strip_tags(c: ColumnOrName) -> Column:
    """Remove markup tags (``<...>``) from a text column."""
    return F.regexp_replace(_col(c), "<[^>]*>", "")
