"""Bin-balancing random imputation of a numeric column.

Missing values are drawn so that the equal-width bins of the column fill up
towards equal counts: every bin gets ``total // bins`` rows if it has fewer,
the draws falling uniformly inside that bin; draws left over are uniform over
the whole range.  When the bins ask for more values than are missing, the
missing values are shared out in proportion to what each bin asks for.

Draws are seeded hashes of the row key, so the result is reproducible and
the same whatever the partitioning; missing rows are ranked with the
distributed ordering recipe, so no task holds all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import bin_labels, equal_width_bin, label_of_bin
from basketry.operators.ranking import global_order

_UNIT = float(2**53)


def uniform(seed: int, *cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a seeded hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(2**53)).cast("double") / F.lit(_UNIT)


def apportion(total: int, weights: Sequence[int]) -> list[int]:
    """Split ``total`` into integers proportional to ``weights`` (largest remainder)."""
    wsum = sum(weights)
    if wsum <= 0 or total <= 0:
        return [0 for _ in weights]
    exact = [total * w / wsum for w in weights]
    base = [int(x) for x in exact]
    rest = total - sum(base)
    order = sorted(range(len(weights)), key=lambda i: (-(exact[i] - base[i]), i))
    for i in order[:rest]:
        base[i] += 1
    return base


def bin_quotas(counts: Sequence[int], total: int, missing: int) -> tuple[list[int], int]:
    """Per-bin number of values to draw, and how many are left for the whole range."""
    nbins = len(counts)
    target = total // nbins
    needed = [max(0, target - c) for c in counts]
    if sum(needed) > missing:
        return apportion(missing, needed), 0
    return needed, missing - sum(needed)


def balanced_impute(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    edges: Sequence[float],
    seed: int,
    output_type: T.DataType,
    integral: bool = False,
) -> DataFrame:
    """Fill nulls of ``value`` so that the bins of ``edges`` fill towards equal counts.

    ``keys`` identify a row (they seed its draws).  ``integral`` rounds the
    draws to whole numbers; otherwise they are rounded to 2 places.
    """
    nbins = len(edges) - 1
    binned = df.withColumn("_bin", equal_width_bin(value, edges))
    # At most nbins + 2 rows (each bin, out of range, missing): a bounded collect.
    stats = (
        binned.groupBy(F.col(value).isNull().alias("_missing"), "_bin").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    total = sum(r["n"] for r in stats)
    missing = sum(r["n"] for r in stats if r["_missing"])
    counts = [0] * nbins
    for r in stats:
        if not r["_missing"] and r["_bin"] is not None:
            counts[r["_bin"] - 1] += r["n"]
    known = df.where(F.col(value).isNotNull()).select(*df.columns)
    if missing == 0:
        return known.withColumn(value, F.col(value).cast(output_type))
    quotas, _leftover = bin_quotas(counts, total, missing)

    todo = df.where(F.col(value).isNull()).withColumn("_h", uniform(seed, *[F.col(k) for k in keys]))
    ranked = global_order(todo, [("_h", True), *[(k, True) for k in keys]], position="_pos")
    cumulative = []
    running = 0
    for q in quotas:
        running += q
        cumulative.append(running)
    chosen = None
    for k, upto in enumerate(cumulative, start=1):
        if quotas[k - 1] == 0:
            continue
        cond = F.col("_pos") <= F.lit(upto)
        chosen = F.when(cond, F.lit(k)) if chosen is None else chosen.when(cond, F.lit(k))
    chosen = chosen.otherwise(F.lit(None).cast("int")) if chosen is not None else F.lit(None).cast("int")
    lo_arr = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    hi_arr = F.array(*[F.lit(float(e)) for e in edges[1:]])
    u = uniform(seed + 1, *[F.col(k) for k in keys])
    slot = F.col("_slot")
    lo = F.when(slot.isNotNull(), F.element_at(lo_arr, slot)).otherwise(F.lit(float(edges[0])))
    hi = F.when(slot.isNotNull(), F.element_at(hi_arr, slot)).otherwise(F.lit(float(edges[-1])))
    if integral:
        # Whole numbers inside the bin: the first one above the lower edge (the lowest
        # edge itself belongs to bin 1) up to the upper edge, so rounding never moves a
        # draw into the next bin.  A bin holding no whole number falls back to rounding.
        first_int = F.when(slot.isNull() | (slot == 1), F.ceil(lo)).otherwise(F.floor(lo) + 1)
        last_int = F.floor(hi)
        span = last_int - first_int + 1
        draw = F.when(span >= 1, first_int + F.floor(u * span)).otherwise(F.round(lo + u * (hi - lo), 0))
    else:
        draw = F.round(lo + u * (hi - lo), 2)
    imputed = (
        ranked.withColumn("_slot", chosen)
        .withColumn(value, draw.cast(output_type))
        .select(*df.columns)
    )
    return known.withColumn(value, F.col(value).cast(output_type)).unionByName(imputed)


def with_range_label(df: DataFrame, value: str, edges: Sequence[float], label: str) -> DataFrame:
    """Attach the ``lo-hi`` label of the right-closed bin holding ``value``."""
    return df.withColumn(label, label_of_bin(equal_width_bin(value, edges), bin_labels(edges)))
