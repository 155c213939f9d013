"""Order statistics over a whole table without pulling it into one task.

A window with ``orderBy`` and no ``partitionBy`` (a global rank, a running
total, an exact median) makes Spark move every row into a single partition.
That is fine for a few thousand rows and fatal for hundreds of millions.
The recipes here keep the work distributed:

1. Spark's range partitioning cuts the total order into consecutive ranges.
   Each row is written once with the number of its range, so every later step
   and every repeated task sees the same ranges.
2. An ordinary window numbers rows and adds up sums inside each range.
3. The counts and sums of all earlier ranges are added, from a table with one
   row per (group, range).

Adaptive execution merges small ranges, so a small table has just one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

# Ranges of a global order; None takes the session's number of shuffle partitions.
RANGES: int | None = None


def _sort_exprs(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def _in_ranges(df: DataFrame, order: Sequence[tuple[str, bool]], ranges: int | None) -> DataFrame:
    """``df``, written once, with the number of each row's range of the order as ``_range``."""
    ranges = ranges or RANGES
    parts = df.repartitionByRange(*([ranges] if ranges else []), *_sort_exprs(order))
    return materialize(parts.withColumn("_range", F.spark_partition_id()), "ranges")


def global_order(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    by: Sequence[str] = (),
    position: str = "position",
    running: dict[str, str] | None = None,
    totals: dict[str, str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Attach the 1-based ``position`` of each row within its ``by`` group.

    ``order`` is a list of ``(column, ascending)`` that must be a total order
    (end it with a unique column) and hold no nulls.  ``running`` maps new
    column names to columns whose running sum, in that order and including
    the row itself, is attached as well; ``totals`` does so for sums over the
    whole group.  ``by`` is meant for a handful of large groups; for many
    small groups use a partitioned window instead.
    """
    running, totals = dict(running or {}), dict(totals or {})
    placed = _in_ranges(df, [*((c, True) for c in by), *order], ranges)
    inside = Window.partitionBy(*by, "_range").orderBy(*_sort_exprs(order))
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    sums = placed.groupBy(*by, "_range").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_sum_{c}") for c in {*running.values(), *totals.values()}]
    )
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    offsets = sums.select(
        *[F.col(c).alias(f"_of_{c}") for c in by],
        F.col("_range").alias("_at"),
        before("_rows").alias("_rows_before"),
        *[before(f"_sum_{c}").alias(f"_before_{name}") for name, c in running.items()],
        *[F.sum(f"_sum_{c}").over(group).alias(name) for name, c in totals.items()],
    )
    same = F.col("_range") == F.col("_at")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (
        placed.withColumns(
            {position: F.row_number().over(inside).cast("long")} | {name: F.sum(c).over(upto) for name, c in running.items()}
        )
        .join(offsets, same)
        .select(
            *df.columns,
            (F.col(position) + F.col("_rows_before")).alias(position),
            *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in running],
            *totals,
        )
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation (as ``numpy.quantile``).

    For n non-null values sorted ascending, quantile p is
    ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])`` with
    ``h = p * (n - 1)`` (0-based).  Equal values are counted first, before the
    shuffle, so a value on most of the rows is one row from then on; the
    distinct values are put in order with :func:`global_order`.  Returns a
    small DataFrame: one row per ``by`` group (one row of nulls for empty input
    without ``by``), one double column per probability, named by ``names``.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = values.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ordered = global_order(counts, [("_v", True)], by, "_place", running={"_upto": "_n"}, totals={"_all": "_n"}, ranges=ranges)

    def at(index: Column) -> Column:
        """The value at a 0-based index of its group's sorted values."""
        return F.max(F.when((F.col("_upto") > index) & (F.col("_upto") - F.col("_n") <= index), F.col("_v")))

    def quantile(p: float) -> Column:
        h = F.lit(float(p)) * (F.col("_all") - 1)
        low, high = at(F.floor(h)), at(F.ceil(h))
        return low + F.max(h - F.floor(h)) * (high - low)

    found = ordered.groupBy(*by).agg(*[quantile(p).alias(name) for p, name in zip(probs, names, strict=True)])
    # One row per group, and the caller promises few groups.
    return df.sparkSession.createDataFrame(found.collect(), found.schema)


def previous_in_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[str, bool]],
    value: str,
    output: str,
    ranges: int | None = None,
) -> DataFrame:
    """``lag(value)`` within each ``by`` group, safe for very large groups.

    A plain ``Window.partitionBy(by)`` sends a whole group to one task; one
    customer with a third of all rows would then stall the job.  Here the
    total order ``(by, order)`` is cut into ranges as in :func:`global_order`
    and the lag is taken inside (group, range).  The first row of a group in a
    range takes the group's last value in the range before.  ``order`` must
    make rows unique within a group.
    """
    placed = _in_ranges(df, [*((c, True) for c in by), *order], ranges)
    inside = Window.partitionBy(*by, "_range").orderBy(*_sort_exprs(order))
    # Groups that reach over a border: at most one for each border.
    spans = placed.groupBy(*by).agg(F.min("_range").alias("_low"), F.max("_range").alias("_high")).where("_low < _high")
    last = (
        placed.join(F.broadcast(spans.select(*by)), list(by), "left_semi")
        .withColumn("_ends", F.lead(F.lit(1)).over(inside).isNull())
        .where("_ends")
        .select(*by, "_range", F.col(value).alias("_last"))
    )
    carried = last.select(
        *[F.col(c).alias(f"_of_{c}") for c in by],
        F.col("_range").alias("_at"),
        F.lag("_last").over(Window.partitionBy(*by).orderBy("_range")).alias("_carry"),
    )
    same = F.col("_range") == F.col("_at")
    for c in by:
        same &= F.col(c) == F.col(f"_of_{c}")
    lagged = placed.withColumn(output, F.lag(value).over(inside)).withColumn("_first", F.row_number().over(inside) == 1)
    return lagged.join(carried, same, "left").select(
        *df.columns, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(output)).alias(output)
    )
