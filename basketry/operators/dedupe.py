"""Keep-first de-duplication and lookup fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls count as one value): the first by ``order``.

    ``order`` lists column names, each ascending with nulls last.
    ``dropDuplicates`` would keep an arbitrary row; here the survivor is fixed
    by an explicit order, so reruns and recomputed tasks agree.

    Spark keeps only the first row of each key in every map task before the
    shuffle, so a record copied into a large share of all rows is reduced there.
    A window sorts plain rows in compiled code; the smallest struct per key is
    found row by row and holds nearly twice the memory, so it spills sooner.
    Rows equal in ``order`` are told apart by the remaining columns.
    """
    keys = list(keys)
    fields = [c for c in order if c not in keys] + [c for c in df.columns if c not in keys and c not in order]
    by_order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in fields])
    return df.withColumn("_place", F.row_number().over(by_order)).where("_place = 1").select(*df.columns)


def first_loaded(df: DataFrame, keys: Sequence[str], *then: str) -> DataFrame:
    """Earliest ``loaded_at`` per key; further ties by ``then``, then by the other columns."""
    tail = [c for c in df.columns if c not in {"loaded_at", *keys, *then}]
    return keep_first(df, keys, ["loaded_at", *then, *tail])


def fill_from_lookup(
    df: DataFrame, needs: Column, lookup: DataFrame, on: Sequence[str], target: str, value: str
) -> DataFrame:
    """Set ``target`` to ``lookup.value`` (matched on ``on``) where ``needs`` holds.

    The lookup is written once, so Spark knows its size in bytes and
    broadcasts it or shuffles accordingly; adaptive execution splits hot keys.
    Rows without a match keep their value.
    """
    right = materialize(lookup.select(*on, F.col(value).alias("_fill")), "lookup")
    use = F.coalesce(needs, F.lit(False)) & F.col("_fill").isNotNull()
    joined = df.join(right, list(on), "left")
    return joined.withColumn(target, F.when(use, F.col("_fill")).otherwise(F.col(target))).select(*df.columns)


def commonest_partner(pairs: DataFrame, key: str, partner: str, count: str, alias: str) -> DataFrame:
    """From (key, partner, count) rows: each key's partner with the largest count (ties: smallest)."""
    ranking = F.struct((-F.col(count)).alias("neg"), F.col(partner).alias("v"))
    return pairs.groupBy(key).agg(F.min_by(F.col(partner), ranking).alias(alias))


def mode_by(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Commonest non-null ``value`` per ``keys``; ties go to the smallest value.

    Spark's ``mode`` aggregate combines map-side, so a hot key is reduced
    before the shuffle.
    """
    present = df.where(F.col(value).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.mode(F.col(value), True).alias(alias or value))
