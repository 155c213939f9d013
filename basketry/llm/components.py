"""Connected components of a link table, without ever holding a component in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def local_labels(count: int, x: np.ndarray, y: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The smallest of ``count`` positions reachable from each one by the links ``x``-``y`` of a single block.

    ``labels`` carries on from the result for earlier links.
    """
    labels = np.arange(count) if labels is None else labels
    while True:
        before = labels.copy()
        low = np.minimum(labels[x], labels[y])
        for ends in (labels[x], labels[y], x, y):
            np.minimum.at(labels, ends, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Reconnect each node's neighbours to the smallest id around it.

    ``links`` has columns ``a`` > ``b``.  The smallest neighbour comes from an
    aggregation that combines before the shuffle and returns by a join, which
    adaptive execution splits for hub nodes.
    """
    if larger_only:
        around = links.select(F.col("b").alias("node"), F.col("a").alias("near")).union(links.select(F.col("a").alias("node"), F.col("b").alias("near")))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    smallest = around.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    joined = around.join(smallest, "node")
    if larger_only:
        out = joined.where("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("near").alias("a"), F.col("low").alias("b")).union(smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id reachable from it: columns ``id`` and ``component``.

    ``links`` has two long columns; order, repeats and self-links don't
    matter, rows with a null are ignored.  Alternates two reconnecting steps
    until the links form stars around the smallest ids, which takes a number
    of rounds that grows with the logarithm of the longest chain.  Every round
    is written to the work folder, so a lost executor costs no earlier round.
    An id without links is not in the result.
    """
    x, y = links.columns[:2]
    ordered = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(f"{x} is not null and {y} is not null and {x} <> {y}").distinct()
    current, before = materialize(ordered, "links"), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = materialize(_towards_smallest(_towards_smallest(current, True), False), "links")
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
