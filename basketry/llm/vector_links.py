"""Groups of vectors that point almost the same way, found through one-bit codes.

Each unit vector is rotated at random and reduced to the signs of its
components.  The inner product of a code with another vector, divided by the
code's stored inner product with its own vector, is an unbiased estimate of
the cosine.  How far the estimate of a true link can fall short is known from
that stored factor, so every pair above the bound is computed exactly and no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import local_labels, smallest_reachable
from basketry.llm.vectors import matrix, rotation, usable_vectors
from basketry.session import materialize

#: Vectors of a block, on average; one task compares two blocks at a time.
BLOCK_ROWS = 2048


def _codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, scaled to length 1, and their inner product with the vectors."""
    turned = unit @ rotation(unit.shape[1], 7)
    signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return signs.astype(np.float32), (signs * turned).sum(1)


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of ``left`` and ``right`` whose cosine, in double precision, is at least ``cosine``."""
    a = left / np.linalg.norm(left, axis=1, keepdims=True)
    b = right / np.linalg.norm(right, axis=1, keepdims=True)
    signs, factor = _codes(a)
    estimate = signs @ (b @ rotation(b.shape[1], 7)).T.astype(np.float32)
    # Beside its own direction a code leans at most sqrt(1 - factor^2) towards any other.
    least = cosine * factor - np.sqrt(max(0.0, 1 - cosine**2)) * np.sqrt(np.maximum(0, 1 - factor**2))
    x, y = np.nonzero(estimate >= (least - 1e-5)[:, None])
    exact = np.concatenate([np.einsum("ij,ij->i", a[x[i : i + 100_000]], b[y[i : i + 100_000]]) for i in range(0, len(x), 100_000)] or [np.zeros(0)])
    return x[exact >= cosine], y[exact >= cosine]


def linked_vectors(rows: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per vector with the number of its links and the smallest id it reaches.

    Two vectors link when their labels are equal and not null and their cosine
    is at least ``cosine``.  Vectors that are null, zero or hold null or
    non-finite components link with nothing, and so do vectors of different
    length.  Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    reachable by links, the own one included) and ``kept`` (whether it is that
    smallest id).  Rows with a null id are left out; a repeated id counts the
    links of all its rows.  An empty table gives an empty result.

    A label is cut into blocks of about ``BLOCK_ROWS`` vectors, and each pair
    of blocks is one group, so a label with a third of all rows is spread like
    the others.  A group returns a count and one link per vector, not its pairs.
    """
    named = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")).where("vec_id is not null")
    usable = usable_vectors(named.where("label is not null"), "vector").withColumn("size", F.size("vector"))
    blocks = usable.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    placed = (
        usable.join(blocks, ["label", "size"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("label", "size").alias("kind"), F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "vec_id", "vector")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sides, vectors = None, [], [], []

        def done() -> Iterator[pa.RecordBatch]:
            ident, side, every = np.concatenate(ids), np.concatenate(sides), np.concatenate(vectors)
            left, right = np.flatnonzero(side == key[1]), np.flatnonzero(side == key[2])
            x, y = close_pairs(every[left], every[right], cosine)
            x, y = left[x], right[y]
            other = x != y
            x, y = x[other], y[other]
            links = np.bincount(x, minlength=len(ident))
            if key[1] != key[2]:
                links += np.bincount(y, minlength=len(ident))
            order = np.argsort(ident, kind="stable")
            place = np.argsort(order)
            labels = local_labels(len(ident), place[x], place[y])
            some = np.flatnonzero(links)
            yield pa.record_batch({"vec_id": ident[some], "links": links[some], "near": ident[order][labels[place[some]]]})

        for batch in batches:
            if not batch.num_rows:
                continue
            kinds = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            cuts = np.concatenate([[0], np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(0)) + 1, [batch.num_rows]])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if tuple(kinds[:, a]) != key:
                    if key:
                        yield from done()
                    key, ids, sides, vectors = tuple(kinds[:, a]), [], [], []
                part = batch.slice(a, b - a)
                ids.append(part.column(4).to_numpy())
                sides.append(part.column(3).to_numpy())
                vectors.append(matrix(part.column(5)))
        if key:
            yield from done()

    sorted_groups = placed.repartition("kind", "x", "y").sortWithinPartitions("kind", "x", "y")
    found = materialize(sorted_groups.mapInArrow(compared, "vec_id long, links long, near long"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = smallest_reachable(found.select("vec_id", "near"))
    component = F.coalesce("component", "vec_id")
    return (
        named.select("vec_id").join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
