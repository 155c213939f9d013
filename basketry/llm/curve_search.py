"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve, several times with other projections and shifts.  Near vectors mostly
lie near each other in one of the orders, so comparing a query with its
neighbourhood in each order gives ten good candidates and with them a radius.
Then the blocks of the first order that reach into that radius are searched,
which makes the result exact however the vectors are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.vectors import matrix, rotation, usable_vectors
from basketry.session import materialize

CURVES = 4

#: Dimensions of the projected space, and bits of each in a curve position.
PLANES, BITS = 6, 10

#: Neighbouring vectors in an order that are compared together, and queries searched together.
BLOCK_ROWS = 2048

_BLOCK = "curve int, low array<double>, high array<double>, ids array<long>, vectors binary"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of integer coordinates with ``bits`` bits, one row per point.

    Gray-code form: from the highest bit down, each coordinate's bit says
    whether the lower bits of the first one are inverted or exchanged.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            high = x[i] >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    out = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            out = out << 1 | (row >> level & 1)
    return out


def _nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """Up to ``k`` nearest rows of each query by exact distance, ties to the smaller id, never the query's own id."""
    out = []
    squares = np.einsum("ij,ij->i", rows, rows)
    for at in range(0, len(queries), 256):
        some = queries[at : at + 256]
        own = np.einsum("ij,ij->i", some, some)
        rough = own[:, None] + squares - 2 * some @ rows.T
        rough[query_ids[at : at + 256, None] == ids] = np.inf
        last = min(k, len(rows)) - 1
        # Rounding can't push a nearest row beyond this margin.
        most = np.partition(rough, last, axis=1)[:, last] + 1e-12 * (own + squares.max(initial=0))
        q, r = np.nonzero((rough <= most[:, None]) & (rough < np.inf))
        exact = np.sqrt(((some[q] - rows[r]) ** 2).sum(1))
        order = np.lexsort((ids[r], exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        out.append((query_ids[at + q[rank < k]], ids[r[rank < k]], exact[rank < k]))
    columns = [np.concatenate(part) for part in zip(*out, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.record_batch(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per query with their rank; the same row found twice counts once."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_rows(rows: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id.  With
    fewer candidates a query gets them all.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do rows with a null
    id.  Vectors of each length are searched among themselves.  Ids are taken to
    be unique; rows that repeat one never find each other.
    """
    usable = usable_vectors(rows.where(F.col(id_column).isNotNull()), vector_column).select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v)
    shapes = usable.groupBy(F.size("vector").alias("size")).agg(F.avg(square).alias("square"), F.count(F.lit(1)).alias("rows"), F.max("asks").alias("asked"))
    # A length without a query, or with a single row, has no neighbours to find.
    found = [_nearest_of_size(usable, s.size, float(np.sqrt(s.square / s.size)), k) for s in shapes.where("asked and rows > 1").orderBy("size").collect()]
    if not found:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    return reduce(DataFrame.union, found)


def _nearest_of_size(usable: DataFrame, size: int, scale: float, k: int) -> DataFrame:
    """``nearest_rows`` among the vectors with ``size`` components, whose usual length is ``scale`` in each."""
    planes = min(PLANES, size)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column(1))
            for curve in range(CURVES):
                flat = vectors @ rotation(size, curve)[:, :planes] / scale + curve / CURVES
                cells = np.minimum((0.5 + np.arctan(flat) / np.pi) * (1 << BITS), (1 << BITS) - 1)
                place = hilbert_positions(cells, BITS)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), curve, np.int32)), pa.array(place), *batch.columns], ["curve", "place", "vec_id", "vector", "asks"])

    schema = "curve int, place long, vec_id long, vector array<double>, asks boolean"
    ordered = usable.where(F.size("vector") == size).mapInArrow(positions, schema).repartitionByRange("curve", "place", "vec_id").sortWithinPartitions("curve", "place", "vec_id")

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of neighbours on one curve: curve, ids, vectors, whether they ask."""
        held: list[pa.RecordBatch] = []

        def block() -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
            table = pa.Table.from_batches(held).combine_chunks()
            return table["curve"][0].as_py(), table["vec_id"].to_numpy(), matrix(table["vector"].combine_chunks()), table["asks"].to_numpy()

        for batch in batches:
            at = 0
            while at < batch.num_rows:
                curves = batch.column(0).to_numpy()
                if held and (held[0].column(0)[0].as_py() != curves[at] or sum(b.num_rows for b in held) == BLOCK_ROWS):
                    yield block()
                    held.clear()
                room = BLOCK_ROWS - sum(b.num_rows for b in held)
                stop = min(at + room, int(np.searchsorted(curves, curves[at], "right")))
                held.append(batch.slice(at, stop - at))
                at = stop
        if held:
            yield block()

    def first_guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for block in gathered(batches):
            curve, ids, vectors, asks = block
            yield _nearest(vectors[asks], ids[asks], vectors, ids, k)
            if before and before[0] == curve:
                yield _nearest(vectors[asks], ids[asks], before[2], before[1], k)
                yield _nearest(before[2][before[3]], before[1][before[3]], vectors, ids, k)
            before = block

    def as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for curve, ids, vectors, _ in gathered(batches):
            flat = vectors @ rotation(size, 0)
            yield pa.RecordBatch.from_pylist([{"curve": curve, "low": flat.min(0), "high": flat.max(0), "ids": ids, "vectors": vectors.tobytes()}], pa.schema([("curve", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    found = "query_id long, vec_id long, score double"
    guess = materialize(_best(ordered.mapInArrow(first_guess, found), k), "guesses")
    radius = guess.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.max("score")).otherwise(float("inf")).alias("radius"))
    first = ordered.where("curve = 0")
    blocks = materialize(first.mapInArrow(as_blocks, _BLOCK), "blocks")
    asking = first.where("asks").join(radius, F.col("vec_id") == F.col("query_id"), "left").select("place", "vec_id", "vector", F.coalesce("radius", F.lit(float("inf"))).alias("radius"))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors = matrix(part.column(2))
                flat = vectors @ rotation(size, 0)
                yield pa.RecordBatch.from_pylist([{"q_low": flat.min(0), "q_high": flat.max(0), "q_ids": part.column(1).to_numpy(), "q_vectors": vectors.tobytes(), "radius": float(part.column(3).to_numpy().max())}], pa.schema([("q_low", pa.list_(pa.float64())), ("q_high", pa.list_(pa.float64())), ("q_ids", pa.list_(pa.int64())), ("q_vectors", pa.binary()), ("radius", pa.float64())]))

    groups = asking.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(asked, "q_low array<double>, q_high array<double>, q_ids array<long>, q_vectors binary, radius double")
    # Blocks of queries meet blocks of rows, a few thousand vectors each, where their boxes come within the radius.
    gap = F.expr("aggregate(zip_with(zip_with(low, q_high, (a, b) -> a - b), zip_with(q_low, high, (a, b) -> a - b), (a, b) -> pow(greatest(a, b, 0), 2)), 0D, (a, b) -> a + b)")
    near = materialize(groups, "queries").join(blocks, F.sqrt(gap) <= F.col("radius") * (1 + 1e-9))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_vectors, ids, vectors in zip(*(batch.column(i) for i in range(4)), strict=True):
                asking, every = (np.frombuffer(blob.as_buffer(), np.float64).reshape(-1, size) for blob in (q_vectors, vectors))
                yield _nearest(asking, q_ids.values.to_numpy(), every, ids.values.to_numpy(), k)

    exact = near.select("q_ids", "q_vectors", "ids", "vectors").mapInArrow(searched, found)
    return _best(exact.union(guess.select("query_id", "vec_id", "score")), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
