"""Find passages that several documents share, by content-defined chunks.

A rolling gear hash over the last bytes decides where a chunk ends, so equal
passages are cut in equal places whatever stands before them.  Chunks with
equal digests in different places are repeats; repeats in a row form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.text_arrays import by_size, span_hashes, text_bytes

#: Mean bytes of a chunk.
CHUNK_BYTES = 24

#: Last bytes that the rolling hash holds.
HASHED_BYTES = 16

_GEAR = np.random.Generator(np.random.PCG64(16)).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions behind which a chunk ends: where the gear hash of the last 16 bytes is small.

    Each byte shifts the hash by one bit and adds its own value, so bytes fall
    out of 16 bits after 16 steps.  Doubling sums get all positions at once.
    """
    gear = _GEAR[data]
    for step in (1, 2, 4, 8):
        gear[step:] = gear[step:] + (gear[:-step] << np.uint16(step))
    return np.flatnonzero(gear < (1 << 16) // CHUNK_BYTES) + 1


def chunks(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of a batch of texts: row, start in the text, size and digest."""
    data, offsets = text_bytes(column)
    ends = chunk_ends(data)
    # Closer to the start of a text, the hash holds bytes of the text before it in the batch.
    ends = ends[ends - offsets[np.searchsorted(offsets, ends - 1, "right") - 1] >= HASHED_BYTES]
    ends = np.union1d(ends, offsets[1:])
    ends = ends[ends > 0]
    starts = np.concatenate([[0], ends[:-1]])
    row = np.searchsorted(offsets, starts, "right") - 1
    return row, starts - offsets[row], ends - starts, span_hashes(data, starts, ends, lower=False)


def shared_passages(docs: DataFrame, least_bytes: int = 112) -> DataFrame:
    """Passages of at least ``least_bytes`` that an earlier document has too.

    One row per passage: ``doc_id``, ``start`` and ``size`` in bytes of its
    UTF-8 text, and ``first_doc_id``, the smallest id of a document with one
    of its chunks.  Documents without such a passage have no row, nor has the
    first holder of one, so removing what is listed keeps one copy.  A passage
    is found as whole chunks, so a few bytes at its ends may be missing.
    Repeats within one document aren't listed.  Null texts have no passage,
    rows with a null id are left out, rows that repeat an id count as one
    document; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole):
                row, start, size, digest = chunks(batch.column(1))
                yield pa.record_batch({"digest": digest.view(np.int64), "doc_id": batch.column(0).take(pa.array(row)), "start": start.astype(np.int32), "size": size.astype(np.int32)})

    parts = texts.mapInArrow(cut, "digest long, doc_id long, start int, size int")
    # Copies combine before the shuffle, so a chunk of a third of all documents is one row per task.
    repeated = parts.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last").drop("last")
    later = parts.join(repeated, "digest").where("doc_id > first_doc_id").select("doc_id", "start", "size", "first_doc_id").distinct()
    by_place = Window.partitionBy("doc_id").orderBy("start")
    opens = F.when(F.lag(F.col("start") + F.col("size")).over(by_place) == F.col("start"), 0).otherwise(1)
    runs = later.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_place))
    joined = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.sum("size").alias("size"), F.min("first_doc_id").alias("first_doc_id"))
    return joined.where(F.col("size") >= least_bytes).select("doc_id", "start", F.col("size").cast("int").alias("size"), "first_doc_id")
