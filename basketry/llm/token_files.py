"""Token files: frequency-ranked ids in bytes, with the byte counts kept apart.

Frequent tokens get small ranks.  A rank takes one to four bytes in the data
stream; a separate control stream holds two bits per rank with its length.  A
reader looks up a whole control byte, that is four ranks, in a table.

The files are Parquet folders, so Spark's commit protocol guards them against
failed tasks and any store that Spark reaches can hold them: ``blocks`` has
one row per block of documents, under ``part=<n>`` in ascending order of ids,
and ``ranks`` has the token id of every rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.text_arrays import by_size
from basketry.llm.tokens import encoder
from basketry.session import new_folder

#: Tokens after which a block is closed.
BLOCK_TOKENS = 1 << 18

#: Bytes of each of a control byte's four ranks.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

_BLOCK = "part int, start long, doc_ids array<long>, lengths array<int>, control binary, data binary"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = extra
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    wide = int(extra.max(initial=0)) + 1
    data = ranks.view(np.uint8).reshape(-1, 4)[:, :wide][np.arange(wide) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` wrote."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    start = np.cumsum(length) - length
    raw = np.frombuffer(data, np.uint8)
    out = raw[start].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        more = np.flatnonzero(length > k)
        out[more] |= raw[start[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the token ids of all documents, in ascending order of ``doc_id``.

    Null text is empty; every document ends with ``end_id``.  A null id comes
    first; rows with one id are ordered by a hash of their text.  Other columns are ignored;
    an empty table gives files without blocks.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in by_size(whole):
                ids, offsets = encode.encode(batch.column(1))
                # Each document's end id goes in behind its last token.
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                width = encode.dtype.itemsize
                blobs = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch({
                    "part": np.full(batch.num_rows, part, np.int32), "start": start + offsets[:-1], "doc_id": batch.column(0), "width": np.full(batch.num_rows, width, np.int32), "ids": blobs,
                })
                start += int(offsets[-1])

    # Spark samples the keys of ranges to its driver, so they hold no texts.
    order = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    path = new_folder(spark, "tokens")
    ordered.mapInArrow(tokenized, "part int, start long, doc_id long, width int, ids binary").write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _arrays(batch.column(0), batch.column(1)):
                more = np.bincount(ids, minlength=len(total))
                more[: len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    counts = tokens.select("width", "ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per vocabulary entry, whatever the corpus: a bounded table for the driver.
    by_rank = np.array([row.id for row in counts.orderBy(F.desc("n"), "id").select("id").collect()], np.int64)
    spark.createDataFrame([(by_rank.tolist(),)], "ids array<long>").coalesce(1).write.parquet(os.path.join(folder, "ranks"))
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None

        def closed() -> pa.RecordBatch:
            control, data = encode_ranks(np.concatenate([rank_of[x[2]] for x in held]))
            row = {"part": key, "start": held[0][0], "doc_ids": [x[1] for x in held], "lengths": [len(x[2]) for x in held], "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("control", pa.binary()), ("data", pa.binary())]))

        size = 0
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), _arrays(batch.column(3), batch.column(4)), strict=True)
            for part, start, doc_id, ids in rows:
                if held and (part != key or size >= BLOCK_TOKENS):
                    yield closed()
                    held, size = [], 0
                key = part
                held.append((start, doc_id, ids))
                size += len(ids)
        if held:
            yield closed()

    tokens.select("part", "start", "doc_id", "width", "ids").mapInArrow(blocks, _BLOCK).write.partitionBy("part").parquet(os.path.join(folder, "blocks"))


def _arrays(widths: pa.Array, blobs: pa.Array) -> Iterator[np.ndarray]:
    for width, blob in zip(widths.to_pylist(), blobs, strict=True):
        yield np.frombuffer(blob.as_buffer(), f"<u{width}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    by_rank = np.array(spark.read.parquet(os.path.join(folder, "ranks")).first().ids, "<u4")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths, control, data = (batch.column(i)[row] for i in range(6))
                lengths = lengths.values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                ids = by_rank[decode_ranks(control.as_buffer(), data.as_buffer(), int(ends[-1]))]
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.record_batch({
                    "part": np.full(len(lengths), part.as_py(), np.int32), "inside": start.as_py() + ends - lengths, "doc_id": doc_ids.values, "n_tokens": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                })

    blocks = spark.read.schema(_BLOCK).parquet(os.path.join(folder, "blocks"))
    # One row per file part: how many tokens lie in the parts before it.
    total = F.max(F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total")
    parts = blocks.groupBy("part").agg(total).select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    rows = blocks.select("part", "start", "doc_ids", "lengths", "control", "data").mapInArrow(documents, "part int, inside long, doc_id long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids")
