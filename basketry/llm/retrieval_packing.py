"""Fill training windows with documents that share their rare words.

Documents are spread over shards so that likely neighbours meet.  Each shard
has an inverted index with BM25 weights from the counts of the whole corpus;
the document that opens a window is the query, and its best unused neighbours
fill the window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_arrays import by_size, mix
from basketry.llm.tokens import encoder
from basketry.session import new_folder

#: Tokens of a shard; the next document after it opens a new one.
SHARD_TOKENS = 2_000_000

_K1, _B = 1.2, 0.75

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Bm25:
    """Term weights from document counts of a whole corpus; ``documents_with[t]`` is the number of documents with term ``t``."""

    def __init__(self, documents: int, tokens: int, documents_with: np.ndarray):
        self.mean = max(tokens, 1) / max(documents, 1)
        self.idf = np.log1p((documents - documents_with + 0.5) / (documents_with + 0.5))
        # A pseudo-random number for each term, the same in all documents.
        self.draws = -np.log1p(-(mix(np.arange(1, len(self.idf) + 1, dtype=np.uint64)) >> np.uint64(11)) * 2.0**-53)

    def weights(self, terms: np.ndarray, times: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """What a term adds to the score of a document of ``size`` tokens that has it so many ``times``."""
        return self.idf[terms] * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * size / self.mean))

    def meeting_point(self, ids: np.ndarray) -> int:
        """A number made of three of a document's terms, drawn by weight.

        The terms with the smallest draws divided by weight win.  So two
        documents get the same first term with a chance that grows with the
        weight of what they share, and equal documents get equal numbers.
        """
        terms, times = np.unique(ids, return_counts=True)
        races = self.draws[terms] / np.maximum(self.weights(terms, times, len(ids)), 1e-12)
        point = 0
        for term in terms[np.argsort(races, kind="stable")[:3]].tolist():
            point = point * len(self.idf) + term
        return point


class ShardIndex:
    """Postings of one shard's documents, each with its weight in the whole corpus."""

    def __init__(self, docs: list[np.ndarray], corpus: Bm25):
        size = np.array([len(d) for d in docs])
        key = np.concatenate(docs).astype(np.int64) * len(docs) + np.repeat(np.arange(len(docs)), size)
        key, times = np.unique(key, return_counts=True)
        term, self.doc = key // len(docs), key % len(docs)
        self.weight = corpus.weights(term, times, size[self.doc])
        self.first = np.searchsorted(term, np.arange(len(corpus.idf) + 1))
        self.docs = docs
        # Terms that many documents have are quicker to add up as whole rows; these hold at most ten times the postings.
        common = np.flatnonzero(np.diff(self.first) * 10 > len(docs))
        self.row = np.full(len(corpus.idf), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(docs)), np.float32)
        inside = self.row[term] >= 0
        self.rows[self.row[term[inside]], self.doc[inside]] = self.weight[inside]

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with this one, best first, ties in their order."""
        terms = np.unique(self.docs[doc]).astype(np.int64)
        row = self.row[terms]
        score = self.rows[row[row >= 0]].sum(axis=0, dtype=np.float32)
        rare = terms[row < 0]
        if len(rare):
            spans = [slice(a, b) for a, b in zip(self.first[rare].tolist(), self.first[rare + 1].tolist(), strict=True)]
            score = score + np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(self.docs))
        found = np.flatnonzero((score > 0) & unused)
        return found[np.argsort(-score[found], kind="stable")]


class _Windows:
    """Cuts documents into windows of ``width`` tokens and notes every piece."""

    def __init__(self, width: int, first_id: int):
        self.width, self.sequence, self.fill, self.pieces, self.open = width, first_id, 0, [], 0

    def put(self, doc_id: int | None, ids: np.ndarray, start: int) -> int:
        """Add what fits of a document from ``start`` on; returns where it was cut."""
        stop = min(len(ids), start + self.width - self.fill)
        self.pieces.append([doc_id, start, stop - start, zlib.crc32(ids[start:stop].astype("<u4").tobytes()), len(ids), self.sequence, self.fill, ids[start:stop]])
        self.fill += stop - start
        if self.fill == self.width:
            self.sequence, self.fill, self.open = self.sequence + 1, 0, len(self.pieces)
        return stop

    def close(self) -> None:
        """Cut the last, partly filled window into lengths that are powers of two and need no padding."""
        rest, self.pieces, left = self.pieces[self.open :], self.pieces[: self.open], self.fill
        self.fill = room = 0
        for doc_id, start, length, _, total, _, _, ids in rest:
            at = 0
            while at < length:
                if not room:
                    room = 1 << (left.bit_length() - 1)
                    left -= room
                    self.fill = 0
                take = min(room, length - at)
                self.pieces.append([doc_id, start + at, take, zlib.crc32(ids[at : at + take].astype("<u4").tobytes()), total, self.sequence, self.fill, None])
                at, room, self.fill = at + take, room - take, self.fill + take
                self.sequence += not room

    def taken(self, all_of_them: bool = False) -> pa.RecordBatch:
        """Hand over the pieces of finished windows."""
        stop = len(self.pieces) if all_of_them else self.open
        out, self.pieces, self.open = self.pieces[:stop], self.pieces[stop:], self.open - stop
        names = [x.split(" ")[0] for x in _PIECES.split(", ")]
        return pa.record_batch({name: pa.array([p[i] for p in out], pa.int64()) for i, name in enumerate(names)})


def _fill(windows: _Windows, ids: list[int | None], docs: list[np.ndarray], corpus: Bm25) -> None:
    """Place every document of a shard: whatever opens a window brings its unused neighbours along."""
    index, unused, near, seed = ShardIndex(docs, corpus), np.ones(len(docs), bool), iter(()), 0
    for _ in docs:
        current = next((doc for doc in near if unused[doc]), None)
        opens = current is None
        if opens:
            seed += int(np.argmax(unused[seed:]))
            current = seed
        unused[current] = False
        sequence, at = windows.sequence, 0
        while at < len(docs[current]):
            at = windows.put(ids[current], docs[current], at)
        if opens or windows.sequence != sequence:
            near = iter(index.neighbours(current, unused).tolist() if windows.fill else ())


def pack_documents(docs: DataFrame, tokenizer: str, width: int = 4096, end_id: int = 2, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack all documents into sequences of up to ``width`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's ids, ``ids_crc32`` of them as little-endian unsigned 32-bit
    integers, ``doc_tokens`` with the end id, ``sequence_id`` and ``offset``
    there.  Every id lies in exactly one piece.  All sequences are full but the
    last few of each task, whose lengths are powers of two.

    Neighbours are searched among the documents of a shard of ``shard_tokens``
    tokens, by all terms.  Documents meet in a shard by the terms that weigh
    most in them, so the work grows with the corpus and not with its square; a
    neighbour that landed in another shard isn't found.

    Null text counts as empty; each row is a document of its own, so null and
    repeated ids are kept.  Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width_of = encode.dtype.itemsize
        for whole in batches:
            for batch in by_size(whole):
                ids, offsets = encode.encode(batch.column(1))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                blobs = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((offsets * width_of).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.record_batch({"doc_id": batch.column(0), "width": np.full(batch.num_rows, width_of, np.int32), "ids": blobs})

    path = new_folder(spark, "tokens")
    texts.mapInArrow(tokenized, "doc_id long, width int, ids binary").write.option("compression", "zstd").parquet(path)

    tokens = spark.read.parquet(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, size, having = 0, 0, np.zeros(1, np.int64)
        for batch in batches:
            for item, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                terms = np.unique(np.frombuffer(blob.as_buffer(), f"<u{item}"))
                if terms[-1] >= len(having):
                    having = np.concatenate([having, np.zeros(int(terms[-1]) + 1, np.int64)])
                having[terms] += 1
                documents, size = documents + 1, size + len(blob.as_buffer()) // item
        used = np.flatnonzero(having)
        yield pa.record_batch({"term": np.append(used, [-1, -2]), "n": np.append(having[used], [documents, size])})

    # One row per vocabulary entry, whatever the corpus: a bounded table for the driver.
    counts = {row.term: row.n for row in tokens.select("width", "ids").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, size = counts.pop(-1, 0), counts.pop(-2, 0)
    having = np.zeros(max(counts, default=0) + 1, np.int64)
    having[list(counts)] = list(counts.values())
    corpus = Bm25(documents, size, having)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            meet = [corpus.meeting_point(np.frombuffer(blob.as_buffer(), f"<u{item}")) for item, blob in zip(batch.column(1).to_pylist(), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(meet, pa.int64())], ["doc_id", "width", "ids", "meet"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, ids, held, size = _Windows(width, TaskContext.get().partitionId() << 40), [], [], 0
        for batch in batches:
            for doc_id, item, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                ids.append(doc_id)
                held.append(np.frombuffer(blob.as_py(), f"<u{item}"))
                size += len(held[-1])
                if size >= shard_tokens:
                    _fill(windows, ids, held, corpus)
                    ids, held, size = [], [], 0
                    yield windows.taken()
        if held:
            _fill(windows, ids, held, corpus)
        windows.close()
        yield windows.taken(all_of_them=True)

    # Equal meeting points are spread by id, so a large group of copies takes as many tasks as it needs.
    place = ["meet", F.xxhash64("doc_id", "ids")]
    met = tokens.mapInArrow(placed, "doc_id long, width int, ids binary, meet long")
    return met.repartitionByRange(*place).sortWithinPartitions(*place).select("doc_id", "width", "ids").mapInArrow(packed, _PIECES)
