"""Groups of documents whose word shingles overlap almost completely.

A document's set is its distinct shingles.  Each set is XOR-hashed into a
sketch of words: a shingle changes exactly one word, so the number of words in
which two sketches differ is at most the number of shingles in which the sets
differ.  Sets of similar size that link differ in at most ``k`` shingles; with
``k + 1`` words at least one is equal, and an equality join on (size band,
position, word) finds every link.  Families of documents joined this way are
then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import local_labels, smallest_reachable
from basketry.llm.text_arrays import by_size, mix, shingle_sets
from basketry.session import materialize

#: Shingles that one comparing task holds at most, unless a single document has more.
BLOCK_SHINGLES = 1_000_000

#: A word that covers fewer shingles may equal that of a text which shares one
#: sentence only, so it gives no key.  Texts that link have many equal words, and
#: one covers enough shingles but for a chance below one in a million; sketches of
#: up to ``SHORT_SKETCH`` words have fewer equal ones and use every word.
LEAST_COVERED = 3

#: Sketches of up to so many words get further rounds where a word covers no shingle.
SHORT_SKETCH = 32
_ROUNDS = 4

_NONE = np.zeros(1, np.uint64)


def _percent(similarity: float) -> int:
    return round(similarity * 100)


def sketch_keys(values: np.ndarray, offsets: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of a batch of sets and the offsets that part them.

    ``values`` holds each set's sorted hashes.  A set belongs to the band of
    its size and to the next one, so that two sets whose sizes allow a link
    always meet in one band.  A word that covers no shingle says nothing and
    gives no key; short sketches with such a word are repeated under another
    hash, so that no link hangs on an empty word.
    """
    sizes = np.diff(offsets)
    ratio = 1.0001 / similarity
    band = np.floor(np.log(np.maximum(sizes, 1)) / math.log(ratio) + 1e-9).astype(np.int64)
    keys, rows = [], []
    for step in (0, 1):
        most = 2 * (1 - similarity) / (1 + similarity) * ratio ** (band + step + 1.0)
        words = np.floor(most + 1e-6).astype(np.int64) + 1
        todo, current = np.flatnonzero(sizes > 0), values
        for turn in range(_ROUNDS):
            if not len(todo):
                break
            length = sizes[todo]
            at = np.repeat(offsets[todo] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            value = current[at]
            first = np.concatenate([[0], np.cumsum(words[todo])])
            place = np.repeat(first[:-1], length) + (((value >> np.uint64(32)) * np.repeat(words[todo], length).astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(place, kind="stable") if turn else slice(None)
            filled = np.bincount(place, minlength=first[-1])
            xors = np.bitwise_xor.accumulate(np.concatenate([_NONE, value[order]]))
            ends = np.cumsum(filled)
            word = xors[ends] ^ xors[ends - filled]
            row = np.repeat(np.arange(len(todo)), words[todo])
            position = (np.arange(first[-1]) - first[:-1][row]).astype(np.uint64)
            salt = mix(((band[todo][row] + step).astype(np.uint64) << np.uint64(36)) + (position << np.uint64(4)) + np.uint64(turn))
            full = filled >= np.where(words[todo][row] <= SHORT_SKETCH, 1, LEAST_COVERED)
            keys.append(mix(word + salt)[full])
            rows.append(todo[row[full]])
            gap = np.bincount(row[filled == 0], minlength=len(todo)) > 0
            todo, current = todo[gap & (words[todo] <= SHORT_SKETCH)], mix(current + np.uint64(turn + 1))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64)
    key, row = np.concatenate(keys), np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return key[order], np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(sizes)))])


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (key, id): each id that isn't its key's first, with that first id."""
    last_key, leader = None, None
    for batch in batches:
        key, ident = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(key):
            continue
        new = np.concatenate([[last_key is None or key[0] != last_key], key[1:] != key[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(key)), -1))
        first = np.where(start >= 0, ident[np.maximum(start, 0)], leader if leader is not None else ident[0])
        last_key, leader = key[-1], first[-1]
        other = ident != first
        if other.any():
            pairs = np.unique(np.stack([ident[other], first[other]]), axis=1)
            yield pa.record_batch({"a": pairs[0], "b": pairs[1]})


def _local_links(ident: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the sets of one block: every id that isn't the smallest of its component, with that smallest id."""
    order = np.argsort(ident, kind="stable")
    ident, sets = ident[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = seen[column] > 1
    # A set with too many shingles of its own can link with none here.
    own = size - np.bincount(row[shared], minlength=len(sets))
    able = np.flatnonzero(own * 100 <= (100 - percent) * (size + own + 1))
    label = np.arange(len(sets))
    if len(able) > 1:
        place = np.full(len(sets), -1)
        place[able] = np.arange(len(able))
        keep = shared & (place[row] >= 0)
        row, (_, column) = place[row[keep]], np.unique(column[keep], return_inverse=True)
        by_column = np.argsort(column, kind="stable")
        row, column = row[by_column], column[by_column]
        width, n = max(256, 4_000_000 // len(able)), size[able]
        local = np.arange(len(able))
        for low in range(0, len(able), 1024):
            high = min(low + 1024, len(able))
            common = np.zeros((high - low, len(able)), np.float32)
            for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
                a, b = np.searchsorted(column, [at, at + width])
                has = np.zeros((len(able), width), np.float32)
                has[row[a:b], column[a:b] - at] = 1
                common += has[low:high] @ has.T
            both = np.rint(common).astype(np.int64)
            linked = 100 * both >= percent * (n[low:high, None] + n[None, :] - both)
            x, y = np.nonzero(linked)
            x += low
            local = local_labels(len(able), x, y, local)
        label[able] = able[local]
    moved = label != np.arange(len(sets))
    return ident[moved], ident[label[moved]]


def linked_documents(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near-copies: one row per document with ``n_shingles`` and ``component_id``.

    Words are what white space parts; A-Z count as a-z.  A document with fewer
    words than a shingle has its whole word sequence as its one shingle; one
    without words, or with null text, has no shingle and links with nothing.
    Two documents link when the Jaccard similarity of their shingle sets is at
    least ``similarity`` (taken in whole percent); ``component_id`` is the
    smallest id reachable by links, the document's own included.  Exact copies
    fall into one group like any others.  Rows with a null id are left out,
    repeated ids count as one document per distinct text.  Other columns are
    ignored; an empty table gives an empty result.

    No pairs of a group are listed: groups are compared in blocks of
    ``BLOCK_SHINGLES`` shingles, which return a forest of links.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).where("doc_id is not null")
    percent = _percent(similarity)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole):
                values, offsets = shingle_sets(batch.column(1), shingle_words)
                keys, ends = sketch_keys(values, offsets, percent / 100)
                sums = np.cumsum(np.concatenate([_NONE, values]))
                yield pa.record_batch({
                    "doc_id": batch.column(0), "n_shingles": np.diff(offsets),
                    "content": (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64),
                    "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64))),
                })

    marked = materialize(docs.mapInArrow(keyed, "doc_id long, n_shingles long, content long, keys array<long>"), "sketches")
    # Exact copies meet by content; only the first of them is compared.
    firsts = marked.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = marked.join(firsts.where("copies > 1").drop("copies"), ["content", "n_shingles"]).where("doc_id <> first").select("doc_id", "first")
    copies = materialize(copies, "copies")
    single = marked.join(copies.select("doc_id"), "doc_id", "left_anti")
    rows = single.select(F.explode("keys").alias("key"), "doc_id")
    near = rows.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_first_holders, "a long, b long")
    families = materialize(smallest_reachable(near), "families")

    weight = families.join(marked.select("doc_id", "n_shingles").distinct(), families.id == F.col("doc_id")).groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    blocks = F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int")
    placed = (
        families.join(weight, "component")
        .select("id", "component", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    members = placed.join(docs, placed.id == docs.doc_id).select("component", "x", "y", "id", "text")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []

        def done() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                a, b = _local_links(np.array(ids), sets, percent)
                yield pa.record_batch({"a": a, "b": b})

        for whole in batches:
            for batch in by_size(whole, 4):
                values, offsets = shingle_sets(batch.column(4), shingle_words)
                groups = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
                for i, (group, ident) in enumerate(zip(groups, batch.column(3).to_pylist(), strict=True)):
                    if group != current:
                        yield from done()
                        current, ids, sets = group, [], []
                    ids.append(ident)
                    sets.append(values[offsets[i] : offsets[i + 1]].copy())
        yield from done()

    links = members.repartition("component", "x", "y").sortWithinPartitions("component", "x", "y").mapInArrow(compared, "a long, b long")
    groups = smallest_reachable(links.union(copies))
    return (
        marked.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
