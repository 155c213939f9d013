"""The prefix tree of conversations: what openings they share and what storing them once would save.

Turns become 16-byte digests, so a conversation is a short byte string, its
path.  Spark sorts the distinct paths by range; each task walks its range in
shards and writes a shard's tree as balanced parentheses in depth-first order.
A subtree is then the stretch from an opening to its closing parenthesis, which
blocks of least excess find, and every figure of a subtree is a difference of
two running sums.

Only the nodes on the first and the last path of a shard can continue in a
neighbouring shard.  These spines, with what hangs below them added up, are the
input of the next, far smaller round, until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

#: Turns of one shard, which a task holds in memory, and the least number of distinct paths in one:
#: each hands on two at most, so every round halves what is left.
SHARD_TURNS = 500_000
SHARD_PATHS = 4

#: A turn in a path: the digest of role and text, and the bytes of its text.
STEP = np.dtype([("high", "<u8"), ("low", "<u8"), ("size", ">u4")])

#: What a path adds to the nodes at its end: members, the smallest of them, children, leaves and savings below, and the smallest member that ends there.
GAINS = ["convs", "smallest", "children", "leaves", "saved", "ends"]

_NONE = np.iinfo(np.int64).max
_FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends long"
_SHARD_ROWS = f"{_FIGURES}, node_key binary, parent_key binary, path binary, gains array<struct<{', '.join(f'{g}: long' for g in GAINS)}>>"


class Minima:
    """Least values of blocks of 1, 2, 4, ... neighbours, for searches over all positions at once."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(0, int(len(values) - 1).bit_length())
        self.levels = [np.concatenate([values, np.full(size - len(values), _NONE, np.int64)])]
        while len(self.levels[-1]) > 1:
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))

    def first_at_most(self, start: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first position from ``start`` on whose value is at most ``target``; there must be one."""
        at, height = start.copy(), np.zeros(len(start), np.int64)
        todo = np.arange(len(start))
        for level, least in enumerate(self.levels):  # up, block by block to the right
            todo = todo[least[at[todo]] > target[todo]]
            even = todo[at[todo] % 2 == 0]
            at[even] += 1
            found = np.zeros(len(start), bool)
            found[even] = least[at[even]] <= target[even]
            todo = todo[~found[todo]]
            at[todo] = (at[todo] + 1) >> 1
            height[todo] = level + 1
            if not len(todo):
                break
        for level in range(len(self.levels) - 1, 0, -1):  # down into the block
            inside = np.flatnonzero(height == level)
            left = at[inside] * 2
            at[inside] = left + (self.levels[level - 1][left] > target[inside])
            height[inside] = level - 1
        return at

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The least value of each stretch from ``start`` to before ``stop``."""
        low, high, out = start.copy(), stop.copy(), np.full(len(start), _NONE, np.int64)
        for least in self.levels:
            odd = np.flatnonzero((low < high) & (low % 2 == 1))
            out[odd] = np.minimum(out[odd], least[low[odd]])
            low[odd] += 1
            odd = np.flatnonzero((low < high) & (high % 2 == 1))
            high[odd] -= 1
            out[odd] = np.minimum(out[odd], least[high[odd]])
            low, high = low >> 1, high >> 1
        return out


def common_turns(steps: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many first turns each path shares with the one before it; -1 for the first path."""
    lengths = np.diff(offsets)
    shared = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    one, other = steps[offsets[pair] + turn], steps[offsets[pair + 1] + turn]
    differ = np.flatnonzero((one["high"] != other["high"]) | (one["low"] != other["low"]))
    pairs, first = np.unique(pair[differ], return_index=True)
    shared[pairs] = turn[differ[first]]
    return np.concatenate([[-1], shared])


def _keys(path: bytes) -> list[bytes]:
    """A digest of each beginning of a path, the empty one included."""
    running, out = hashlib.blake2b(digest_size=16), []
    out.append(running.digest())
    for at in range(0, len(path), STEP.itemsize):
        running.update(path[at : at + STEP.itemsize])
        out.append(running.digest())
    return out


def _shard(paths: list[bytes], gains: pa.StructArray, counts: np.ndarray, last: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard of sorted paths, and its spines unless it is the ``last`` of its kind.

    Path ``i`` adds ``counts[i]`` of the ``gains`` to its deepest nodes.
    ``keyed`` nodes tell their key, by which nodes of earlier rounds find them.
    """
    lengths = np.array([len(p) for p in paths], np.int64) // STEP.itemsize
    offsets, rows = np.concatenate([[0], np.cumsum(lengths)]), len(paths)
    steps = np.frombuffer(b"".join(paths), STEP)
    shared = common_turns(steps, offsets)

    # Nodes in depth-first order: each path opens those it does not share with the path before it.
    start = np.concatenate([[0], np.cumsum(lengths - shared)])
    total = int(start[-1])
    row = np.repeat(np.arange(rows), lengths - shared)
    depth = np.arange(total) - start[row] + shared[row] + 1
    size = np.zeros(total, np.int64)
    size[depth > 0] = steps["size"][(offsets[row] + depth - 1)[depth > 0]]

    # Balanced parentheses: before it opens nodes, a path closes what only the path before it had.
    closed = np.cumsum(np.concatenate([[0], lengths[:-1] - shared[1:]]))
    opening = np.arange(total) + closed[row]
    is_open = np.zeros(2 * total, bool)
    is_open[opening] = True
    excess = np.cumsum(np.where(is_open, 1, -1))
    closing = Minima(excess).first_at_most(opening, excess[opening] - 1)
    end = np.cumsum(is_open)[closing]  # the number of the first node behind each subtree

    by_depth = np.argsort(depth, kind="stable")
    places = depth[by_depth] * (total + 1) + by_depth

    def latest(level: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The last node of a depth that opens before a node number."""
        return by_depth[np.searchsorted(places, level * (total + 1) + before) - 1]

    parent = np.full(total, -1)
    parent[depth > 0] = latest(depth - 1, np.arange(total))[depth > 0]

    of = np.repeat(np.arange(rows), counts)
    level = lengths[of] + 1 - counts[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    node = latest(level, start[of + 1])
    own = {}
    for name in GAINS:
        least = name in ("smallest", "ends")
        own[name] = np.full(total, _NONE if least else 0, np.int64)
        (np.minimum if least else np.add).at(own[name], node, gains.field(name).to_numpy())

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees, from running sums."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[np.arange(total)]

    convs = below(own["convs"])
    smallest = Minima(own["smallest"]).between(np.arange(total), end)
    children = own["children"] + np.bincount(parent[parent >= 0], minlength=total)
    leaves = below(own["leaves"] + (~is_open[opening + 1] & (children == 0)))
    saved = below(own["saved"] + (convs - 1) * size)

    spine, keys = np.zeros(total, bool), np.full(total, None, object)
    edges = [] if last else [0, rows - 1][: min(rows, 2)]
    for i in edges if not keyed else range(rows):
        new = np.arange(start[i], start[i + 1])
        path = latest(np.arange(lengths[i] + 1), np.full(lengths[i] + 1, start[i + 1])) if i in edges else new
        spine[path] |= i in edges
        keys[path] = _keys(paths[i])[-len(path) :] if len(path) else []
    done = np.flatnonzero(~spine)
    above = parent[done]
    open_parent = (above >= 0) & spine[above]
    nullable = lambda values, missing: pa.array(values, mask=missing)
    columns = [
        smallest[done], depth[done], nullable(smallest[above], (above < 0) | open_parent), convs[done], children[done], leaves[done], saved[done],
        nullable(own["ends"][done], own["ends"][done] == _NONE),
        pa.array(keys[done] if keyed else [None] * len(done), pa.binary()), pa.array(np.where(open_parent, keys[above], None), pa.binary()),
    ]
    kind = pa.list_(pa.struct([(g, pa.int64()) for g in GAINS]))
    names = [c.split()[0] for c in _FIGURES.split(", ")] + ["node_key", "parent_key", "path", "gains"]
    yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns] + [pa.nulls(len(done), pa.binary()), pa.nulls(len(done), kind)], names)
    if not edges:
        return
    # What the finished nodes hand to the spine node above them.
    hanging, to = done[open_parent], above[open_parent]
    for name, values in [("convs", convs), ("leaves", leaves), ("saved", saved), ("children", np.ones(total, np.int64))]:
        np.add.at(own[name], to, values[hanging])
    np.minimum.at(own["smallest"], to, smallest[hanging])
    out, given = [], -1
    for i in edges:
        path = latest(np.arange(lengths[i] + 1), np.full(lengths[i] + 1, start[i + 1]))
        path = path[path > given]  # nodes that the first path also has are handed on once
        given = lengths[0]
        out.append([dict(zip(GAINS, values)) for values in zip(*(own[g][path].tolist() for g in GAINS))])
    empty = [pa.nulls(len(edges), c.type if isinstance(c, pa.Array) else pa.int64()) for c in columns]
    yield pa.RecordBatch.from_arrays([*empty, pa.array([paths[i] for i in edges], pa.binary()), pa.array(out, kind)], names)


def _shards(last: bool, keyed: bool):
    """Cut a task's sorted paths into shards of about ``SHARD_TURNS`` turns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, gains, counts, turns = [], [], [], 0
        build = lambda: _shard(paths, pa.concat_arrays(gains), np.concatenate(counts), last, keyed)
        for batch in batches:
            if not batch.num_rows:
                continue
            paths += batch.column(0).to_pylist()
            gains.append(batch.column(1).flatten())
            counts.append(np.diff(batch.column(1).offsets.to_numpy()).astype(np.int64))
            turns += sum(len(p) for p in paths[-batch.num_rows :]) // STEP.itemsize
            if turns >= SHARD_TURNS and len(paths) >= SHARD_PATHS and not last:
                yield from build()
                paths, gains, counts, turns = [], [], [], 0
        if paths:
            yield from build()

    return run


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (path digest, id): the smallest id of each path, and the SHA-256 of all its ids, comma-joined."""
    current, first, running = None, None, None
    for batch in batches:
        out = []
        for end, ident in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if end == current:
                running.update(b",%d" % ident)
                continue
            if running:
                out.append((first, running.hexdigest()))
            current, first, running = end, ident, hashlib.sha256(b"%d" % ident)
        yield pa.record_batch({"first": pa.array([o[0] for o in out], pa.int64()), "ends_sha256": pa.array([o[1] for o in out], pa.string())})
    if running:
        yield pa.record_batch({"first": pa.array([first], pa.int64()), "ends_sha256": pa.array([running.hexdigest()])})


def _looked_up(rows: DataFrame, key: str, table: DataFrame, found: str, otherwise) -> DataFrame:
    """``found`` from ``table`` (columns ``key`` and ``found``) where ``key`` is known, else ``otherwise``; null keys stay out of the join."""
    return rows.where(F.col(key).isNotNull()).join(table, key).unionByName(rows.where(F.col(key).isNull()).withColumn(found, otherwise))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as a tree node.

    A node of depth ``d`` is a distinct sequence of ``d`` first turns; the root
    (depth 0) is the empty one, and its members are all conversations.  Columns:
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    of its subtree, itself included), ``saved_tokens`` (bytes of text that its
    subtree saves when each opening is stored once) and ``ends_sha256`` (digest
    of the comma-joined ids of the members that end here).  ``conv_id`` and
    ``depth`` together name a node.

    Turns are ordered by ``turn``, null first; equal numbers by a digest of
    role and text.  Null role or text counts as empty, repeated rows are turns
    of their own, rows without ``conv_id`` are left out.  Conversations without
    turns can be given as ``conversations`` (``conv_id``); they end at the root.
    No conversation gives no node.  Other columns are ignored.

    A task holds the digests of ``SHARD_TURNS`` turns, or of ``SHARD_PATHS``
    conversations if they are longer (20 bytes a turn).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.unhex(F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", step.alias("step")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda t: F.hex(t["step"])), ""))
    paths = materialize(rows.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path")), "paths")

    by_end = paths.select(F.unhex(F.md5("path")).alias("end"), "conv_id").repartition("end").sortWithinPartitions("end", "conv_id")
    ends = by_end.mapInArrow(_end_digests, "first long, ends_sha256 string").withColumnRenamed("first", "ends")

    same = paths.groupBy("path").agg(F.count(F.lit(1)).alias("convs"), F.min("conv_id").alias("smallest"))
    zero = F.lit(0).cast("long")
    gains = F.array(F.struct("convs", "smallest", zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), F.col("smallest").alias("ends")))
    todo, keyed, nodes = same.select("path", gains.alias("gains")), False, []
    while True:
        last = False
        if keyed:
            count, size = todo.agg(F.count(F.lit(1)), F.sum(F.length("path"))).first()
            ranges = min(-(-count // SHARD_PATHS), -(-(size or 0) // (SHARD_TURNS * STEP.itemsize)))
            last = ranges <= 1
        parts = todo.repartition(1) if last else todo.repartitionByRange(*([ranges] if keyed else []), "path")
        found = materialize(parts.sortWithinPartitions("path").mapInArrow(_shards(last, keyed), _SHARD_ROWS), "trie")
        nodes.append(found.where("path is null").drop("path", "gains"))
        if last:
            break
        todo, keyed = found.where("path is not null").select("path", "gains"), True

    every = nodes[0]
    for more in nodes[1:]:
        every = every.unionByName(more)
    parents = every.where("node_key is not null").select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent"))
    every = _looked_up(every.drop("node_key"), "parent_key", parents, "parent", F.col("parent_conv_id"))
    every = _looked_up(every, "ends", ends, "ends_sha256", F.sha2(F.lit(""), 256))
    return every.select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
