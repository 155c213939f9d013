"""The prefix tree of conversations equals one built with plain dictionaries, however it is cut into shards."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from basketry.llm import prefix_trie
from basketry.llm.prefix_trie import Minima, conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, path string, ends int"


def made_up_turns(seed: int, conversations: int) -> list[tuple]:
    """Made-up chat turns from few texts, so that openings repeat; some rows are odd."""
    rng, rows = random.Random(seed), []
    for conv in range(conversations):
        for turn in range(rng.choice([0, 1, 2, 3, 6, 30])):
            text = rng.choice(["yes", "no", "maybe so", "né", "", None]) if turn else rng.choice(["hello", None])
            rows.append((conv * 3 - 5, turn if turn else None, rng.choice(["user", None]) if turn == 1 else "user", text, "x", turn))
    return rows


def plain_trie(rows: list[tuple], ids: set[int]) -> set[tuple]:
    turns: dict[int, list] = {i: [] for i in ids}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    full = {c: tuple(t for _, t in sorted(v, key=lambda x: x[0])) for c, v in turns.items()}
    members: dict[tuple, list[int]] = {}
    for conv, path in full.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv)
    children = {p: sum(len(q) == len(p) + 1 and q[: len(p)] == p for q in members) for p in members}
    out = set()
    for p, convs in members.items():
        subtree = [q for q in members if q[: len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in subtree if q)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(full[c]) == len(p)))
        out.add((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), children[p], sum(not children[q] for q in subtree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [20, 500_000])
def test_tree_equals_plain_dictionaries(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if shard_turns == 20 else "10000")
    rows = made_up_turns(shard_turns, 90) + [(None, 1, "user", "no id", "x", 1)]
    ids = {r[0] for r in rows if r[0] is not None} | {1000, -1000}
    found = conversation_trie(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    result = [tuple(r) for r in found.collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(result) == len(set(result))
    assert set(result) == plain_trie(rows, ids)


def test_repeated_rows_and_equal_numbers_are_turns_of_their_own(spark):
    rows = [(1, 1, "user", "a", "x", 1)] * 2 + [(2, 1, "user", "a", "x", 1)]
    found = {(r.conv_id, r.depth): r for r in conversation_trie(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2)]
    assert found[1, 1].n_convs == 2 and found[1, 1].n_leaves == 1 and found[1, 0].saved_tokens == 1


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], COLUMNS)).count() == 0


def test_block_minima_search():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 100):
        values = rng.integers(0, 20, size)
        blocks, start = Minima(values), rng.integers(0, size, 50)
        stop = np.array([rng.integers(s + 1, size + 1) for s in start])
        assert (blocks.between(start, stop) == [values[a:b].min() for a, b in zip(start, stop)]).all()
        target = np.array([values[s:].min() for s in start])
        assert (blocks.first_at_most(start, target) == [s + np.flatnonzero(values[s:] <= t)[0] for s, t in zip(start, target)]).all()
