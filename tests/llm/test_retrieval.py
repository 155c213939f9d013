"""Neighbours by BM25 against a plain version, and windows that keep topics together."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from basketry.llm.retrieval_packing import Bm25, ShardIndex, pack_documents
from tests.llm.conftest import sentence


def test_scores_of_a_shard_are_those_of_the_whole_corpus():
    rng = random.Random(11)
    docs = [[min(int(rng.paretovariate(0.6)), 400) for _ in range(rng.randint(1, 60))] for _ in range(120)]
    having, mean = Counter(t for d in docs for t in set(d)), sum(map(len, docs)) / len(docs)

    def score(query: list[int], doc: list[int]) -> float:
        times = Counter(doc)
        return sum(
            math.log(1 + (len(docs) - having[t] + 0.5) / (having[t] + 0.5)) * times[t] * 2.2 / (times[t] + 1.2 * (0.25 + 0.75 * len(doc) / mean))
            for t in set(query) if t in times
        )

    corpus = Bm25(len(docs), sum(map(len, docs)), np.array([having[t] for t in range(401)]))
    for shard in (docs[:50], docs[50:]):
        index = ShardIndex([np.array(d, np.uint16) for d in shard], corpus)
        for i, query in enumerate(shard):
            unused = np.arange(len(shard)) % 3 != i % 3
            expected = {j: score(query, d) for j, d in enumerate(shard) if set(query) & set(d) and unused[j]}
            found = index.neighbours(i, unused).tolist()
            assert sorted(found) == sorted(expected)
            assert np.allclose([expected[j] for j in found], sorted(expected.values(), reverse=True))


def test_equal_documents_meet():
    corpus = Bm25(10, 100, np.arange(50) % 10)
    ids = np.array([7, 9, 9, 31, 2], np.uint16)
    assert corpus.meeting_point(ids) == corpus.meeting_point(ids[[3, 1, 0, 2, 4]]) != corpus.meeting_point(np.array([8, 2], np.uint16))


def test_windows_hold_documents_on_one_topic(spark, tokenizer):
    # Made-up texts: ten topics with a dozen words of their own, among words that all topics use.
    rng = random.Random(12)
    common = sentence(rng, 40).split()
    topics = [sentence(rng, 12).split() for _ in range(10)]
    rows = [(i, " ".join(rng.choice(topics[i % 10] if rng.random() < 0.5 else common) for _ in range(30))) for i in range(400)]
    windows = defaultdict(Counter)
    for piece in pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, width=512, shard_tokens=8000).collect():
        windows[piece.sequence_id][piece.doc_id % 10] += piece.length
    alike = sum(max(w.values()) for w in windows.values()) / sum(sum(w.values()) for w in windows.values())
    assert alike > 0.5  # documents in random order reach about 0.3
