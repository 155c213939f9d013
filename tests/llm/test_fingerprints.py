"""Fingerprints: a plain version of the method, the error of the estimate, odd texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from basketry.llm.fingerprints import _DETOURS, BINS, bin_minima, likeness, with_fingerprint
from basketry.llm.text_arrays import shingle_sets
from tests.llm.conftest import sentence


def test_bins_equal_a_plain_version():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (0, 1, 5, 300, 3000)]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    found = bin_minima(np.concatenate(sets), offsets)
    for got, values in zip(found, sets):
        bins: dict[int, int] = {}
        for value in values.tolist():
            bins[value >> 56] = min(value, bins.get(value >> 56, value))
        expected = [bins.get(i) if i in bins else next((bins[j] for j in _DETOURS[i].tolist() if j in bins), 0) for i in range(BINS)]
        assert got.tolist() == expected


def test_estimates_are_close_to_the_true_similarity(spark):
    rng, pairs = random.Random(8), []
    for i in range(120):
        words = sentence(rng, rng.choice([20, 200, 2000])).split()
        keep = int(len(words) * rng.random())
        pairs.append((i, " ".join(words), " ".join(words[:keep] + sentence(rng, len(words) - keep + 1).split())))
    rows = spark.createDataFrame(pairs, "i int, one string, two string")
    rows = with_fingerprint(with_fingerprint(rows, "one", "f"), "two", "g")
    errors = []
    for row in rows.select("one", "two", likeness("f", "g").alias("near")).collect():
        values, ends = shingle_sets(pa.array([row.one, row.two]), 5)
        a, b = set(values[: ends[1]].tolist()), set(values[ends[1] :].tolist())
        errors.append(row.near - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_odd_texts_have_a_defined_fingerprint(spark, corpus, no_rows):
    found = {r.doc_id: r for r in with_fingerprint(corpus).collect()}
    assert found[101].fingerprint == found[102].fingerprint == found[103].fingerprint == ""
    assert found[104].fingerprint == found[105].fingerprint and len(found[104].fingerprint) == BINS
    assert with_fingerprint(corpus).count() == corpus.count() and with_fingerprint(no_rows).count() == 0
    assert {"keys", "source"} <= set(with_fingerprint(corpus).columns)
    assert with_fingerprint(corpus, "text", "keys").where("doc_id = 102").first()["keys"] == ""


def test_likeness_of_empty_and_missing_fingerprints(spark):
    rows = spark.createDataFrame([("", ""), ("", "0" * BINS), ("a" * BINS, "a" * BINS), ("a" * BINS, "b" * BINS), (None, "")], "f string, g string")
    assert [r[0] for r in rows.select(likeness("f", "g")).collect()] == [1.0, 0.0, 1.0, 0.0, None]
