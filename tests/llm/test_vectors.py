"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import curve_search, vector_links
from basketry.llm.components import smallest_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Vectors of two labels with tight groups, repeats, and some that can't be compared."""
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    good = [(i, (centres[i % 12] + 0.12 * (i % 5) * rng.standard_normal(16)).astype(np.float32).tolist(), i % 2) for i in range(300)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, [float("inf")] * 16, 1), (905, good[0][1], None)]
    return good + odd


def test_links_match_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 40)
    found = {r.vec_id: r for r in vector_links.linked_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    good = [r for r in rows if r[0] < 900]
    x = np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    smallest = np.arange(len(x))
    for _ in range(len(x)):
        smallest = np.minimum(smallest, np.where(linked, smallest, len(x)).min(1))
    assert [(found[i].n_links, found[i].component_id, found[i].kept) for i in range(300)] == [(n, s, s == i) for i, (n, s) in enumerate(zip(linked.sum(1).tolist(), smallest.tolist(), strict=True))]
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 906))


def test_neighbours_match_a_full_search(spark, rows, monkeypatch):
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 32)
    found = curve_search.nearest_rows(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    usable = [r for r in rows if r[0] < 900 or r[0] == 905]
    ids, x = np.array([r[0] for r in usable]), np.array([r[1] for r in usable], float)
    for query in range(0, 300, 10):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == ids[best].tolist() and [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], distance[best], atol=1e-12)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (100, [0.0, 1.0], 1), (7, None, 1)], SCHEMA)
    assert {(r.query_id, r.vec_id) for r in curve_search.nearest_rows(few, F.col("vec_id") % 100 == 0).collect()} == {(0, 100), (100, 0)}
    assert curve_search.nearest_rows(few.limit(0), F.lit(True)).count() == 0
    assert vector_links.linked_vectors(few.limit(0)).count() == 0


def test_a_longer_vector_leaves_the_others_in_the_search(spark):
    # The vector of another length is malformed on purpose.
    rows = [(0, [1.0, 0.0], 1), (100, [0.0, 1.0], 1), (7, [1.0, 2.0, 3.0], 1)]
    found = curve_search.nearest_rows(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 100), (100, 0)}


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = curve_search.hilbert_positions(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (3, None)]
    found = dict(smallest_reachable(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
