"""The manifest equals a tree built with plain lists; proofs hold for untouched rows only."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from basketry.llm.merkle_manifest import proof_digest, proven_root, row_digest, with_proofs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``leaves`` and each leaf's siblings, level by level."""
    proofs, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in groups[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        groups = [sum((groups[i] for i in run), []) for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def made_up_rows(sizes: dict[str | None, int]) -> list[tuple]:
    return [(i * 7 % 1009 - 3, lang, f"text {i} é" if i % 5 else None, "x", i) for lang, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 600, "de": 65, None: 9, "é": 1, "fr": 8, **{f"l{i}": 2 for i in range(9)}}, {"en": 70}, {None: 1}, {"a": 1, "b": 1}])
def test_manifest_equals_plain_lists(spark, sizes):
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, tree int")
    found = with_proofs(docs.withColumn("leaf", row_digest("doc_id", "lang", "text"))).withColumns({"seen": proof_digest(), "folded": proven_root("leaf")}).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    expected, subroots, langs = {}, [], sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    for lang in langs:
        ordered = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])
        leaves = [digest("".join(field(v) for v in r[:3])) for r in ordered]
        subroot, proofs = plain_tree(leaves)
        subroots.append(subroot)
        expected |= {(r[0], lang): (leaf, subroot, proof) for r, leaf, proof in zip(ordered, leaves, proofs)}
    root, upper = plain_tree(subroots)
    assert len(found) == len(rows)
    for row in found:
        leaf, subroot, proof = expected[row.doc_id, row.lang]
        assert (row.leaf, row.subroot, row.root, row.folded) == (leaf, subroot, root, root)
        assert row.seen == digest("".join(proof + upper[langs.index(row.lang)]))
    assert {r.tree for r in found} == {r[4] for r in rows}


def test_changed_rows_fail_and_odd_rows_are_leaves(spark):
    rows = made_up_rows({"en": 20}) + [(None, None, None, None, None)] * 2 + [(1, "en", "again", "x", 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, source string, n int")
    proven = with_proofs(docs.withColumn("leaf", row_digest("doc_id", "text")))
    assert proven.count() == len(rows) and proven.where(proven_root("leaf") != F.col("root")).count() == 0
    assert proven.where(proven_root(row_digest("doc_id", F.lit("other"))) == F.col("root")).count() == 0


def test_no_rows_give_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert with_proofs(docs).count() == 0
