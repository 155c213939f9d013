"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from basketry.session import new_folder
from tests.llm.conftest import sentence


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(2)
    first, second, third = (sentence(rng, 40) for _ in range(3))
    # Row 1 is repeated; id 2 stands for a copy of it and for a text of its own.
    rows = [(1, first), (1, first), (2, first), (2, second), (None, third), (None, third), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (2, second), (None, third), (3, None), (4, "")], key=str)


CLASHING = ["toxicity", "toxicity_", "text_key", "text_key_", "dropped_lines", "row", "row_", "row_key", "words_", "turn_", "size", "times"]


def made_up_table(spark, folder: str, count: int):
    """Made-up documents with many oddly named columns, and labels for them."""
    rng = random.Random(9)
    rows = []
    for i in range(count):
        text = None if i == 3 else "" if i == 4 else "shared notice on top of every page\n" * (i % 3 == 0) + sentence(rng, 40 + i % 7)
        rows.append((i, text, "en", f"src{i % 2}", 1, *[f"{name} {i}" for name in CLASHING]))
    spark.createDataFrame([(i, i % 2, int(i % 5 == 1)) for i in range(count)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, name, stage):
    folder = new_folder(spark, "stage")
    docs = made_up_table(spark, folder, 60)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(row[c] == f"{c} {row.doc_id}" for row in rows for c in CLASHING)
    assert stage(spark, docs.where("false"), folder).count() == 0
    if name == "line dedup":
        assert len(rows) == 60 and not any("shared notice" in (row.text or "") for row in rows)
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
