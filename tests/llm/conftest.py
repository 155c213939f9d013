"""Small made-up corpora shared by the tests of the corpus operators."""

from __future__ import annotations

import os
import random

import pytest

# Texts here are made up for the tests, odd characters and contact data included.
ODD_ROWS = [
    (101, None, "src0", 1), (102, "", "src0", 2), (103, "   \n\t ", None, 3), (104, "one", "src1", 4), (105, "one", "src1", 4),
    (106, "été ×÷ don't 12.5% İß 日本語\nx", None, None), (107, "word " * 3000, "src2", 5), (107, "word " * 3000, "src2", 5),
]
COLUMNS = "doc_id long, text string, source string, keys int"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return os.path.join(folder, "word_bpe_49k.json")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Plain texts, copies with edits, and odd rows; one column has a name that operators use inside."""
    rng, rows = random.Random(5), []
    for i in range(60):
        words = sentence(rng, rng.choice([4, 30, 200])).split()
        rows.append((i, " ".join(words), f"src{i % 4}", i))
        if i < 20:
            for k in range(rng.randint(0, 3)):
                edited = [w if rng.random() > 0.02 * k else "edit" for w in words]
                rows.append((1000 + 10 * i + k, " ".join(edited), "src0", i))
    return spark.createDataFrame(rows + ODD_ROWS, COLUMNS)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], COLUMNS)
