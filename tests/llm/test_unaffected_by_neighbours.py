"""A text's chunks and ids depend on the text alone, and ids are those of an untouched tokenizer."""

from __future__ import annotations

import random

import pyarrow as pa

from basketry.llm.chunk_dedup import chunks
from basketry.llm.tokens import encoder
from tests.llm.conftest import sentence


def test_chunks_do_not_depend_on_the_text_before():
    rng = random.Random(4)
    texts = [sentence(rng, rng.choice([1, 3, 60])) for _ in range(150)] + ["", "né"]

    def by_text(order: list[int]) -> dict[int, list]:
        found: dict[int, list] = {i: [] for i in order}
        for row, start, size, digest in zip(*chunks(pa.array([texts[i] for i in order]))):
            found[order[row]].append((int(start), int(size), int(digest)))
        return found

    order = list(range(len(texts)))
    expected = by_text(order)
    assert all(sum(size for _, size, _ in expected[i]) == len(text.encode()) for i, text in enumerate(texts))
    for _ in range(3):
        rng.shuffle(order)
        assert by_text(order) == expected


def test_names_of_special_tokens_become_these_tokens(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    names = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext", "x<|endoftext|>Y's"]
    rng = random.Random(6)
    texts = names + [" ".join(rng.choice([*names, "it's", "Plain", "12%", "né"]) for _ in range(9)) for _ in range(60)] + [None, ""]
    for _ in range(2):  # the second time, all pieces are known
        ids, offsets = encoder(tokenizer).encode(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids, text
