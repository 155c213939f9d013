"""Tokenizing whole columns of texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa

from basketry.llm.text_arrays import IS_SPACE, Words, mix, span_hashes

#: Distinct pieces that a worker remembers at most; then it starts afresh.
REMEMBERED = 2_000_000

_ENCODERS: dict[str, ColumnEncoder] = {}


class _Places:
    """A hash table from 64-bit hashes to consecutive numbers, filled and read by whole arrays."""

    def __init__(self, most: int):
        self.mask = np.uint64((1 << (2 * most - 1).bit_length()) - 1)
        self.slots = np.full(int(self.mask) + 1, -1, np.int32)
        self.keys = np.zeros(most, np.uint64)
        self.count = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        out, todo, at = np.full(len(keys), -1, np.int64), np.arange(len(keys)), keys & self.mask
        while len(todo):
            found = self.slots[at]
            right = (found >= 0) & (self.keys[found] == keys[todo])
            out[todo[right]] = found[right]
            more = (found >= 0) & ~right
            todo, at = todo[more], (at[more] + np.uint64(1)) & self.mask
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number distinct new keys in their order."""
        numbers = np.arange(self.count, self.count + len(keys), dtype=np.int32)
        self.keys[numbers] = keys
        self.count += len(keys)
        at = keys & self.mask
        while len(numbers):
            free = self.slots[at] < 0
            self.slots[at[free]] = numbers[free]
            lost = self.slots[at] != numbers
            numbers, at = numbers[lost], (at[lost] + np.uint64(1)) & self.mask


class ColumnEncoder:
    """Encodes columns with a tokenizers file whose ids never depend on the neighbouring word.

    That holds for vocabularies that drop white space and case before they
    split a text, and mark word ends with ``</w>``.  A word is cut further
    where letters meet other characters, as the vocabulary's own rule does;
    words with an apostrophe or with characters beyond Latin-1 stay whole.
    The library encodes each distinct piece once; the ids of a text are those
    of its pieces, which are recognised by a 64-bit hash.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A special token's name in a text is that token, wherever it stands in a word.
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values() if token.special]
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.ends_word = np.zeros(self.size, dtype=bool)
        for token, ident in self.tokenizer.get_vocab().items():
            self.ends_word[ident] = token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.places = _Places(REMEMBERED)
        self.pool, self.start, self.length = np.zeros(0, self.dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the offsets that part them; null is empty."""
        words = Words(column)
        named = words_with(words, self.special)
        starts, ends, letters = pieces(words, named)
        if not len(starts):
            return np.zeros(0, self.dtype), np.zeros(len(words.offsets), np.int64)
        hashes = span_hashes(words.data, starts, ends)
        if len(named):  # the case of these names matters, unlike that of other text
            exact = np.searchsorted(starts, words.starts[named])
            hashes[exact] = mix(span_hashes(words.data, starts[exact], ends[exact], lower=False))
        number = self.places.find(hashes)
        if (number < 0).any():
            new, first = np.unique(hashes[number < 0], return_index=True)
            first = np.flatnonzero(number < 0)[first]
            if self.places.count + len(new) > REMEMBERED:
                self._forget()
                new, first = np.unique(hashes, return_index=True)
                number[:] = -1
            self._learn(new, words.data, starts[first], ends[first], letters[first])
            missing = number < 0
            number[missing] = self.places.find(hashes[missing])
        length = self.length[number]
        after = np.cumsum(length)
        ids = self.pool[np.repeat(self.start[number] - after + length, length) + np.arange(after[-1])]
        return ids, np.concatenate([[0], after])[np.searchsorted(starts, words.offsets)]

    def _learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray) -> None:
        """Encode new pieces.  Those of letters only go to the library many at a time, as each ends at a token that ends a word."""
        order = np.argsort(~letters, kind="stable")
        keys, starts, ends, plain = keys[order], starts[order], ends[order], int(letters.sum())
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        joined = self.tokenizer.encode_batch_fast([" ".join(texts[at : min(at + 500, plain)]) for at in range(0, plain, 500)], add_special_tokens=False)
        ids = np.array([i for encoding in joined for i in encoding.ids], self.dtype)
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        others = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts[plain:], add_special_tokens=False)]
        length = np.concatenate([np.diff(stops, prepend=0), np.array([len(x) for x in others], np.int64)])
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.pool = np.concatenate([self.pool, ids, np.array([i for x in others for i in x], self.dtype)])
        self.places.add(keys)


def words_with(words: Words, names: list[bytes]) -> np.ndarray:
    """The numbers of the words that hold one of ``names``."""
    raw = words.data.tobytes()
    found = [match.start() for name in names for match in re.finditer(re.escape(name), raw)]
    return np.unique(np.searchsorted(words.starts, np.array(found, np.int64), "right") - 1)


def pieces(words: Words, whole_words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of words that are encoded alone: starts, ends, and whether they hold letters only.

    ``whole_words`` are the numbers of words that must not be cut.
    """
    data = words.data
    if not len(words.starts):
        return words.starts, words.ends, np.zeros(0, bool)
    letter = _IS_LETTER[data]
    # Latin-1 letters are C3 and a second byte; the signs for times and division aren't letters.
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    odd = np.flatnonzero((data >= 0x80) & ~letter | (data == 0x27))
    whole = np.zeros(len(data) + 1, np.int8)
    odd = np.unique(np.searchsorted(words.starts, odd, "right") - 1)
    if whole_words is not None:
        odd = np.union1d(odd, whole_words)
    np.add.at(whole, words.starts[odd], 1)
    np.subtract.at(whole, words.ends[odd], 1)
    whole = np.cumsum(whole, dtype=np.int8).astype(bool)
    begin, end = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    inside = ~IS_SPACE[data]
    begin[1:-1] = end[1:-1] = (letter[1:] != letter[:-1]) & inside[1:] & inside[:-1] & ~whole[1:-1]
    begin[words.starts] = end[words.ends] = True
    # Texts may touch; what ends one piece of a text begins the next.
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end), letter[starts] & ~whole[starts]


_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True


def encoder(path: str) -> ColumnEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ColumnEncoder(path)
    return _ENCODERS[path]
