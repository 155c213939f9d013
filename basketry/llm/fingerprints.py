"""Short fingerprints of texts, from which their likeness can be estimated.

One-permutation MinHash: each shingle of five words is hashed once, the hash
falls into one of ``BINS`` bins, and a bin keeps its smallest hash.  An empty bin
takes the value of another one, looked up in an order of its own that is the
same for all texts (optimal densification).  A fingerprint keeps the lowest four
bits of every bin, one hexadecimal digit each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.text_arrays import by_size, shingle_sets

#: Bins of a fingerprint; the standard error of a likeness is about 0.5 divided by their root.
BINS = 256
SHINGLE_WORDS = 5
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def _detours(bins: int) -> np.ndarray:
    """For each bin, all bins in a fixed random order: where it looks for a value when it is empty."""
    return np.argsort(np.random.Generator(np.random.PCG64(20240301)).random((bins, bins)), axis=1)


_DETOURS = _detours(BINS)


def bin_minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin, for sets of sorted hashes; one row per set, empty bins filled.

    The highest bits of a hash name its bin, so the first hash of a bin is its
    smallest.  Sets without hashes give a row of zeros.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = row * BINS + (values >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])) if len(place) else np.zeros(0, np.int64)
    found = np.zeros((len(offsets) - 1, BINS), np.uint64)
    filled = np.zeros(found.shape, bool)
    found.ravel()[place[first]] = values[first]
    filled.ravel()[place[first]] = True
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for step in range(BINS):
        if not len(rows):
            break
        there = _DETOURS[bins, step]
        hit = filled[rows, there]
        found[rows[hit], bins[hit]] = found[rows[hit], there[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return found


def text_fingerprints(column: pa.Array) -> pa.Array:
    """One fingerprint per text; a text without words has an empty one."""
    values, offsets = shingle_sets(column, SHINGLE_WORDS)
    digits = _DIGITS[(bin_minima(values, offsets) & np.uint64(15)).astype(np.int64)]
    texts = np.char.decode(np.ascontiguousarray(digits).view(f"S{BINS}").ravel(), "ascii").astype(object)
    texts[np.diff(offsets) == 0] = ""
    return pa.array(texts, pa.string())


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the column ``text`` as column ``name``.

    Words are what white space parts, A-Z count as a-z.  Texts with the same
    words in the same order have the same fingerprint.  A text of fewer than
    five words counts as one shingle; null and texts without words have an
    empty fingerprint.  All other columns and all rows are kept, repeated ones
    too; an earlier column ``name`` is replaced.
    """
    docs = docs.select(text, *[c for c in docs.columns if c not in (text, name)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, 0):
                yield pa.RecordBatch.from_arrays([*batch.columns, text_fingerprints(batch.column(0))], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())]))


@F.pandas_udf(T.DoubleType())
def _equal_bins(one: pd.Series, other: pd.Series) -> pd.Series:
    """The share of equal digits of two fingerprints; 0 where either is empty or null."""
    digits = [column.fillna("").to_numpy().astype(f"S{BINS}").view(np.uint8).reshape(-1, BINS) for column in (one, other)]
    return pd.Series(((digits[0] == digits[1]) & (digits[0] > 0)).mean(axis=1))


def likeness(one: str, other: str) -> Column:
    """The estimated Jaccard similarity of two texts, 0 to 1, from the columns that hold their fingerprints.

    Unequal bins share their four bits in one case of 16; the estimate takes
    that out.  Equal fingerprints give 1, an empty one and another 0, null null.
    """
    estimate = F.greatest(F.lit(0.0), (_equal_bins(one, other) - 1 / 16) / (1 - 1 / 16))
    return F.when(F.col(one).isNotNull() & F.col(other).isNotNull(), estimate + F.when((F.col(one) == "") & (F.col(other) == ""), 1.0).otherwise(0.0))
