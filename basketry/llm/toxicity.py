"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Labelled clean texts aren't needed: the unlabelled texts hold toxic ones at a
known rate, the class prior, and the training risk corrects for that.  The
corrected part of the risk can't be negative for any true classifier, so it is
held at zero, which keeps a flexible model from overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from basketry.llm.text_arrays import Words, by_size, span_hashes
from basketry.llm.tokens import pieces

#: Texts that the classifier is fitted on at most: confirmed toxic ones, and unlabelled ones.
TOXIC_SAMPLE, OPEN_SAMPLE = 4_000, 12_000

#: A word is a feature when so many toxic texts of the sample hold it, and when
#: its share among them differs from that among unlabelled texts by so many
#: standard deviations.
LEAST_TEXTS, LEAST_DEVIATIONS = 3, 4.0


def word_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words per text, without case and marks, and the offsets that part them."""
    words = Words(column)
    starts, ends, letters = pieces(words)
    starts, ends = starts[letters], ends[letters]
    row = np.searchsorted(words.offsets, starts, "right") - 1
    hashes = span_hashes(words.data, starts, ends)
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(column) + 1))


@dataclass
class ToxicityModel:
    """A linear classifier over the words that a text holds."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without known words gets the base rate."""
        hashes, offsets = word_sets(column)
        total = np.zeros(len(column))
        if len(self.words) and len(hashes):
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            weight = np.where(self.words[place] == hashes, self.weights[place], 0)
            total = np.bincount(np.repeat(np.arange(len(column)), np.diff(offsets)), weight, len(column))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -40, 40)))


def _telling(word: np.ndarray, in_toxic: np.ndarray, words: int, toxic: int, unlabelled: int) -> np.ndarray:
    """Which words are more frequent in toxic texts than chance explains."""
    with_word, everywhere = np.bincount(word[in_toxic], minlength=words), np.bincount(word, minlength=words)
    share = (everywhere + 1) / (toxic + unlabelled + 2)
    deviation = np.sqrt(share * (1 - share) * (1 / max(toxic, 1) + 1 / max(unlabelled, 1)))
    return (with_word >= LEAST_TEXTS) & (with_word / max(toxic, 1) - (everywhere - with_word) / max(unlabelled, 1) >= LEAST_DEVIATIONS * deviation)


def fit_nonnegative(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300, decay: float = 1e-5) -> ToxicityModel:
    """Fit the classifier on word sets of toxic and unlabelled texts by gradient descent.

    The risk is ``prior`` times the loss of toxic texts as toxic, plus the loss
    of unlabelled texts as clean less the share of it that toxic texts cause.
    Where that difference falls below zero, the step raises it again.
    """
    sets = [*toxic, *unlabelled]
    every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    words, place = np.unique(every, return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = _telling(place, row < len(toxic), len(words), len(toxic), len(unlabelled))
    number = np.cumsum(often) - 1
    keep = often[place]
    row, place, words = row[keep], number[place[keep]], words[often]
    base = float(np.log(prior / (1 - prior)))
    if not len(toxic) or not len(unlabelled) or not len(words):
        return ToxicityModel(words, np.zeros(len(words)), base)
    positive = np.arange(len(sets)) < len(toxic)
    weights, bias = np.zeros(len(words)), base
    mean, square, bias_mean, bias_square = np.zeros(len(words)), np.zeros(len(words)), 0.0, 0.0
    for turn in range(1, rounds + 1):
        margin = np.bincount(row, weights[place], len(sets)) + bias
        p = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
        loss_clean = np.logaddexp(0, margin)
        open_risk = loss_clean[~positive].mean() - prior * loss_clean[positive].mean()
        as_clean = np.where(positive, -prior * p / len(toxic), p / len(unlabelled))
        as_toxic = np.where(positive, prior * (p - 1) / len(toxic), 0)
        slope = as_toxic + as_clean if open_risk >= 0 else -as_clean
        gradient, bias_gradient = np.bincount(place, slope[row], len(words)) + decay * weights, slope.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        bias_mean, bias_square = 0.9 * bias_mean + 0.1 * bias_gradient, 0.99 * bias_square + 0.01 * bias_gradient**2
        rate = 0.1 * np.sqrt(1 - 0.99**turn) / (1 - 0.9**turn) * min(1, 2 * (1 - turn / (rounds + 1)))
        weights -= rate * mean / (np.sqrt(square) + 1e-8)
        bias -= rate * bias_mean / (np.sqrt(bias_square) + 1e-8)
    return ToxicityModel(words, weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1).

    At most ``TOXIC_SAMPLE`` documents labelled toxic and ``OPEN_SAMPLE``
    documents of any kind are used, chosen by a hash of their ids.  The class
    prior is the share of toxic among all labels.  Null labels and ids are
    ignored; without toxic labels every text gets the same low score.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    counts = known.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = min(0.5, max(1e-3, (counts.toxic or 0) / max(counts.n, 1)))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    by_chance = [F.xxhash64("doc_id"), "doc_id"]
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(*by_chance).limit(TOXIC_SAMPLE).withColumn("is_toxic", F.lit(True))
    anyone = texts.select("doc_id").orderBy(*by_chance).limit(OPEN_SAMPLE).withColumn("is_toxic", F.lit(False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole):
                hashes, offsets = word_sets(batch.column(1))
                yield pa.record_batch({"is_toxic": batch.column(0), "words": pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(hashes)])})

    # Two samples of bounded size: small enough to send to every task and to fit on one machine.
    chosen = texts.join(F.broadcast(toxic.union(anyone)), "doc_id").select("is_toxic", "text")
    rows = chosen.mapInArrow(features, "is_toxic boolean, words binary").toArrow()
    sets = [np.frombuffer(words.as_buffer(), np.uint64) if words.as_buffer().size else np.zeros(0, np.uint64) for words in rows["words"]]
    flags = rows["is_toxic"].to_pylist()
    # The order of arrival must not change the sums.
    groups = [sorted((s for s, flag in zip(sets, flags, strict=True) if flag is side), key=lambda s: (len(s), s.tobytes())) for side in (True, False)]
    return fit_nonnegative(*groups, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each whole text is toxic, from 0 to 1.

    Null and empty texts get the base rate.  A column that already has the
    name of the score is replaced.
    """
    kept = docs.drop(score_column)
    place = kept.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, place):
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column(place)))], [*batch.schema.names, score_column])

    schema = StructType([*kept.schema.fields, StructField(score_column, DoubleType())])
    return kept.mapInArrow(scored, schema)


def in_training_folds(doc_id: Column) -> Column:
    """Four fifths of all ids, by a checksum; the rest is held out to measure the model."""
    return F.crc32(doc_id.cast("string")) % 5 != 0
