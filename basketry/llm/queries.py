"""One function per corpus query: reads its table, applies an operator, returns the result columns."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    chunk_dedup,
    curve_search,
    disclosure,
    jaccard_links,
    line_templates,
    retrieval_packing,
    source_mixing,
    token_files,
    toxicity,
    vector_links,
)
from basketry.session import new_folder


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return chunk_dedup.shared_passages(_table(spark, input_dir, "documents"))


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return curve_search.nearest_rows(_table(spark, input_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return vector_links.linked_vectors(_table(spark, input_dir, "embeddings"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, one row per piece."""
    return retrieval_packing.pack_documents(_table(spark, input_dir, "documents"), tokenizer_file())


def mix_of_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    return source_mixing.mix_sources(_table(spark, input_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = _table(spark, input_dir, "documents"), _table(spark, input_dir, "labels")
    seen = toxicity.in_training_folds(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs.where(seen), labels.where(seen))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", (~seen).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_contents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return position, length and checksum of each."""
    folder = new_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, input_dir, "documents"), folder, tokenizer_file())

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([zlib.crc32(ids.as_buffer()) for ids in batch.column(3)], np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, folder).mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, digest of the pattern matches, and all spans."""
    found = disclosure.find_disclosures(_table(spark, input_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(kind) for kind in disclosure.PATTERNS],
        F.sha2(disclosure.span_text(F.col("base")), 256).alias("base_sha256"),
        disclosure.span_text(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_links.linked_documents(_table(spark, input_dir, "documents"), shingle_words=3, similarity=0.9)


def recurring_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's text without lines that recur across documents, and the numbers of the dropped lines."""
    return line_templates.drop_recurring_lines(_table(spark, input_dir, "documents")).select("doc_id", "dropped_lines", "text")
