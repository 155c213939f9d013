"""A corpus made ready for training: five stages from raw documents to packed sequences.

Each stage reads what the one before it wrote and returns documents with the
same columns; the last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import jaccard_links, line_templates, queries, retrieval_packing, source_mixing, toxicity
from basketry.session import materialize


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on all labels, doesn't reject; null and empty texts are scored like any other."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{input_dir}/labels.parquet"))
    score = unused(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents, without lines that recur across documents; ``n_chars`` follows the text."""
    # The operator replaces a column called dropped_lines, so one of the input goes by another name meanwhile.
    other = unused(docs, "dropped_lines")
    cleaned = line_templates.drop_recurring_lines(docs.withColumnRenamed("dropped_lines", other)).drop("dropped_lines").withColumnRenamed(other, "dropped_lines")
    return cleaned.select(*[F.length("text").cast(kind).alias(name) if name == "n_chars" else F.col(name) for name, kind in docs.dtypes])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One row of each group of near-copies: the one with the smallest id, of equal ids the first."""
    # Ids may repeat, so each row has a key of its own; it holds because the table is written before it is used.
    key = unused(docs, "row_key")
    rows = materialize(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    groups = jaccard_links.linked_documents(rows, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order)[key].alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents as often as a mix with source weights 1, 2, 3 takes them."""
    return source_mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Pieces of training sequences of 4096 tokens."""
    return retrieval_packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, input_dir), "corpus")
    return STAGES[-1][1](spark, docs, input_dir)
