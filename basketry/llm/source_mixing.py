"""Mix the sources of a corpus to target weights, down to the word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

#: A word is what white space parts.
WORD = r"[^\x20\x09-\x0D]+"

#: Documents that one prefix-sum task reads, on average.
BUCKET_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: int) -> DataFrame:
    """``target`` words per source, from ``source`` and ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the corpus size by weight.  A target stops at ``most_epochs`` times its
    source; what that leaves over is shared again by weight.  The result is one
    water level: the target is the smaller of cap and weight times level.
    ``sizes`` has one row per source, so its windows are small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most_epochs))
    everything = Window.partitionBy(F.lit(0))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Treating a source as full that isn't only lowers the level, so the highest consistent one is right.
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12), F.col("level"))).over(everything)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", left / open_weight)
        .select("source", "source_size", F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How many words of each document a weighted mix of its sources takes.

    Returns ``doc_id``, ``source``, ``size`` (words of the text, 0 for null),
    ``source_size``, ``target`` and ``taken``.  Within a source, documents
    stand in the order of a seeded hash.  Whole epochs take every document
    once; the last one is cut at the exact word where the source's target is
    reached, so the ``taken`` of a source add up to its target without the
    fraction.  Equal inputs give equal results in any partitioning.  A null
    source is a source like any other, a null id a document like any other;
    repeated rows each count.  An empty table gives an empty result.

    Prefix sums are distributed: the hash range is cut into buckets of about
    ``BUCKET_ROWS`` documents, however large the source.
    """
    sized = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("place"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    buckets = sources.select("source", F.ceil(F.col("documents") / BUCKET_ROWS).alias("buckets"))
    # The upper 31 bits of the hash, as a share of the range, name the bucket.
    bucket = F.shiftright((F.shiftrightunsigned("place", 33)) * F.col("buckets"), 31)
    # Hashes compare as unsigned, like their buckets.
    order = [F.shiftrightunsigned("place", 1), "place", "doc_id", "size"]
    placed = sized.join(buckets, sized.source.eqNullSafe(buckets.source)).select(sized["*"], bucket.alias("bucket"))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("inside"))
    by_source = Window.partitionBy("source").orderBy("bucket")
    starts = sums.select("source", "bucket", (F.sum("inside").over(by_source) - F.col("inside")).alias("start"))
    targets = source_targets(sources.drop("documents"), weights, most_epochs)
    plan = starts.join(targets, starts.source.eqNullSafe(targets.source)).select(starts.source.alias("of"), F.col("bucket").alias("at"), "start", "source_size", "target")
    running = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.floor("target")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("start") - F.col("before")
    return (
        placed.withColumn("before", running)
        .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
        .select("doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The mix as documents: each row as often as the mix takes it, cut ones by the nearer whole number.

    Keeps the columns of ``docs``, whatever their names.  Texts without words
    have nothing to add to the mix and are left out, null ones too.  Rows that
    share an id are told apart by their size; equal ones are taken equally often.
    """
    taken = mix_sources(docs, weights, most_epochs, seed).where("size > 0").groupBy("doc_id", "source", "size").agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("times")).where("times > 0")
    sized = docs.select(F.struct("*").alias("row"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    same = F.col("row.doc_id").eqNullSafe(taken.doc_id) & F.col("row.source").eqNullSafe(taken.source) & (sized.words == taken["size"])
    return sized.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
