"""Drop boilerplate lines: templates that recur across documents.

Lines go down a tree of fixed depth: number of tokens, then the leading tokens.
Tokens with digits count as a variable field.  In a leaf, lines that agree in
most other places share a template, and places where they differ become
variable too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.jaccard_links import linked_documents
from basketry.llm.text_arrays import Words, by_size, mix
from basketry.session import materialize

#: Leading tokens that lead to a leaf.
LEADING = 3

#: Distinct lines of a leaf that one task compares; larger leaves are split.
GROUP_LINES = 5000

_ANY = np.uint32(0)


def line_tokens(column: pa.Array) -> dict[str, np.ndarray]:
    """Every line with words: its row, number, leaf, a hash of the whole line, tokens (flat, parted by ``offsets``) and length."""
    words = Words(column)
    data, starts = words.data, words.starts
    breaks = np.flatnonzero(data == 10)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, words.offsets[row])
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    token = np.where(digits[words.ends] > digits[starts], np.uint64(1), words.hashes() | np.uint64(2))
    new = np.ones(len(starts), bool)
    new[1:] = (row[1:] != row[:-1]) | (number[1:] != number[:-1])
    first = np.flatnonzero(new)
    offsets = np.append(first, len(starts))
    last, count = offsets[1:], np.diff(offsets)
    within = np.arange(len(starts)) - np.repeat(first, count)
    sums = np.cumsum(np.concatenate([np.zeros(1, np.uint64), mix(token + within.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))]))
    leaf = count.astype(np.uint64)
    for k in range(LEADING):
        leaf = mix(leaf + np.where(count > k, token[np.minimum(first + k, max(len(token) - 1, 0))] if len(token) else leaf, 0))
    return {
        "row": row[first], "number": number[first], "leaf": leaf, "whole": mix(leaf + sums[last] - sums[first]), "offsets": offsets,
        "tokens": (token % np.uint64(2**32 - 1) + np.uint64(1)).astype(np.uint32), "length": words.ends[last - 1] - starts[first] if len(first) else count,
    }


def merge_templates(lines: np.ndarray, agreement: float) -> np.ndarray:
    """The template of each distinct line of one leaf (a row of tokens each), as the position of the line that began it.

    A line joins the template that has the same fixed token in the largest share
    of the places behind the leading tokens, if that is at least ``agreement``.
    A variable place agrees with nothing, so at least that share of a template
    stays fixed however many lines join it.
    """
    skip = min(LEADING, lines.shape[1] - 1)
    least = _least_fixed(lines.shape[1] - skip, agreement)
    templates, began, member = np.empty_like(lines), np.zeros(len(lines), np.int64), np.zeros(len(lines), np.int64)
    count = 0
    for i, line in enumerate(lines):
        if count:
            agree = np.count_nonzero(templates[:count, skip:] == line[skip:], axis=1)
            best = int(agree.argmax())
            if agree[best] >= least:
                templates[best][templates[best] != line] = _ANY
                member[i] = began[best]
                continue
        templates[count], began[count], member[i] = line, i, i
        count += 1
    return member


def _least_fixed(places: int, agreement: float) -> int:
    return math.ceil(agreement * places - 1e-9)


def narrower_groups(group: int, line: np.ndarray, free: list[int] | None, agreement: float) -> list[tuple[int, list[int] | None]]:
    """Smaller groups for a line of a large one, each with the places where its lines may still differ.

    A template leaves few enough places variable that, of one more parts of
    the free places, at least one is fixed.  All its lines share that part, so
    they meet again in the group of lines with the same tokens there.  Where
    so few places are free that all may vary, the group is one template: it
    comes back with None.
    """
    free = list(range(LEADING, len(line))) if free is None else free
    places = max(len(line) - LEADING, 0)
    variable = places - _least_fixed(places, agreement)
    if len(free) <= variable:
        return [(group, None)]
    out = []
    for k, part in enumerate(np.array_split(np.array(free), variable + 1)):
        key = np.array([group], np.int64).view(np.uint64) + np.uint64(k + 1)
        for token in line[part]:
            key = mix(key * np.uint64(3) + np.uint64(token))
        out.append((int(mix(key).view(np.int64)[0]), [p for p in free if p not in part]))
    return out


def drop_recurring_lines(docs: DataFrame, least_documents: int = 10, agreement: float = 0.7, most_share: float = 0.5) -> DataFrame:
    """``docs`` without the lines whose template is in at least ``least_documents`` documents.

    Adds ``dropped_lines``, the numbers (from 0) of the dropped lines.  Lines
    are compared over their full length, and equal texts count as one document.
    Where they make up more than ``most_share`` of a text's bytes and the text
    has a near-copy among such texts, its lines recur because the text does, and
    it stays whole.
    Lines without words stay.  Null and empty texts stay as they are, and so do
    all other columns; a ``dropped_lines`` column of the input is replaced.
    Equal rows get equal results.
    """
    columns = [c for c in docs.columns if c != "dropped_lines"]
    docs = docs.select(F.xxhash64("text").alias("text_key"), F.struct(*columns).alias("row"))

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole):
                found = line_tokens(batch.column(1))
                yield pa.record_batch({
                    "text_key": batch.column(0).take(pa.array(found["row"])), "number": found["number"].astype(np.int32),
                    "leaf": found["leaf"].view(np.int64), "whole": found["whole"].view(np.int64), "length": found["length"].astype(np.int32),
                    "text_bytes": pc.binary_length(batch.column(1)).take(pa.array(found["row"])),
                })

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole):
                found = line_tokens(batch.column(1))
                tokens = pa.Array.from_buffers(pa.binary(), len(found["row"]), [None, pa.py_buffer((found["offsets"] * 4).astype(np.int32)), pa.py_buffer(found["tokens"])])
                yield pa.record_batch({"leaf": found["leaf"].view(np.int64), "whole": found["whole"].view(np.int64), "tokens": tokens})

    texts = docs.select("text_key", F.col("row.text").alias("text"))
    lines = materialize(texts.mapInArrow(lines_of, "text_key long, number int, leaf long, whole long, length int, text_bytes int"), "lines")
    # Few leaves hold enough documents for any template; only their lines are needed with all tokens.
    leaves = materialize(lines.groupBy("leaf").agg(F.count_distinct("text_key").alias("documents")).where(F.col("documents") >= least_documents).select("leaf"), "leaves")
    tokens = texts.mapInArrow(tokens_of, "leaf long, whole long, tokens binary").join(leaves, "leaf")
    distinct = tokens.groupBy("leaf", "whole").agg(F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("times"))

    def templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, held, ids, times = None, [], [], []

        def done() -> Iterator[pa.RecordBatch]:
            if sum(times) >= least_documents:
                member = merge_templates(np.frombuffer(b"".join(held), np.uint32).reshape(len(held), -1), agreement)
                some = np.flatnonzero(np.bincount(member, times)[member] >= least_documents)
                whole = np.array(ids)
                yield pa.record_batch({"leaf": np.full(len(some), leaf), "template": whole[member[some]], "whole": whole[some]})

        for batch in batches:
            for at, ident, line, count in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if at != leaf:
                    yield from done()
                    leaf, held, ids, times = at, [], [], []
                held.append(line)
                ids.append(ident)
                times.append(count)
        yield from done()

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"leaf": part, "whole": ident, "tokens": line, "times": count, "free": free, "settled": free is None}
                for leaf, ident, line, count, places in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)
                for part, free in narrower_groups(leaf, np.frombuffer(line, np.uint32), places, agreement)
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("leaf", pa.int64()), ("whole", pa.int64()), ("tokens", pa.binary()), ("times", pa.int64()), ("free", pa.list_(pa.int32())), ("settled", pa.bool_())]))

    found = "leaf long, template long, whole long"
    groups, members = materialize(distinct.withColumn("free", F.lit(None).cast("array<int>")), "groups"), None
    while True:
        large = materialize(groups.groupBy("leaf").count().where(F.col("count") > GROUP_LINES).select("leaf"), "large")
        ordered = groups.join(large, "leaf", "left_anti").select("leaf", "whole", "tokens", "times").repartition("leaf").sortWithinPartitions("leaf", F.desc("times"), "whole")
        merged = materialize(ordered.mapInArrow(templates, found), "templates")
        members = members.union(merged) if members else merged
        if large.isEmpty():
            break
        parts = materialize(groups.join(large, "leaf").select("leaf", "whole", "tokens", "times", "free").mapInArrow(narrowed, "leaf long, whole long, tokens binary, times long, free array<int>, settled boolean"), "groups")
        members = members.union(parts.where("settled").select("leaf", F.lit(0).cast("long").alias("template"), "whole"))
        groups = parts.where("not settled").drop("settled")
    of_template = lines.select("text_key", "whole").join(members, "whole").groupBy("leaf", "template").agg(F.count_distinct("text_key").alias("documents"))
    recurring = members.join(of_template.where(F.col("documents") >= least_documents), ["leaf", "template"], "left_semi").select("whole").distinct()
    drops = lines.join(recurring, "whole").groupBy("text_key").agg(
        F.array_sort(F.collect_set("number")).alias("dropped_lines"), F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("hits"),
        F.count_distinct("number").alias("numbers"), F.first("text_bytes").alias("text_bytes"),
    )
    # Equal texts have counted their lines once each.
    mostly = F.col("bytes") * F.col("numbers") / F.col("hits") > most_share * F.col("text_bytes")
    drops = materialize(drops.select("text_key", "dropped_lines", mostly.alias("mostly")), "drops")
    # Sorted joins at every size: texts are never held back for a list that may have outgrown a broadcast.
    suspects = texts.join(drops.where("mostly").select("text_key").hint("merge"), "text_key", "left_semi").dropDuplicates(["text_key"])
    near = linked_documents(materialize(suspects, "mostly-recurring"), id_column="text_key").where("doc_id <> component_id")
    copies = near.select(F.explode(F.array("doc_id", "component_id")).alias("text_key")).distinct()
    kept = materialize(drops.join(copies, "text_key", "left_anti").select("text_key", "dropped_lines"), "dropped-lines")
    marked = docs.join(kept.hint("merge"), "text_key", "left")
    some, whole = F.col("dropped_lines").isNotNull(), F.col("row.text")
    text = F.when(some, F.array_join(F.filter(F.split(whole, "\n", -1), lambda line, i: ~F.array_contains("dropped_lines", i)), "\n")).otherwise(whole)
    return marked.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns], F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))
