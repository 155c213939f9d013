"""A Merkle tree over the rows of a dataset: one root for all, and for each row the proof that it belongs.

Each group of rows (a language, say) has a tree of its own, and the roots of
these trees are the leaves of the tree of the whole dataset.  Eight neighbours
have one parent.  Proofs come from pointer jumping: each inner node starts with
the siblings on the way to its parent; joining the nodes with themselves doubles
the distance and appends the siblings of the next stretch, until all reach the
root.  Rows take over the proof of their parent, so the joins handle an eighth
of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import global_order
from basketry.session import materialize

#: Neighbours that one parent has.
FAN = 8

_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row as hexadecimal text: each value with its length in bytes before it, null as ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def joined_digest(digests: Column) -> Column:
    """The digest of a parent whose children have ``digests``."""
    return F.sha2(F.array_join(digests, ""), 256)


def _siblings(digests: Column, at: Column) -> Column:
    """What stands left and right of the member ``at`` (from 0)."""
    part = lambda start, length: F.array_join(F.slice(digests, start, length), "")
    return F.struct(part(F.lit(1), at).alias("left"), part(at + 2, F.lit(FAN)).alias("right"))


def _node(level: int, place: Column, count: Column) -> Column:
    """The name of a node; the only one of its level is the top of its tree."""
    return F.when(count == 1, F.concat("tree", F.lit("/"))).otherwise(F.concat_ws("/", "tree", F.lit(level), place))


def _climb(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (``tree``, ``place`` from 0, ``count``, ``node``, ``digest``).

    Returns the steps from each node to its parent (``node``, ``up``, ``path``)
    level by level, and the top of each tree.
    """
    steps, tops = [], nodes.where("count = 1")
    for level in range(1, height + 1):
        member = F.struct("place", "node", "digest")
        runs = nodes.where("count > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("up")).agg(F.sort_array(F.collect_list(member)).alias("members"), F.first("count").alias("below"))
        # Levels of inner nodes and of rows never share a name.
        count = F.ceil(F.col("below") / FAN)
        runs = materialize(runs.withColumn("node", _node(level + 1, F.col("up"), count)).withColumn("count", count), "runs")
        digests = F.col("members")["digest"]
        steps.append(
            runs.select(F.col("node").alias("up"), digests.alias("digests"), F.posexplode("members").alias("at", "member"))
            .select("member.node", "up", F.array(_siblings(F.col("digests"), F.col("at"))).alias("path"))
        )
        nodes = runs.select("tree", F.col("up").alias("place"), "count", "node", joined_digest(digests).alias("digest"))
        tops = tops.unionByName(nodes.where("count = 1"))
    return steps, tops


def _height(count: int) -> int:
    """Levels above ``count`` nodes."""
    levels = 0
    while count > 1:
        count, levels = -(-count // FAN), levels + 1
    return levels


def with_proofs(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all rows) and ``proof`` to rows with a ``digest``.

    In a group, rows stand in ascending ``order``, null first, equal ones by
    digest; groups ascend bytewise, null first.  While a tree has more than one
    node, each eight neighbours (the last ones may be fewer, even one) get a
    parent with the digest of their joined digests; a lone row is its group's
    root.  ``proof`` lists, from the row to the root, what stands ``left`` and
    ``right`` of it; :func:`proven_root` folds it.  Repeated rows are leaves of
    their own.  Earlier columns with these three names are replaced, all others
    are kept.  An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree"),
        F.col(order).isNotNull().alias("named"), F.coalesce(F.col(order), F.lit(0)).alias("order"),
        F.col(digest).alias("digest"), F.lit(1).alias("one"), F.struct(*kept).alias("row"),
    )
    ranked = global_order(leaves, [("named", True), ("order", True), ("digest", True)], by=["tree"], position="place", totals={"rows": "one"})
    by_place = lambda a, b: F.signum(a["place"] - b["place"]).cast("int")
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "row")), by_place)
    runs = ranked.groupBy("tree", F.floor((F.col("place") - 1) / FAN).alias("place")).agg(members.alias("members"), F.first("rows").alias("rows"))
    runs = runs.withColumn("count", F.ceil(F.col("rows") / FAN)).withColumn("node", _node(1, F.col("place"), F.col("count")))
    digests = F.col("members")["digest"]
    runs = materialize(runs.withColumn("digest", F.when(F.col("rows") == 1, digests[0]).otherwise(joined_digest(digests))), "runs")

    height = _height(runs.agg(F.max("count")).first()[0] or 0)
    steps, subroots = _climb(runs.select("tree", "place", "count", "node", "digest"), height)
    subroots = materialize(subroots.select("tree", "node", "digest"), "subroots")
    groups = subroots.count()
    numbered = global_order(subroots.withColumn("count", F.lit(groups)), [("tree", True)], position="place")
    more, top = _climb(numbered.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "count", "node", "digest"), _height(groups))
    root = top.select("digest").first()

    proofs = _all_the_way(steps + more)
    found = runs.drop("digest").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    if proofs is not None:
        found = found.join(proofs.select("node", "path"), "node", "left")
    above = F.coalesce("path", F.array()) if proofs is not None else F.array().cast(_PATH)
    single = found.select("rows", "subroot", above.alias("above"), digests.alias("digests"), F.posexplode("members").alias("at", "member"))
    own = F.when(F.col("rows") > 1, F.array(_siblings(F.col("digests"), F.col("at")))).otherwise(F.array().cast(_PATH))
    return single.select("member.row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), F.concat(own, "above").alias("proof"))


def _all_the_way(steps: list[DataFrame]) -> DataFrame | None:
    """Pointer jumping: the whole ``path`` to the root for each ``node``, from the steps of all levels."""
    if not steps:
        return None
    found = steps[0]
    for more in steps[1:]:
        found = found.unionByName(more)
    distance = 1
    while distance < len(steps):
        found = materialize(found, "proofs")
        further = found.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        jumped = found.where("up is not null").join(further, "up", "left")
        arrived = found.where("up is null")
        found = jumped.select("node", F.col("next").alias("up"), F.concat("path", F.coalesce("rest", F.array())).alias("path")).unionByName(arrived)
        distance *= 2
    return found


def proven_root(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The root that follows from a row's digest and its proof; another one than the dataset's if either was changed."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, digest, lambda low, level: F.sha2(F.concat(level["left"], low, level["right"]), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all siblings of a proof, from the row to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)
