"""Personal data in texts, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The
found values are the protected entities.  A word discloses an entity
when, over the whole corpus, seeing the word tells almost as much about the
entity as naming it: its pointwise mutual information with the entity comes
close to the entity's own information.  Only Spark's built-in functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

#: Patterns by kind.  A look-behind lets a match begin only where the leftmost
#: one can, and possessive quantifiers never step back, so long runs of
#: letters or digits cost one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _found(text: Column, pattern: Column, kind: str) -> Column:
    """Matches of one kind with their code point positions, as structs (start, end, kind, value)."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>").alias("out"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.length(item["value"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), item["value"].alias("value")))).alias("out"))

    pairs = F.zip_with(values, F.slice(gaps, F.lit(1), F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.aggregate(pairs, start, step, lambda state: state["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255),
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}

_SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def pattern_spans(text: Column) -> Column:
    """All valid matches in a text, by start, then by kind as ``PATTERNS`` lists them."""
    found = []
    for kind, pattern in PATTERNS.items():
        valid = _VALID[kind]
        spans = F.filter(_found(text, F.lit(pattern), kind), lambda s: valid(s["value"]))
        # Texts without a match skip the costlier search for positions.
        found.append(F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS)))
    return _sorted_spans(F.concat(*found))


def _sorted_spans(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in [*PATTERNS, "term"]])
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _without_spans(text: Column, spans: Column) -> Column:
    """The text with every span blanked out, so that all other words keep their positions."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        begin = F.greatest(state["at"], span["start"])
        blanked = F.struct(span["end"].alias("at"), F.concat(state["out"], F.substring(text, state["at"] + 1, begin - state["at"]), F.repeat(F.lit(" "), span["end"] - begin)).alias("out"))
        return F.when(span["end"] <= state["at"], state).otherwise(blanked)

    blank = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(blank)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}{3,}"), F.lit(0))


def find_disclosures(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """Personal data and disclosing words of every document.

    Returns ``doc_id``, ``base`` (pattern matches) and ``spans`` (with
    disclosing words, kind ``term``), both sorted arrays of (start, end, kind,
    value) in code points, end exclusive.  ``sanitize`` applies them to a text.

    A word that shares at least ``support`` documents with an entity, wherever
    it stands in them, is a candidate.  It discloses the entity when their
    pointwise mutual information is at least ``threshold`` times the entity's
    information, from document counts over the whole corpus, and is then marked
    wherever it occurs, also in documents without the entity.  Rarer words
    carry too little evidence.  Null text counts as empty.  Every row stands
    for itself, so null and repeated ids are kept; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    # The row number holds because the table is written before it is used.
    found = texts.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), pattern_spans(F.col("text")).alias("base"))
    marked = materialize(found.select("doc_id", "row", "base", _without_spans(F.col("text"), F.col("base")).alias("plain")), "entities")
    total = marked.agg(F.count(F.lit(1)).alias("documents"))
    words = marked.select("row", F.explode(F.array_distinct(F.transform(_words(F.col("plain")), F.lower))).alias("word"))
    entities = marked.select("row", F.explode(F.array_distinct(F.transform("base", lambda s: s["value"]))).alias("entity"))
    with_entity = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") >= support)
    information = F.log(F.col("documents") / F.col("with_entity"))
    # A word in more documents than this can't disclose the entity, even if it is in all of the entity's.
    most = F.col("documents") * F.exp((threshold * -1) * information) * (1 + 1e-9)
    known = materialize(entities.join(with_entity, "entity").crossJoin(F.broadcast(total)).where(information > 0).withColumn("most", most), "known")
    limit = known.agg(F.max("most").alias("limit"))
    with_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("with_word")).where(F.col("with_word") >= support)
    with_word = materialize(with_word.crossJoin(F.broadcast(limit)).where("with_word <= limit").drop("limit"), "words")
    beside = words.join(known.select("row").distinct(), "row", "left_semi").join(with_word, "word")
    pairs = beside.join(known, "row").where("with_word <= most").groupBy("entity", "word", "with_entity", "with_word", "documents").agg(F.count(F.lit(1)).alias("together"))
    shared = F.log(F.col("together") * F.col("documents") / (F.col("with_word") * F.col("with_entity")))
    telling = materialize(pairs.where((F.col("together") >= support) & (shared >= threshold * information)).select("word").distinct(), "telling")
    told = materialize(words.join(telling, "word").groupBy("row").agg(F.collect_set("word").alias("told")), "told")
    # The words as they are written in the text make up the pattern that finds their places.
    forms = F.array_distinct(F.filter(_words(F.col("plain")), lambda w: F.array_contains("told", F.lower(w))))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(forms, "|"), F.lit(r")(?!\p{L})"))
    patterns = materialize(marked.join(told, "row").select("row", "plain", pattern.alias("pattern")), "patterns")
    terms = F.transform(_found(F.col("plain"), F.col("pattern"), "term"), lambda s: F.struct(s["start"], s["end"], s["kind"], F.lower(s["value"]).alias("value")))
    placed = materialize(patterns.select("row", terms.alias("terms")), "terms")
    return marked.join(placed, "row", "left").select("doc_id", "base", F.when(F.col("terms").isNull(), F.col("base")).otherwise(_sorted_spans(F.concat("base", "terms"))).alias("spans"))


def sanitize(text: Column, spans: Column) -> Column:
    """The text with every span generalised to its kind, such as ``<email>``; words of kind ``term`` are removed.

    Of overlapping spans the first one counts.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))
        with_span = F.struct(span["end"].alias("at"), F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), label).alias("out"))
        return F.when(span["start"] < state["at"], state).otherwise(with_span)

    return F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
