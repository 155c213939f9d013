"""Operators on texts against plain Python over small corpora."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import chunk_dedup, disclosure, jaccard_links, line_templates, retrieval_packing, source_mixing, token_files, toxicity
from basketry.llm.tokens import encoder
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(corpus, size, percent):
    rows = {r.doc_id: shingles(r.text, size) for r in corpus.collect()}
    smallest = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows.items():
            for b, y in rows.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and smallest[a] > smallest[b]:
                    smallest[a], changed = smallest[b], True
    found = jaccard_links.linked_documents(corpus, size, percent / 100).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), smallest[i]) for i, s in rows.items()}


def test_blocks_of_a_large_group_give_the_same_groups(spark, monkeypatch):
    text = sentence(random.Random(1), 60)
    docs = spark.createDataFrame([(i, f"{text} end{i}") for i in range(40)], "doc_id long, text string")
    monkeypatch.setattr(jaccard_links, "BLOCK_SHINGLES", 300)
    assert {r.component_id for r in jaccard_links.linked_documents(docs, 3, 0.9).collect()} == {0}


def test_token_files_round_trip(spark, corpus, tokenizer, tmp_path):
    token_files.write_token_files(corpus, str(tmp_path / "files"), tokenizer)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    library = encoder(tokenizer).tokenizer
    expected = [(r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in sorted(corpus.collect(), key=lambda r: (r.doc_id, r.text or ""))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected
    assert [r.start for r in found] == [0, *np.cumsum([len(ids) for _, ids in expected])[:-1].tolist()]


def test_ranks_of_every_width_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), len(ranks)) == ranks).all()


def test_packing_covers_every_token_once(corpus, tokenizer):
    library, texts = encoder(tokenizer).tokenizer, {r.doc_id: r.text for r in corpus.distinct().collect()}
    pieces = retrieval_packing.pack_documents(corpus.distinct(), tokenizer, width=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == texts.keys()
    for doc_id, own in by_doc.items():
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 256 or at & (at - 1) == 0


def test_mix_reaches_targets_to_the_word(corpus):
    rows = source_mixing.mix_sources(corpus).collect()
    sources = defaultdict(list)
    for r in rows:
        sources[r.source].append(r)
        assert 0 <= r.taken <= 3 * r.size
    total, weights = sum(r.size for r in rows), {s: 1 + i % 3 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    size = {s: sum(r.size for r in own) for s, own in sources.items()}
    low, high = 0.0, 1e9
    for _ in range(200):  # the water level at which all targets add up
        level = (low + high) / 2
        low, high = (level, high) if sum(min(3 * size[s], level * weights[s]) for s in size) < total else (low, level)
    for s, own in sources.items():
        assert own[0].target == pytest.approx(min(3 * size[s], high * weights[s]), rel=1e-6)
        assert 0 <= own[0].target - sum(r.taken for r in own) < 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mixing.mix_sources(corpus.repartition(7)).collect()), key=str)


def test_mix_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BUCKET_ROWS", 5)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.when(F.col("id") < 250, "x").otherwise("y").alias("source"))
    rows = source_mixing.mix_sources(docs).collect()
    assert sum(r.taken for r in rows if r.source == "y") == 450 and sum(r.taken for r in rows if r.source == "x") == 450


def test_pattern_spans(spark):
    # Made-up contact data.
    text = "ä a.b+c@x-y.example.com, 1.2.3.4.5.6.7.8 and 999.1.1.1; 4111 1111 1111 1111 or 4111111111111112 call +49 (30) 123-4567."
    spans = spark.createDataFrame([(text,), ("",)], "text string").select(disclosure.span_text(disclosure.pattern_spans(F.col("text"))).alias("s")).collect()
    found = [(k, text[int(a) : int(b)]) for k, a, b in (x.split(":") for x in spans[0].s.split(","))]
    assert found == [("email", "a.b+c@x-y.example.com"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert spans[1].s == ""


def test_words_that_give_an_entity_away_are_found_and_removed(spark):
    # Made-up contact data: one address always stands beside the same rare name.
    rows = [(i, f"please write to Zebulon via zed@mail.example.com about item {i} soon") for i in range(5)] + [(i, f"please write about item {i} to the office soon") for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    terms = {(r.doc_id, s.value) for r in found.collect() for s in r.spans if s.kind == "term"}
    assert {(i, "zebulon") for i in range(5)} <= terms and not {t for t in terms if t[1] in ("please", "write", "about", "soon", "item")}
    clean = docs.join(found, "doc_id").select(disclosure.sanitize(F.col("text"), F.col("spans")).alias("t")).where("t like '%<email>%'").collect()
    assert len(clean) == 5 and not any("Zebulon" in r.t or "zed@" in r.t for r in clean)


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    # Made-up contact data: the name is at the edges of texts, far from the address, and in a text without it.
    filler = "some words that every text of this small corpus has " * 3
    rows = [(i, f"Zebulon {filler} zed@mail.example.com") for i in range(5)] + [(5, f"{filler} Zebulon")] + [(i, filler) for i in range(6, 400)]
    found = {r.doc_id: [(s.start, s.end, s.value) for s in r.spans if s.kind == "term"] for r in disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == [(0, 7, "zebulon")] for i in range(5)) and not any(found[i] for i in range(6, 400))
    assert found[5] == [(len(filler) + 1, len(filler) + 8, "zebulon")]


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(3)
    own = [sentence(rng, 30) for _ in range(40)]
    rows = [(i, f"{own[i]}\nPage {i} of 99 printed by the example press\n{own[i][::-1]}") for i in range(20)]
    rows += [(100 + i, own[30]) for i in range(15)] + [(200, None), (201, ""), (202, own[31])]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].text == f"{own[i]}\n{own[i][::-1]}" and found[i].dropped_lines == [1] for i in range(20))
    assert all(found[i].text == text and found[i].dropped_lines == [] for i, text in rows[20:])


def test_templates_generalise_a_varying_place():
    lines = np.array([[5, 6, 7, 8, 9, 10, 1], [5, 6, 7, 8, 11, 10, 1], [5, 6, 7, 20, 21, 22, 1]], np.uint32)
    assert merge_counts(lines) == [5, 5, 1]


def test_sentences_with_a_common_opening_form_no_template(spark):
    # Made-up sentences; chained one by one they would make every free place variable.
    endings = ["cold grey morning", "cold grey evening", "cold wet evening", "dark long night", "gift from grandmother"]
    rows = [(i, f"It was a {ending}") for i, ending in enumerate(endings)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), least_documents=2, most_share=1.0).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows)


def merge_counts(lines: np.ndarray) -> list[int]:
    member = line_templates.merge_templates(lines, 0.7)
    return np.bincount(member, [3, 2, 1])[member].astype(int).tolist()


def test_paragraphs_with_a_common_opening_stay(spark):
    rng = random.Random(6)
    opening = sentence(rng, 16)
    rows = [(i, f"{opening} {sentence(rng, 100)}\n{sentence(rng, 150)}") for i in range(12)]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == dict(rows)


def test_large_leaves_are_split_without_losing_a_template(spark, monkeypatch):
    # Made-up log lines: one leaf with two templates that vary in different places, among unique lines.
    rng = random.Random(7)
    lines = [f"2024-01-01 10:00 INFO {sentence(rng, 1)} opened the front door again" for _ in range(12)] + [f"2024-01-01 10:00 INFO worker closed its {sentence(rng, 1)} door now" for _ in range(12)]
    lines += [f"2024-01-01 10:00 INFO {sentence(rng, 6)}" for _ in range(40)]
    rows = [(i, f"{sentence(rng, 40)}\n{line}") for i, line in enumerate(lines)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()}
    monkeypatch.setattr(line_templates, "GROUP_LINES", 14)
    split = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()}
    assert split == whole and all(whole[i] == [1] for i in range(24)) and not any(whole[i] for i in range(24, 64))


def test_short_pages_lose_a_long_header_and_near_copies_stay(spark):
    rng = random.Random(9)
    header, text = sentence(rng, 30), sentence(rng, 200).split()
    rows = [(i, f"{header}\n{sentence(rng, 20)}") for i in range(20)]
    copies = [(100 + i, "\n".join([" ".join(text[:100]), " ".join(text[100:]), f"copy {sentence(rng, 1)}"])) for i in range(12)]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows + copies, "doc_id long, text string")).collect()}
    assert all(found[i] == page.split("\n")[1] for i, page in rows) and all(found[i] == page for i, page in copies)


def test_shared_passages_survive_shifts(spark):
    rng = random.Random(8)
    passage = sentence(rng, 80)
    rows = [(i, f"{sentence(rng, 10 + i)} {passage} {sentence(rng, 20)}" if i % 3 == 0 else sentence(rng, 120)) for i in range(30)]
    found = chunk_dedup.shared_passages(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(3, 30, 3)) and {r.first_doc_id for r in found} == {0}
    texts = dict(rows)
    assert all(texts[r.doc_id].encode()[r.start : r.start + r.size].decode() in passage for r in found)


def test_toxicity_on_held_out_texts(spark):
    # "zork" and "blarg" stand for abuse in these made-up texts.
    rng, rows, labels = random.Random(4), [], []
    for i in range(1200):
        words, toxic = sentence(rng, 30).split(), i % 8 == 0
        if toxic:
            words[5], words[9] = "Zork,", "blarg"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    seen = toxicity.in_training_folds(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs.where(seen), known.where(seen))
    held = toxicity.score_toxicity(docs.where(~seen), model).join(known, "doc_id").collect()
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in held]) > 0.97
    assert 0 <= model.score(pa.array([None, ""]))[0] < 0.5


def test_every_operator_takes_odd_rows_and_empty_tables(spark, corpus, no_rows, tokenizer, tmp_path):
    model = toxicity.fit_toxicity(corpus, spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int"))
    for n, docs in enumerate((corpus, no_rows)):
        rows = docs.count()
        assert toxicity.score_toxicity(docs, model).count() == rows
        assert line_templates.drop_recurring_lines(docs).count() == rows
        assert source_mixing.mix_sources(docs).count() == rows
        assert disclosure.find_disclosures(docs).count() == rows
        assert jaccard_links.linked_documents(docs).count() == rows
        assert chunk_dedup.shared_passages(docs).count() <= rows * 9
        assert source_mixing.mixed_documents(docs).columns == docs.columns
        assert (retrieval_packing.pack_documents(docs, tokenizer).count() > 0) == (rows > 0)
        token_files.write_token_files(docs, str(tmp_path / str(n)), tokenizer)
        assert token_files.read_token_files(spark, str(tmp_path / str(n))).count() == rows
