"""The document operators on small rows, against brute force, round trips and held-out rows.

All texts here, licence notices and pages included, are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import decontamination, exact_dedup, html_text, language_id, license_scan, near_dedup, packing, quality, sharding, token_counts
from tillflow.llm.common import stored
from tillflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, score string, _rows int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def words(n: int, seed: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and blank texts, copies, repeated rows, near copies, a very long text, clashing columns."""
    base = words(80, 1)
    near = [*base[:40], "changed", *base[41:]]
    texts = [None, "", "  ", "one two", "One two", "one two", " ".join(base), " ".join(near), " ".join(words(80, 2)), " ".join(words(9_000, 3)), "a\nb <|endoftext|> c d\x1ce"]
    rows = [(i, t, "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_equal_brute_force(docs, none):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, text in rows:
        groups[text].append(i)
    got = exact_dedup.exact_groups(docs).collect()
    expected = sorted((i, max(groups[t]), len(groups[t])) for i, t in rows)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == expected
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact_dedup.exact_groups(none).count() == 0


def test_exact_groups_split_large_buckets_again(docs, monkeypatch):
    whole = sorted(map(tuple, exact_dedup.exact_groups(docs).select("doc_id", "keep_id", "group_size").collect()))
    monkeypatch.setattr(exact_dedup, "BUCKET_BYTES", 40)
    assert sorted(map(tuple, exact_dedup.exact_groups(docs).select("doc_id", "keep_id", "group_size").collect())) == whole


def test_open_addressing_compares_whole_texts():
    table = exact_dedup.TextTable()
    texts = [f"text {i}" for i in range(3_000)]
    assert [table.find(t) for t in texts + texts] == [*range(3_000), *range(3_000)]


def test_near_duplicates_equal_brute_force(spark, docs, none):
    # A crowd of copies of one text, each changed in 0 to 8 places.
    rng, base = random.Random(4), words(120, 5)
    crowd = []
    for i in range(100, 180):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(["red", "green", "blue", f"own{i}"])
        crowd.append((i, " ".join(copy), "own", 0))
    table = docs.union(spark.createDataFrame(crowd, SCHEMA))
    shingles = {}
    for r in table.collect():
        found = (r["text"] or "").lower().split()
        shingles[r["doc_id"]] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    label = {i: i for i in shingles}
    for a in sorted(shingles):
        for b in sorted(shingles):
            if a < b and shingles[a] and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    label[1] = 0  # null counts as empty, and identical texts are one class
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(table).collect()}
    assert got == label
    assert near_dedup.near_duplicate_classes(none).count() == 0


def test_members_of_a_large_class_are_not_joined_with_each_other(spark):
    crowd = spark.range(1, 60_001).select("id", F.lit("one two three four five six seven eight nine ten").alias("text"), F.lit(1).cast("long").alias("component"))
    outsider = spark.createDataFrame([(0, "one two three four five six seven eight nine ten", 0)], crowd.schema)
    began = time.time()
    pairs = near_dedup._prefix_pairs(crowd.union(outsider), 0.8)
    assert pairs.agg(F.count("*"), F.min("b"), F.max("b")).first() == (60_000, 0, 0)
    assert time.time() - began < 60


def test_dart_signatures_estimate_weighted_similarity():
    a, b = np.arange(60, dtype=np.uint64), np.arange(20, 80, dtype=np.uint64)
    wa, wb = np.linspace(0.3, 3, 60), np.linspace(2, 0.5, 60)
    signature = near_dedup.dart_signatures(near_dedup.mix(np.concatenate([a, b])), np.repeat([0, 1], 60), np.concatenate([wa, wb]), 2, 4_000)
    x, y = dict(zip(a.tolist(), wa)), dict(zip(b.tolist(), wb))
    both = set(x) | set(y)
    truth = sum(min(x.get(k, 0), y.get(k, 0)) for k in both) / sum(max(x.get(k, 0), y.get(k, 0)) for k in both)
    assert abs((signature[0] == signature[1]).mean() - truth) < 0.04


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_leaks_are_found_whole_and_in_part(spark, docs, none):
    item = words(40, 7)
    long = words(3_000, 8)
    texts = [(1, " ".join([*long[:900], *item, *long[900:]])), (2, " ".join([*long, *item[:36]])), (3, " ".join([*long, *item[:20]])), (4, None), (5, "")]
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, ""), (3, None)], "item_id long, text string")
    table = spark.createDataFrame(texts, "doc_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.contaminated(table, items).collect()}
    assert set(got) == {(1, 1), (2, 1)} and got[1, 1] == 1.0 and got[2, 1] == 32 / 36
    assert decontamination.contaminated(docs, items).count() == decontamination.contaminated(none, items).count() == 0


def test_shards_grow_consistently_and_slots_have_no_gaps(spark, docs, none):
    keys = spark.range(3_000).withColumnRenamed("id", "doc_id").withColumn("slot", F.lit("old"))
    rows = sharding.shard_rows(keys, "doc_id", 16).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 260
    assert sharding.shard_rows(docs, "doc_id", 4).count() == docs.count() and sharding.shard_rows(none, "doc_id", 4).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packing_puts_every_id_in_one_piece(docs, none):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    limits = packing.Limits(tokens=128, segments=4, loss_tokens=100)
    pieces = packing.pack(docs.withColumn("prompt", F.lit("say it")), path, limits, prompt_col="prompt").collect()
    places = defaultdict(list)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for found in places.values():
        ends = [0]
        for offset, length in sorted(found):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 128 and len(found) <= 4
    whole = packing.pack(docs.where("doc_id != 3"), path).collect()
    assert packing.pack(none, path).count() == 0
    tokenizer = Tokenizer.from_file(path)
    for r in docs.where("doc_id != 3").collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((p for p in whole if p["doc_id"] == r["doc_id"]), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids) == own[0]["doc_tokens"]
        assert all(zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in own)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packing_takes_a_million_spaces_or_line_breaks(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    texts = [f"one{space * 1_000_000}two" for space in " \n"]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    for i, text in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        own = [p for p in pieces if p["doc_id"] == i]
        assert sum(p["length"] for p in own) == len(ids)
        assert all(zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"] for p in own)


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_token_counts_equal_the_tokenizers(docs, none):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    for r in token_counts.with_token_count(docs, path).collect():
        assert r["n_tokens"] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)
    assert token_counts.with_token_count(none, path).count() == 0


def test_quality_on_held_out_texts(spark, docs, none):
    rows = [(i, " ".join(w + "###" * (i % 2) for w in words(30, i)), 1 - i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(table.where("doc_id < 150"))
    got = quality.with_quality_score(table.where("doc_id >= 150"), model).collect()
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in got)
    assert all(0 <= r["score"] <= 1 for r in quality.with_quality_score(docs, model).collect())
    empty = quality.fit_quality(table.limit(0))
    assert quality.with_quality_score(none, empty).count() == 0


def test_languages_of_switching_text(spark, docs, none):
    rows = [(i, " ".join(words(60, i, "aeioul" if i % 2 else "krzstwy")), "x" if i % 2 else "y") for i in range(80)]
    table = spark.createDataFrame([*rows, (90, None, "x"), (91, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(table)
    mixed = " ".join([*words(30, 901, "aeioul"), *words(20, 902, "krzstwy")])
    found = language_id.with_language(spark.createDataFrame([(mixed,), ("12 !",), (None,), ("½ ²",)], "text string"), model).collect()
    assert found[0]["language"]["lang"] == "x" and found[0]["language"]["span_langs"] == ["x", "y"]
    assert abs(found[0]["language"]["span_starts"][1] - 30) <= 1
    assert [r["language"]["lang"] for r in found[1:]] == ["und", "und", "und"]
    assert language_id.with_language(docs, model).count() == docs.count() and language_id.with_language(none, model).count() == 0


def test_passages_without_spaces_count_whole():
    texts = [(" ".join(words(60, i, "aeioul" if i % 2 else "krzstwy")), "x" if i % 2 else "y") for i in range(80)]
    scores = language_id.WordScores(language_id.train(texts))
    passage = "".join(words(12, 903, "krzstwy")) + "".join(words(400, 904, "aeioul"))
    assert language_id._label([passage], scores)[0][0] == "x"


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    emit, moves, first = rng.random((5, 2)) + 0.1, rng.random((2, 2)) + 0.1, np.array([True, False, False, True, False])
    truth = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        weight = np.prod([emit[t, s] * (1 if first[t] else moves[path[t - 1], s]) for t, s in enumerate(path)])
        for t, s in enumerate(path):
            truth[t, s] += weight
    forward, backward = language_id.forward_backward(emit, first, moves)
    found = forward * backward
    assert np.allclose(found / found.sum(axis=1, keepdims=True), truth / truth.sum(axis=1, keepdims=True))


def test_short_items_are_found_inside_documents(spark):
    long = words(500, 9)
    texts = [(1, " ".join([*long, "Seven  blue", "whales", *long])), (2, "seven blue"), (3, " ".join([*long, "seven whales blue"])), (4, "seven blue whales")]
    items = spark.createDataFrame([(1, "seven blue whales"), (2, "whales blue"), (3, " ")], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1.0), (3, 2, 1.0), (4, 1, 1.0)]


def test_licence_notices(spark, docs, none):
    texts = [(1, "some plain words here\nReleased under the MIT License.\nmore"), (2, "Licensed under the Apache License, Version 2.0."), (3, " ".join(words(200, 5))), (4, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["paragraph"], r["family"], r["confirmed"]) for r in sorted(got)] == [(1, 1, "mit", True), (2, 0, "apache", True)]
    assert license_scan.scan_licenses(none).count() == 0


def test_main_text_of_pages(spark, none):
    page = """<html><body><header class="site"><h1>Site</h1></header><div id="wrap"><div class="menu"><ul><li>A<li>B</ul></div>
    <div class="x"><h1>Title &amp; more</h1><div class="c"><p>First long paragraph, with commas, and words. And more.<p>Short.<div class="ad">Buy!</div>
    <ul><li>One thing<li>Another</ul><p>Last&nbsp;words <b>bo</b>ld<br>line.</p></div></div><section id="comments"><p>I think, that this, is long.</p></section></div></body></html>"""
    expected = "Title & more\n\nFirst long paragraph, with commas, and words. And more.\n\nShort.\n\nOne thing\n\nAnother\n\nLast words bold line."
    rows = spark.createDataFrame([(page,), (None,), ("",), ("a < b",)], "html string")
    assert [r["text"] for r in html_text.with_main_text(rows).collect()] == [expected, "", "", "a < b"]
    assert html_text.with_main_text(none, html_col="text").count() == 0


PROSE = "".join(f"<p>Paragraph {i}, which is long enough, and has commas; it goes on, and on.</p>" for i in range(6))


def paragraphs(page: str) -> list[str]:
    return html_text.main_text(page).split("\n\n")


@pytest.mark.parametrize("name", ["post-comments", "article-comments", "page-footer", "entry-related", "main-menu", "ad-slot"])
def test_side_elements_inside_an_article_go(name):
    found = paragraphs(f'<body><article><h1>Title</h1>{PROSE}<div class="{name}"><p>Not the article, though it has text.</p></div></article></body>')
    assert found[0] == "Title" and len(found) == 7


@pytest.mark.parametrize("name", ["entry-header", "has-sidebar", "page-with-sidebar", "post-content"])
def test_content_with_a_similar_name_stays(name):
    assert len(paragraphs(f'<body><article><div class="{name}"><h1>Title</h1><p>Lead.</p></div>{PROSE}</article></body>')) == 8


def test_formulas_stay_in_their_paragraph():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert "So x=2 holds." in paragraphs(f"<body><article><h1>T</h1>{PROSE}<p>So {formula} holds.</p></article></body>")


def test_path_ratios_choose_the_article(monkeypatch):
    # No element has a telling name: only the ratios tell the links and the small print from the article.
    links = "".join(f'<li><a href="/{i}">Place {i}</a></li>' for i in range(12))
    page = f'<body><div><ul>{links}</ul></div><div><h1>Title</h1>{PROSE}</div><div><span>All rights reserved</span></div></body>'
    # A page whose frame is called a sidebar layout, and is a form too.
    framed = f'<body><form><div class="sidebar left"><h1>Title</h1>{PROSE}<div class="sidebar"><p>Other news.</p></div></div></form></body>'
    assert paragraphs(page) == paragraphs(framed) and len(paragraphs(page)) == 7
    monkeypatch.setattr(html_text, "path_scores", lambda blocks: np.ones(len(blocks)))
    assert len(paragraphs(page)) > 7


def test_deep_nesting_takes_little_memory():
    tracemalloc.start()
    for page in ("<div>" * 50_000 + "x", "<div>x" * 50_000, "<div>" * 50_000 + "</p>" * 50_000):
        html_text.main_text(page)
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_broken_markup_takes_time_in_proportion():
    began = time.time()
    for odd in ('<a"' * 100_000, "<a" * 100_000 + ">", "<p>x" * 20_000, "<div>" * 2_000 + "x"):
        html_text.main_text(odd)
    assert time.time() - began < 60


def test_stored_texts_are_packed_tightly(spark):
    texts = stored(spark.createDataFrame([(1, "a text")], "doc_id bigint, text string"), "t-packed")
    assert [tuple(r) for r in texts.collect()] == [(1, "a text")]
    assert all(name.endswith(".zstd.parquet") for name in texts.inputFiles())
