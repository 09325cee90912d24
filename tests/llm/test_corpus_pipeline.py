"""Every stage of the corpus pipeline on rows that repeat or share an id. All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_documents import TOKENIZERS, words

SCHEMA = "doc_id long, text string, lang string"
ONE, TWO, THREE, ITEM = (" ".join(words(60, seed)) for seed in (21, 22, 23, 24))
NEAR = f"{ONE} more"


def kept(stage, spark, rows, folder="") -> list[tuple]:
    found = stage(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), str(folder))
    assert found.columns == ["doc_id", "text", "lang"]
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, ONE, "en"), (1, ONE, "en"), (2, TWO, "en"), (3, TWO, "en"), (2, THREE, "en"), (None, THREE, "en"), (None, None, "en"), (None, "", "en")]
    got = kept(corpus_pipeline.drop_exact_copies, spark, rows)
    assert [(i, t or "") for i, t in got] == [(1, ONE), (2, THREE), (3, TWO), (None, "")]


def test_one_row_of_each_near_copy_stays(spark):
    rows = [(1, ONE, "en"), (1, ONE, "en"), (2, NEAR, "en"), (2, TWO, "en"), (None, NEAR, "en"), (4, THREE, "en"), (4, f"{THREE} more", "en")]
    got = kept(corpus_pipeline.drop_near_copies, spark, rows)
    assert got[:2] == [(1, ONE), (2, TWO)] and [i for i, _ in got[2:]] == [4]


def test_only_rows_with_a_leak_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{ONE} {ITEM}", "en"), (1, TWO, "en"), (2, THREE, "en"), (2, THREE, "en"), (None, ITEM, "en")]
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, rows, tmp_path) == [(1, TWO), (2, THREE), (2, THREE)]


def test_quality_keeps_repeated_rows(spark, tmp_path):
    rows = [(i, " ".join(w + "###" * (i % 2) for w in words(30, i)), "en") for i in range(200)]
    spark.createDataFrame([(i, 1 - i % 2) for i, *_ in rows], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = kept(corpus_pipeline.keep_good_texts, spark, rows + rows, tmp_path)
    assert Counter(got) == {(i, t): 2 for i, t, _ in rows if i % 2 == 0}


@pytest.mark.skipif(not TOKENIZERS, reason="needs tokenizer files")
def test_packing_takes_every_row(spark):
    rows = [(1, ONE, "en"), (1, ONE, "en"), (1, TWO, "en"), (2, None, "en")]
    pieces = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(p["doc_id"] for p in pieces if p["start"] == 0) == {1: 3, 2: 1}
