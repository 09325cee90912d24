"""The quality classifier on the given tables: which texts it learns from, and how it ranks the others."""

from __future__ import annotations

import zlib

from tillflow.llm import jobs, quality
from tillflow.sources.tables import read_table


def test_training_texts_are_bounded_labelled_and_not_held_out(spark, small, monkeypatch):
    docs = read_table(spark, small, "documents")
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, small, "labels").collect()}
    usable = {i for i in labels if zlib.crc32(str(i).encode()) % 5}
    rows = jobs.training_labels(spark, small, docs).collect()
    assert {r["doc_id"] for r in rows} == usable and all(r["label"] == labels[r["doc_id"]] for r in rows)
    monkeypatch.setattr(quality, "SAMPLE", 50)
    assert jobs.training_labels(spark, small, docs).count() == 50


def test_held_out_documents_are_ranked_by_their_labels(spark, small):
    labels = {r["doc_id"]: r["quality"] for r in read_table(spark, small, "labels").collect()}
    scores = [(r["score"], labels[r["doc_id"]]) for r in jobs.document_quality(spark, small).where("held_out").collect() if r["doc_id"] in labels]
    good, bad = ([s for s, label in scores if label == x] for x in (1, 0))
    assert len(good) > 10 and len(bad) > 10
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)
