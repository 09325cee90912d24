"""The corpus pipeline: from raw documents to packed training sequences.

``run`` applies the stages to a folder's documents, each to all that the stage before kept.
Every stage's result is written to the cluster's shared folder, so a lost executor repeats at
most one stage. All stages but the last return the columns of the documents. They drop rows, not
ids: another text with the id of a dropped one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import decontamination, exact_dedup, jobs, near_dedup, quality
from tillflow.llm.common import ship_package, stored
from tillflow.sources.tables import read_table


#: Column that numbers the rows while a stage works.
ROW = "_document_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each, because ids may repeat; stored, so that the numbers stay the same."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The numbered rows but the dropped ones, without their numbers."""
    return rows.join(stored(dropped, "dropped"), ROW, "left_anti").drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, choice: Column) -> DataFrame:
    """One of the numbered rows for each ``group``: the one in the struct that ``choice`` picks."""
    members = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "members")
    chosen = members.groupBy("group").agg(choice[ROW].alias(ROW))
    return _without(rows, members.select(ROW).join(chosen, ROW, "left_anti"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    ship_package(spark)
    model = quality.fit_quality(jobs.training_labels(spark, sf_dir, docs))
    return quality.with_quality_score(docs, model, into="_score").where(F.col("_score") >= jobs.GOOD).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the largest id, of each group of identical texts."""
    ship_package(spark)
    rows = _numbered(docs)
    groups = exact_dedup.exact_groups(rows, id_col=ROW).select(ROW, F.col("keep_id").alias("group"))
    return _one_of_each(rows, groups, F.max(F.struct("doc_id", ROW)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each class of near duplicates. Rows without an id come last."""
    ship_package(spark)
    rows = _numbered(docs)
    classes = near_dedup.near_duplicate_classes(rows, id_col=ROW).select(ROW, F.col("class_id").alias("group"))
    return _one_of_each(rows, classes, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text holds no benchmark item."""
    rows = _numbered(docs)
    leaks = decontamination.contaminated(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW).select(ROW).distinct()
    return _without(rows, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' tokens in sequences of 2,048."""
    ship_package(spark)
    return jobs.packed(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
