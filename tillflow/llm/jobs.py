"""Jobs over a folder of document tables, one for each operator of this package.

Every job reads its whole table. Tokenizer files are found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe_lexicon, decontamination, exact_dedup, filter_audit, html_text, language_id, license_scan, near_dedup, packing, quality, sharding, token_counts
from tillflow.llm.common import held_out, ship_package
from tillflow.sources.tables import read_table

SHARDS = 16
CONTEXT = 2048
#: Score from which a document counts as good; low, because a wrongly dropped text is lost for good.
GOOD = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, name)


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into training sequences of 2,048 tokens."""
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json"), packing.Limits(tokens=CONTEXT, loss_tokens=CONTEXT))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder, packed."""
    return packed(_table(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 2,048 tokens."""
    docs = _table(spark, folder).select("doc_id", "text")
    return token_counts.with_token_count(docs, _tokenizer("word_bpe_49k.json")).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT).alias("over_limit"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 16 by its id, its slot there, and its shard were there 17."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.shard_rows(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts and the document that stays for it."""
    return exact_dedup.exact_groups(_table(spark, folder))


def training_labels(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """At most ``quality.SAMPLE`` labelled texts, without the fifth of all documents that is held out.

    The ids are chosen from the labels alone, by a hash, before any text is read. So no text is
    shuffled, and the few chosen ids are broadcast to where the texts lie.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.SAMPLE)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from 0 to 1, learnt from the labelled ones."""
    docs = _table(spark, folder)
    model = quality.fit_quality(training_labels(spark, folder, docs))
    return quality.with_quality_score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_dedup.near_duplicate_classes(_table(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.contaminated(_table(spark, folder), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_scan.scan_licenses(_table(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learnt from the documents that aren't held out."""
    docs = _table(spark, folder).select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return language_id.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text they decode to."""
    file = _tokenizer("word_bpe_49k.json")
    encoded = bpe_lexicon.with_token_ids(_table(spark, folder).select("doc_id", "text"), file)
    return bpe_lexicon.with_decoded_text(encoded, file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each corpus filter removes from every source's documents, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, folder), read_table(spark, folder, "labels"))
