"""How corpus filters interact: what each removes, given those that ran before it.

Every text gets one bit for each filter that it fails. All orders of the filters then follow from
counts per part and set of bits, so no text is looked at again, however many orders there are.
"""

from __future__ import annotations

import hashlib
from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.common import stored
from tillflow.llm.term_matrix import row_totals

#: A: too short, B: too repetitive, C: too many capitals, D: holds signs of markup or code, E: copy of a text with a smaller id.
BITS = {1: "A", 2: "B", 4: "C", 8: "D", 16: "E"}
CAPITALS, SIGNS, TRAILING = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|", bytes(range(0x80, 0xC0))


def _shouts(text: bytes) -> bool:
    """Whether more than 2% of the characters are capitals from A to Z."""
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return 100 * capitals > 2 * len(text.translate(None, TRAILING))


def _has_signs(text: bytes) -> bool:
    return len(text.translate(None, SIGNS)) < len(text)


MEASURES = {
    "_c": (T.BooleanType(), _shouts),
    "_d": (T.BooleanType(), _has_signs),
    "_digest": (T.BinaryType(), lambda text: hashlib.sha256(text).digest()),
}


def filter_bits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The id, ``part`` and ``bits`` of every text: the sum of the ``BITS`` of the filters that it fails.

    Null texts count as empty, null parts as "". A text without an id is no copy and makes none.
    Repeated rows with one id aren't copies of each other.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(part_col), F.lit("")).alias("_part"), F.col(text_col).alias("_text"))
    texts = stored(row_totals(rows, ["_id", "_part"], "_text", MEASURES), "filter-rows")
    first = texts.where(F.col("_id").isNotNull()).groupBy("_digest").agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    fails = (
        F.col("n_words") < 200,
        100 * F.col("n_distinct") < 50 * F.col("n_words"),
        F.col("_c"),
        F.col("_d"),
        F.col("_first").isNull() & F.col("_id").isNotNull(),
    )
    bits = sum((F.when(f, bit).otherwise(0) for bit, f in zip(BITS, fails, strict=True)), F.lit(0))
    # Joined on the id too, so that no large group of copies meets in one task.
    return texts.join(first, ["_digest", "_id"], "left").select(F.col("_id").alias(id_col), F.col("_part").alias("part"), bits.alias("bits"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """Every part, order of the filters and step, from ``part``, ``bits`` and the numbers of texts ``n``, ``good`` and ``toxic``.

    A step depends only on its filter and the set of those before it. So the 80 such pairs are summed
    up for each part, and the 600 steps of all orders look theirs up.
    """
    sets = [(sum(before), own) for own in BITS for k in range(5) for before in combinations([b for b in BITS if b != own], k)]
    orders = [("".join(BITS[b] for b in o), s + 1, sum(o[:s]), o[s]) for o in permutations(BITS) for s in range(5)]
    spark = counts.sparkSession
    own, before, bits = F.col("own"), F.col("before"), F.col("bits")
    passed, fails = bits.bitwiseAND(before) == 0, bits.bitwiseAND(own) != 0

    def texts(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    pairs = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(own_bit).alias("own"), F.lit(factorial(b.bit_count()) * factorial(4 - b.bit_count())).alias("orders")) for b, own_bit in sets])
    steps = (
        counts.withColumn("_pair", F.explode(pairs))
        .select("part", "bits", "n", "good", "toxic", "_pair.*")
        .groupBy("part", "before", "own", "orders")
        .agg(
            texts(passed & ~fails).alias("kept"),
            texts(passed & fails).alias("removed"),
            texts(~passed & fails).alias("redundant"),
            texts(bits == own).alias("unique_fails"),
            texts(passed & fails, "good").alias("good_lost"),
            texts(passed & fails, "toxic").alias("toxic_lost"),
        )
    )
    shapley = steps.groupBy("part", "own").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    order = spark.createDataFrame(orders, "filter_order string, step int, before int, own int")
    return (
        steps.join(shapley, ["part", "own"])
        .join(F.broadcast(order), ["before", "own"])  # 600 rows
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What each of the five filters does in every order, for each part of the corpus.

    ``kept``, ``removed``, ``redundant`` (failing, but removed before), ``unique_fails`` (failing
    nothing else), ``good_lost`` and ``toxic_lost`` (removed texts with such a label) and ``shapley``
    (removed by the filter, over all orders). Texts without a label are neither good nor toxic; of
    several labels one is enough. An empty table gives no rows.
    """
    marks = labels.groupBy(id_col).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (
        filter_bits(docs, id_col, text_col, part_col)
        .join(marks, id_col, "left")
        .groupBy("part", "bits")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("good", "toxic")])
    )
    return filter_orders(counts)
