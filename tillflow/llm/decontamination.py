"""Finding benchmark items inside documents by containment MinHash.

An item is short and a document may be long, so their overlap is compared with the item alone:
its containment is the share of its word shingles that the document holds. Items are split by
size. Small ones are searched by all their shingles, larger ones by the ``SKETCH`` smallest
shingle hashes. These are a random sample of the item, so the share of them found in a
document estimates the containment. Candidates are then verified with all shingles.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import stored

WORDS = 5
THRESHOLD = 0.8
SKETCH = 16


def shingles(text: Column, words: int = WORDS, shorter: Iterable[int] = ()) -> Column:
    """Hashes of a text's runs of ``words`` words, in lower case; a shorter text is one run.

    The runs of each length in ``shorter`` are added. Null and blank texts have none.
    """

    def of_length(codes: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(codes) - n)
        return F.when(F.size(codes) >= n, F.transform(starts, lambda i: F.xxhash64(*(codes[i + k] for k in range(n)))))

    def runs(codes: Column) -> Column:
        found = F.coalesce(of_length(codes, words), F.array(F.xxhash64(codes)))
        more = [F.coalesce(of_length(codes, n), F.array().cast("array<bigint>")) for n in shorter]
        return F.concat(found, *more) if more else found

    clean = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " "))
    codes = F.transform(F.split(clean, " "), lambda word: F.xxhash64(word))
    # The one-element array binds the codes to a name, so that they are computed once.
    found = F.transform(F.array(codes), runs)[0]
    return F.when(clean == "", F.array().cast("array<bigint>")).otherwise(found)


def contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``threshold``.

    Columns: the two ids and ``containment``. Items without words match nothing; an item of
    fewer than five words is one run, found wherever a document has these words in a row. Repeated rows
    give one pair. Rows without an id are left out, and other columns are ignored.
    """
    grams = F.array_distinct(shingles(F.col(text_col)))
    length = F.size(F.split(F.trim(F.regexp_replace(F.col(text_col), r"\s+", " ")), " "))
    known = stored(
        items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), length.alias("words"), grams.alias("grams")).where(F.size("grams") > 0), "items"
    )
    # At most four lengths; documents are searched for runs of those lengths too.
    shorter = sorted(r["words"] for r in known.where(F.col("words") < WORDS).select("words").distinct().collect())
    # Small and large items: all shingles, or the smallest hashes as a sketch.
    sketch = F.when(F.size("grams") <= SKETCH, F.col("grams")).otherwise(F.slice(F.array_sort("grams"), 1, SKETCH))
    needed = F.ceil(F.size("sketch") * threshold / 2)
    probes = stored(known.select("item", sketch.alias("sketch")).select("item", needed.alias("needed"), F.explode("sketch").alias("gram")), "probes")

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    candidates = (
        texts.select("doc", F.explode(shingles(F.col("body"), shorter=shorter)).alias("gram"))
        .join(probes, "gram")
        .distinct()
        .groupBy("doc", "item")
        .agg(F.count("*").alias("hits"), F.max("needed").alias("needed"))
        .where("hits >= needed")
        .select("doc", "item")
    )
    # Written first, so that the planner knows their size and broadcasts only small ones.
    pairs = stored(candidates, "candidates")
    share = F.size(F.array_intersect("grams", shingles(F.col("body"), shorter=shorter))) / F.size("grams")
    return (
        texts.join(pairs, "doc")
        .join(known, "item")
        .select("doc", "item", share.alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("containment").alias("containment"))
    )
