"""Near duplicates by DartMinHash signatures.

Think of every shingle as a strip as wide as its weight, along an endless axis of ranks. Darts
are thrown at the strips by hashing, so the same shingle always gets the same darts. A dart
names a random coordinate of the signature, and a coordinate keeps its earliest dart
(Christiani, "DartMinHash: Fast Sketching for Weighted Sets"). Two texts agree in a coordinate
with a chance equal to their weighted Jaccard similarity. The cost is a few darts for each
coordinate instead of one hash for each shingle and coordinate.

Documents that agree in a whole band of coordinates are candidates; each is compared exactly,
by all its shingles, with its band's most central document, never with everyone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.common import BoundedCache, stored
from tillflow.llm.components import connected_components

WORDS = 5
THRESHOLD = 0.8
#: 24 bands of 5 coordinates find a pair with similarity 0.8 with a chance over 0.9999.
BANDS, ROWS = 24, 5
#: Members that are compared with one copy of their band's central document.
BLOCK = 500
#: Blocks to which the texts of one class that share a shingle are dealt.
DEALT = 64
#: Cumulative chances of 0, 1, 2, ... darts where one is expected.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod(np.maximum(1, np.arange(20))))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Numbers from 0 up to 1 from scrambled ones."""
    return (x >> np.uint64(11)).astype(np.float64) / 2.0**53


def word_code(word: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))


def shingle_codes(text: str, codes: dict[str, int], words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words, in lower case; a shorter text is one run."""
    found = text.lower().split()
    if not found:
        return np.array([], dtype=np.uint64)
    one = np.fromiter(map(codes.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(words, len(one))
    run = np.zeros(len(one) - size + 1, dtype=np.uint64)
    for k in range(size):
        run = mix(run + one[k : len(one) - size + 1 + k] + np.uint64(k + 1))
    return np.unique(run)


def dart_signatures(elements: np.ndarray, owner: np.ndarray, weight: np.ndarray, sets: int, coordinates: int) -> np.ndarray:
    """Signatures (sets x coordinates) of weighted sets; an empty set has zeros only.

    ``owner`` says to which set an element belongs. Strips wider than 1 are cut into strips
    of width 1, and the ranks into cells where one dart or less is expected.
    """
    layers = np.maximum(1, np.ceil(weight)).astype(np.int64)
    strip = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(strip)) - np.repeat(np.cumsum(layers) - layers, layers)
    key = mix(elements[strip] + layer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    width, owner = weight[strip] - layer, owner[strip]
    signature = np.zeros((sets, coordinates), dtype=np.uint64)
    low, high = 0.0, 0.25
    while len(key):
        cells = max(1, round(high - low))
        for cell in range(cells):
            cell_key = mix(key ^ mix(np.array([int((low + cell) * 8) + 1], dtype=np.uint64)))
            # A dart's chance in a cell of a smaller area: thrown as for area 1, kept by its rank.
            count = np.searchsorted(_POISSON, unit(cell_key), side="right")
            hit = np.repeat(np.arange(len(key)), count)
            nth = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
            dart = mix(cell_key[hit] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
            rank, at = unit(mix(dart + np.uint64(1))), unit(mix(dart + np.uint64(2)))
            keep = (at < width[hit]) & (rank < (high - low) / cells)
            dart, rank, row = dart[keep], rank[keep], owner[hit][keep]
            column = (dart % np.uint64(coordinates)).astype(np.int64)
            latest_first = np.argsort(-rank, kind="stable")
            earliest = np.zeros_like(signature)
            earliest[row[latest_first], column[latest_first]] = dart[latest_first] | np.uint64(1)
            signature = np.where(signature == 0, earliest, signature)
        open_sets = (signature == 0).any(axis=1)
        left = open_sets[owner]
        key, width, owner = key[left], width[left], owner[left]
        low, high = high, 2 * high
    return signature


def _bands(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of a signature; the band's number is part of it."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(ROWS):
        out = mix(out + parts[:, :, k])
    return out.view(np.int64)


def _sketches(docs: DataFrame, key: T.DataType) -> DataFrame:
    """``id``, ``digest`` of the text and ``bands`` (null without words)."""
    schema = T.StructType([T.StructField("id", key), T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = BoundedCache(word_code)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = [shingle_codes(text, codes) for text in batch.column(2).to_pylist()]
                owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                elements = np.concatenate(sets)
                bands = _bands(dart_signatures(elements, owner, np.ones(len(elements)), len(sets), BANDS * ROWS))
                lists = pa.array([b if len(s) else None for b, s in zip(bands, sets, strict=True)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=schema.names)

    return docs.mapInArrow(sketched, schema)


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts have an exact Jaccard similarity of ``threshold``.

    Pairs are grouped by ``b`` in blocks, so a document that thousands are compared with is
    sent once for each block and no task gets all of them.
    """
    key = texts.schema["id"].dataType
    blocks = pairs.groupBy("b").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = pairs.join(blocks, "b").select("b", F.pmod(F.xxhash64("a"), F.col("blocks")).alias("block"), F.col("a").alias("id"), F.lit(1).alias("member"))
    hubs = dealt.select("b", "block", F.col("b").alias("id"), F.lit(0).alias("member")).distinct()
    rows = dealt.union(hubs).join(texts, "id").select("b", "block", "member", "id", "text")
    schema = T.StructType([T.StructField("a", key), T.StructField("b", key)])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, hub, held = BoundedCache(word_code), np.array([], dtype=np.uint64), None
        for batch in batches:
            a, b = [], []
            for center, block, member, id_, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = shingle_codes(text, codes)
                if not member:
                    hub, held = own, (center, block)
                elif held == (center, block):
                    shared = len(np.intersect1d(own, hub, assume_unique=True))
                    if shared >= threshold * (len(own) + len(hub) - shared):
                        a.append(id_)
                        b.append(center)
            kind = batch.schema.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], names=["a", "b"])

    return rows.repartition("b", "block").sortWithinPartitions("b", "block", "member").mapInArrow(compared, schema)


def _prefix_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``a``, ``b`` of different ``component`` that can be similar, by prefix filtering.

    Each text's shingles are ordered from the rarest to the commonest. Two similar texts share
    one of their first shingles, because what comes after those is too little for
    ``threshold``. The texts of a component that share a shingle are dealt to blocks, and only
    blocks of different components are joined, so members of a large class never meet.
    """
    key = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("id", key), T.StructField("shingle", T.LongType()), T.StructField("size", T.LongType())])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = BoundedCache(word_code)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = [shingle_codes(text, codes) for text in batch.column(1).to_pylist()]
                size = np.array([len(s) for s in sets])
                row = pa.array(np.repeat(np.arange(len(sets)), size))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(row), pa.array(np.concatenate(sets).view(np.int64)), pa.array(np.repeat(size, size))], names=schema.names)

    shingles = stored(texts.select("id", "text").mapInArrow(listed, schema), "shingles")
    known = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("texts")), "shingle").where("texts > 1")
    # Shingles of one text only come first and pair it with nobody; they still use up places.
    shared = known.groupBy("id").agg(F.count("*").alias("shared"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("texts", "shingle")) + F.col("size") - F.col("shared")
    first = known.join(shared, "id").withColumn("place", place).where(F.col("place") <= F.col("size") - F.ceil(threshold * F.col("size") - 1e-9) + 1)
    placed = first.select("shingle", "id", "size", "place").join(texts.select("id", "component"), "id")
    one = stored(placed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(DEALT))), "prefixes")

    def possible(size: Column, rest: Column) -> Column:
        # From the first shingle that two texts share, they share at most what is left of either.
        most = F.least(rest, F.col("rest_b")) + 1
        return most >= threshold * (size + F.col("size_b") - most) - 1e-9

    # Blocks meet before texts do, with the best chance that any of their texts has.
    blocks = one.groupBy("shingle", "component", "block").agg(F.min("size").alias("size"), F.max(F.col("size") - F.col("place")).alias("rest"))
    other = blocks.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("component", "block", "size", "rest")))
    meet = blocks.join(other, "shingle").where((F.col("component") > F.col("component_b")) & possible(F.col("size"), F.col("rest")))
    left = meet.select("shingle", "component", "block", "component_b", "block_b").join(one, ["shingle", "component", "block"])
    left = left.select("shingle", "component_b", "block_b", F.col("id").alias("a"), F.col("size").alias("size_a"), (F.col("size") - F.col("place")).alias("rest_a"))
    right = one.select("shingle", F.col("component").alias("component_b"), F.col("block").alias("block_b"), F.col("id").alias("b"), F.col("size").alias("size_b"), (F.col("size") - F.col("place")).alias("rest_b"))
    found = left.join(right, ["shingle", "component_b", "block_b"]).where(possible(F.col("size_a"), F.col("rest_a")))
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document with its class: documents linked by similar texts.

    Texts are similar when at least ``threshold`` of their distinct five-word shingles are
    shared. Identical texts are always in one class; texts without words (null or blank)
    are similar to no other text. Rows with the same id count as one document, and a row without
    an id is in no class. Columns: the id, ``class_id`` (the smallest id of the class),
    ``links`` (other texts of the class that were found similar to this one).
    """
    key = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = stored(_sketches(rows.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), "text"), key), "sketches")
    firsts = sketches.groupBy("digest").agg(F.min("id").alias("first"))
    # From here on, one document stands for all with the same text.
    copies = stored(sketches.join(firsts, "digest").select("id", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")), "copies")
    members = copies.where("bands IS NOT NULL").select("id", F.explode("bands").alias("band")).distinct()
    crowded = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(crowded, "band"), "bands")
    # The document that shares the most bands with the most others is a band's centre.
    central = stored(shared.groupBy("id").agg(F.sum("size").alias("score")), "central")
    texts = stored(rows.join(central.select("id"), "id"), "texts")
    centres = shared.join(central, "id").groupBy("band").agg(F.max(F.struct("score", "id"))["id"].alias("b"))
    pairs = shared.join(centres, "band").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    links = stored(similar_pairs(pairs, texts, threshold), "similar")
    classes = stored(connected_components(links), "classes")

    # A band may still hold documents of several classes: compare those that may be similar.
    placed = shared.select("band", "id").join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ids = placed.join(mixed, "band", "left_semi").select("id", "component").distinct()
    open_texts = stored(texts.join(open_ids, "id"), "open")
    rest = _prefix_pairs(open_texts, threshold).join(pairs, ["a", "b"], "left_anti")
    more = stored(similar_pairs(rest, texts, threshold), "similar")
    if not more.isEmpty():
        links = links.union(more)
        classes = stored(connected_components(links), "classes")
    ends = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("links"))
    found = classes.join(ends, F.col("node") == F.col("a"), "left").select(F.col("node").alias("first"), "component", "links")
    return copies.join(found, "first", "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
