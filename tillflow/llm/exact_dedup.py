"""Exact duplicates by Grace hashing.

Records are dealt to buckets by a hash of their text. A bucket whose texts fit in memory goes
through one open-addressing table that compares complete texts; a larger one is written to
spill files in the shared folder and dealt again with another hash. Before that, every task
folds the copies it reads itself, so a text that a third of all rows share reaches its bucket
once for each task, not once for each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.common import stored

#: Text that one table may hold. A single longer text still gets a table of its own.
BUCKET_BYTES = 32 << 20


class TextTable:
    """Open addressing with linear probing; equal means equal in every character."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, dtype=np.int64)
        self.texts: list[str] = []
        self.held = 0

    def find(self, text: str) -> int:
        """The number of the text's entry, which is added if it is new."""
        mask = len(self.slots) - 1
        at = hash(text) & mask
        while (entry := int(self.slots[at])) >= 0:
            if self.texts[entry] == text:
                return entry
            at = (at + 1) & mask
        self.slots[at] = entry = len(self.texts)
        self.texts.append(text)
        self.held += len(text)
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return entry

    def _grow(self) -> None:
        self.slots = np.full(2 * len(self.slots), -1, dtype=np.int64)
        mask = len(self.slots) - 1
        for entry, text in enumerate(self.texts):
            at = hash(text) & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = entry


def _later(a: tuple, b: tuple) -> tuple:
    """Of two (id, row) pairs the one with the larger id; null is smallest, the row breaks ties."""
    return max(a, b, key=lambda x: (x[0] is not None, x[0] if x[0] is not None else 0, x[1]))


def _fold(rows: DataFrame, key: T.DataType) -> DataFrame:
    """A row for each document, with its group among the rows of its task; a group's first row carries the text."""
    schema = T.StructType([
        T.StructField("id", key), T.StructField("row", T.LongType()), T.StructField("part", T.LongType()),
        T.StructField("text", T.StringType()), T.StructField("keep_id", key), T.StructField("keep_row", T.LongType()), T.StructField("n", T.LongType()),
    ])

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, first = 0, TaskContext.get().partitionId() << 36
        table, ids, parts, best, count = TextTable(), [], [], [], []
        kind = pa.int64()

        def flush() -> pa.RecordBatch:
            start = first + number - len(ids)
            lead = dict(zip(reversed(parts), range(len(parts) - 1, -1, -1), strict=True))
            leads = [p if lead[p] == i else None for i, p in enumerate(parts)]

            def pick(values: list) -> list:
                return [None if p is None else values[p] for p in leads]

            columns = [
                pa.array(ids, kind), pa.array(range(start, start + len(ids)), pa.int64()), pa.array([start + lead[p] for p in parts], pa.int64()),
                pa.array(pick(table.texts), pa.string()), pa.array(pick([b[0] for b in best]), kind), pa.array(pick([b[1] for b in best]), pa.int64()), pa.array(pick(count), pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            kind = batch.schema.field(0).type
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                entry = table.find(text)
                me = (id_, first + number)
                if entry == len(best):
                    best.append(me)
                    count.append(0)
                best[entry] = _later(best[entry], me)
                count[entry] += 1
                ids.append(id_)
                parts.append(entry)
                number += 1
                if table.held > BUCKET_BYTES or len(ids) >= 100_000:
                    yield flush()
                    table, ids, parts, best, count = TextTable(), [], [], [], []
        if ids:
            yield flush()

    return rows.mapInArrow(folded, schema)


def _match(buckets: DataFrame, key: T.DataType) -> DataFrame:
    """Each part's group over all tasks. The rows of a bucket come together, one bucket after the other."""
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("keep_id", key), T.StructField("keep_row", T.LongType()),
        T.StructField("group_size", T.LongType()), T.StructField("text_sha256", T.StringType()),
    ])

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, parts, best, count, now, kind = TextTable(), [], [], [], None, None

        def flush() -> pa.RecordBatch:
            digest = [hashlib.sha256(t.encode()).hexdigest() for t in table.texts]
            columns = [
                pa.array([p for p, _ in parts], pa.int64()), pa.array([best[e][0] for _, e in parts], kind), pa.array([best[e][1] for _, e in parts], pa.int64()),
                pa.array([count[e] for _, e in parts], pa.int64()), pa.array([digest[e] for _, e in parts], pa.string()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            kind = batch.schema.field("keep_id").type
            for bucket, part, text, keep_id, keep_row, n in zip(*(batch.column(c).to_pylist() for c in ("bucket", "part", "text", "keep_id", "keep_row", "n")), strict=True):
                if bucket != now and parts:
                    yield flush()
                    table, parts, best, count = TextTable(), [], [], []
                now, entry = bucket, table.find(text)
                if entry == len(best):
                    best.append((keep_id, keep_row))
                    count.append(0)
                best[entry] = _later(best[entry], (keep_id, keep_row))
                count[entry] += n
                parts.append((part, entry))
        if parts:
            yield flush()

    return buckets.mapInArrow(matched, schema)


def _partition(parts: DataFrame, key: T.DataType, level: int = 0) -> DataFrame:
    """Deal the texts to buckets, match those that fit, and deal the others again."""
    coded = parts.select("*", F.xxhash64("text").alias("code"), F.octet_length("text").alias("bytes"))
    distinct = coded.groupBy("code").agg(F.max("bytes").alias("bytes"))
    total = distinct.agg(F.sum("bytes")).first()[0] or 0
    bucket = F.pmod(F.xxhash64("code", F.lit(level)), F.lit(ceil(2 * total / BUCKET_BYTES) + 1)).alias("bucket")
    sizes = distinct.select(bucket, "bytes").groupBy("bucket").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("texts"))
    large = [r["bucket"] for r in sizes.where((F.col("bytes") > BUCKET_BYTES) & (F.col("texts") > 1)).collect()]
    dealt = coded.select(bucket, *parts.columns)
    fits = dealt.where(~F.col("bucket").isin(large)) if large else dealt
    matched = _match(fits.repartition("bucket").sortWithinPartitions("bucket"), key)
    if not large:
        return matched
    spilled = stored(dealt.where(F.col("bucket").isin(large)).drop("bucket"), "spill")
    return matched.unionByName(_partition(spilled, key, level + 1))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with its group of identical texts.

    Null texts count as empty, and all empty texts are one group. The row with the largest id
    stays (null ids are smallest; among rows with the same id exactly one stays). Other
    columns are ignored; an empty table gives no rows. Columns: the id, ``keep_id`` (id of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256``.
    """
    key = docs.schema[id_col].dataType
    folded = stored(_fold(docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))), key), "folded")
    texts = folded.where("text IS NOT NULL").select("part", "text", "keep_id", "keep_row", "n")
    groups = _partition(texts, key)
    return folded.select("id", "row", "part").join(groups, "part").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
