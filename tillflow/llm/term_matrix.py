"""A sparse matrix of documents and words, in shards that share one dictionary.

Every task turns its texts into shards of compressed sparse rows (CSR) and numbers the words as it
meets them. The shards' word lists, much shorter than the texts, then go through one dictionary of
all words. Each shard gets the dictionary's number for each of its columns, so columns mean the
same in every shard. No text is shuffled, and no dictionary has to fit in one task.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillflow.llm.common import stored

#: Entries from which a shard is closed; a longer text makes a longer shard.
ENTRIES = 1 << 22
#: Texts from which a shard is closed.
ROWS = 1 << 17

#: Texts that a task handles at a time.
SLICE = 256
#: Buckets of the dictionary; each is numbered in one task, which takes many of them.
BUCKETS = 1 << 20

#: A measure's Spark type and what computes it from a text in UTF-8.
Measures = dict[str, tuple[T.DataType, Callable[[bytes], object]]]


class Columns(dict):
    """A column number for every new word."""

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n


def packed(numbers: array) -> bytes:
    """32-bit numbers compressed, since shards are stored and shuffled once."""
    return zstandard.compress(memoryview(numbers), 1)


def unpacked(content: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(content), "<i4")


def local_shards(docs: DataFrame, keep: list[str], text_col: str = "text", measures: Measures | None = None) -> DataFrame:
    """The texts as shards whose columns are numbered shard by shard.

    A shard has ``shard`` (its number), ``documents`` (the ``keep`` columns and measures of each
    row), ``starts``, ``columns`` and ``counts`` (the CSR arrays: row i has the entries from
    starts[i] to starts[i + 1]; 32-bit numbers, packed) and ``words`` (of its columns).
    Words are what white space of ASCII parts, compared exactly. Null counts as empty.
    """
    measures = measures or {}
    rows = docs.select(*keep, F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("_text"))
    kept = T.StructType([*(f for f in rows.schema if f.name != "_text"), *(T.StructField(n, t) for n, (t, _) in measures.items())])
    schema = T.StructType(
        [T.StructField("shard", T.LongType()), T.StructField("documents", T.ArrayType(kept))]
        + [T.StructField(n, T.BinaryType()) for n in ("starts", "columns", "counts")]
        + [T.StructField("words", T.ArrayType(T.BinaryType()))]
    )
    kinds = {n: to_arrow_type(t) for n, (t, _) in measures.items()}

    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        columns, starts, found, counts, kept_rows = Columns(), array("i", [0]), array("i"), array("i"), []

        def shard() -> pa.RecordBatch:
            documents = pa.concat_arrays(kept_rows)
            csr = [pa.array([packed(n)], pa.binary()) for n in (starts, found, counts)]
            rows = pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents)
            return pa.RecordBatch.from_arrays([pa.array([number]), rows, *csr, pa.array([list(columns)], pa.list_(pa.binary()))], names=schema.names)

        # A few texts at a time, so that they never lie in memory twice for a whole batch.
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            texts, at = batch.column(batch.num_columns - 1).to_pylist(), 0
            measured = [pa.array(map(f, texts), kinds[n]) for n, (_, f) in measures.items()]
            whole = pa.StructArray.from_arrays([*batch.columns[:-1], *measured], names=kept.names)
            for i, text in enumerate(texts, 1):
                entries = Counter(text.split())
                found.extend(map(columns.__getitem__, entries))
                counts.extend(entries.values())
                starts.append(len(found))
                if len(found) >= ENTRIES or len(starts) > ROWS:
                    kept_rows.append(whole[at:i])
                    yield shard()
                    at, number = i, number + 1
                    columns, starts, found, counts, kept_rows = Columns(), array("i", [0]), array("i"), array("i"), []
            if at < len(texts):
                kept_rows.append(whole[at:])
        if kept_rows:
            yield shard()

    return rows.mapInArrow(sharded, schema)


def dictionary(local: DataFrame) -> DataFrame:
    """The dictionary's number, ``term``, of every column of every shard.

    Words are dealt to buckets by a hash and numbered in order within theirs. A word has one row for
    each shard that holds it, so no word is ever hot.
    """
    words = local.select("shard", F.posexplode("words").alias("column", "word"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(BUCKETS))
    place = F.dense_rank().over(Window.partitionBy("_bucket").orderBy("word"))
    return words.withColumn("_bucket", bucket).select("shard", "column", "word", (F.shiftleft("_bucket", 32) + place).alias("term"))


def _encoded(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Shards joined with their ``terms``, one at a time, with the dictionary's numbers as columns."""
    for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
        columns = dict(zip(names, batch.columns))
        for name in ("starts", "counts"):
            columns[name] = pa.array([unpacked(x.as_py()).tobytes() for x in columns[name]], pa.binary())
        terms = [np.asarray(t.values or (), dtype="<i8") for t in batch.column("terms")]
        columns["columns"] = pa.array([t[unpacked(x.as_py())].tobytes() for t, x in zip(terms, columns["columns"])], pa.binary())
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)


def _totals(shards: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """What was kept of every text, its row's sum and its row's number of entries."""
    for shard in shards:
        for documents, starts, counts in zip(*map(shard.column, ("documents", "starts", "counts"))):
            starts, counts = (np.frombuffer(x.as_py(), "<i4") for x in (starts, counts))
            until = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[starts]
            numbers = [pa.array(np.diff(n).astype(np.int64)) for n in (until, starts)]
            yield pa.RecordBatch.from_arrays([*documents.values.flatten(), *numbers], names=names)


def _with_terms(docs: DataFrame, keep: list[str], text_col: str, measures: Measures | None) -> DataFrame:
    """The local shards with the dictionary's numbers of their columns, ``terms``."""
    local = stored(local_shards(docs, keep, text_col, measures), "term-shards")
    in_order = F.sort_array(F.collect_list(F.struct("column", "term")))
    terms = dictionary(local).groupBy("shard").agg(F.transform(in_order, lambda t: t["term"]).alias("terms"))
    shards = local.drop("words")
    return shards.join(terms, "shard", "left").select(*shards.columns, "terms")


def term_matrix(docs: DataFrame, keep: list[str], text_col: str = "text", measures: Measures | None = None) -> DataFrame:
    """The texts as shards like those of ``local_shards``, with the dictionary's numbers as ``columns``.

    These are plain little-endian 64-bit numbers; ``starts`` and ``counts`` are 32-bit ones. An
    empty table gives no shard. Repeated rows get a row each.
    """
    shards = _with_terms(docs, keep, text_col, measures)
    schema = T.StructType([f for f in shards.schema if f.name != "terms"])
    return shards.mapInArrow(lambda batches: _encoded(batches, schema.names), schema)


def row_totals(docs: DataFrame, keep: list[str], text_col: str = "text", measures: Measures | None = None) -> DataFrame:
    """One row per text from its row of the matrix: what was kept, ``n_words`` (the sum) and ``n_distinct`` (the entries).

    The matrix is summed up where it is built, so its shards never leave their task.
    """
    shards = _with_terms(docs, keep, text_col, measures)
    names = [n for n in shards.columns if n != "terms"]
    kept = shards.schema["documents"].dataType.elementType
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())])
    return shards.mapInArrow(lambda batches: _totals(_encoded(batches, names), schema.names), schema)
