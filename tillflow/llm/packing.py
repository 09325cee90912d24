"""Packing tokenized examples into fixed-length training sequences.

Sequences are bins with three limits at once: tokens, segments and tokens that bear loss.
A bin takes, again and again, the example whose demand vector has the largest dot product
with the room left in the bin (Panigrahy et al., "Heuristics for Vector Bin Packing"). When
nothing fits whole, an example is cut to fill the rest, so only the last sequence of a task
has padding. Each task packs the rows it reads: no shuffle, and memory for ``POOL`` examples.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POOL = 1024
#: How the byte-level tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Example:
    """What is left of an example: the ids from ``start`` on, the first ``quiet`` of them without loss."""

    key: object
    ids: bytes
    total: int
    start: int = 0
    quiet: int = 0

    @property
    def tokens(self) -> int:
        return self.total - self.start

    @property
    def loss(self) -> int:
        return max(0, self.tokens - self.quiet)

    def cut(self, n: int) -> tuple:
        """Take the next ``n`` ids as a piece."""
        piece = (self.key, self.start, n, zlib.crc32(self.ids[4 * self.start : 4 * (self.start + n)]), self.total)
        self.start += n
        self.quiet = max(0, self.quiet - n)
        return piece


@lru_cache(maxsize=2)
def byte_level_encoder(tokenizer_json: str):
    """A fast encoder with the ids of a byte-level BPE tokenizer file.

    The file writes bytes as printable characters: printable Latin-1 bytes stand for
    themselves, the others for characters from 256 on, in order.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def token_ids(text: str, encoder, tokenizer_json: str) -> list[int]:
    """The ids of a whole text.

    The fast encoder gives up on about a million white-space characters in a row; the
    tokenizer itself, which is slower, takes any text.
    """
    try:
        return encoder.encode(text, allowed_special="all")
    except ValueError:
        return _tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids


class Pool:
    """Examples that wait for a sequence, with the demands of all of them in one array."""

    #: The demand of an empty place; it never fits.
    EMPTY = float(1 << 60)

    def __init__(self, limits: Limits):
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.examples: list[Example | None] = [None] * POOL
        self.free = list(range(POOL))
        self.demand = np.full((3, POOL), self.EMPTY)
        self.total = np.zeros(3)

    def __len__(self) -> int:
        return POOL - len(self.free)

    def add(self, example: Example) -> None:
        place = self.free.pop()
        self.examples[place] = example
        self._demand(place, (example.tokens, 1, example.loss))

    def _demand(self, place: int, now: tuple) -> None:
        self.demand[:, place] = now
        self.total += now

    def _cut(self, place: int, n: int) -> tuple[tuple, int]:
        """The next ``n`` ids of an example, and how many of them bear loss."""
        example = self.examples[place]
        self.total -= self.demand[:, place]
        loss, piece = example.loss, example.cut(n)
        if example.tokens:
            self._demand(place, (example.tokens, 1, example.loss))
        else:
            self.examples[place] = None
            self.demand[:, place] = self.EMPTY
            self.free.append(place)
        return piece, loss - example.loss

    def fill(self) -> list[tuple]:
        """The pieces of one sequence."""
        room, weight, pieces = self.capacity.copy(), self.total / len(self) / self.capacity**2, []
        while room[0] >= 1 and room[1] >= 1 and len(self):
            fits = (self.demand[0] <= room[0]) & (self.demand[2] <= room[2])
            best = int(np.where(fits, (weight * room) @ self.demand, -1.0).argmax())
            whole = bool(fits[best])
            if whole:
                n = self.examples[best].tokens
            else:
                best = int(np.where(self.demand[0] < self.EMPTY, self.demand[0], -1.0).argmax())
                n = int(min(room[0], self.examples[best].quiet + room[2]))
                if n < 1:
                    break
            piece, loss = self._cut(best, n)
            pieces.append(piece)
            room -= (n, 1, loss)
            if not whole:
                break
        return pieces


def sequences(examples: Iterator[Example], limits: Limits) -> Iterator[list[tuple]]:
    """All examples as sequences; what exceeds a sequence alone is cut into whole ones first."""
    pool = Pool(limits)
    for e in examples:
        while e.tokens > limits.tokens or e.loss > limits.loss_tokens:
            yield [e.cut(min(limits.tokens, e.quiet + limits.loss_tokens))]
        if e.tokens:
            pool.add(e)
        while len(pool) >= POOL:
            yield pool.fill()
    while len(pool):
        yield pool.fill()


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    limits: Limits = Limits(),
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Every example's ids in pieces, with each piece's place in a sequence.

    An example is its prompt (if ``prompt_col`` is given; its ids bear no loss), its text and
    ``end_id``. Null and empty texts are the end id alone, so no row is lost; repeated rows
    are packed each. Other columns are ignored. An empty table gives no rows.
    Columns: the id, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    key = docs.schema[id_col].dataType
    names = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    schema = T.StructType([T.StructField(id_col, key)] + [T.StructField(n, T.LongType()) for n in names])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Looked up once a task: each lookup may compare the whole file's text.
        encoder, first, kind = byte_level_encoder(spec.value), TaskContext.get().partitionId() << 32, [None]

        def examples() -> Iterator[Example]:
            for batch in batches:
                kind[0] = batch.schema.field(0).type
                for k, prompt, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    quiet = token_ids(prompt, encoder, spec.value) if prompt else []
                    ids = quiet + token_ids(text or "", encoder, spec.value) + [end_id]
                    yield Example(k, np.array(ids, dtype="<u4").tobytes(), len(ids), 0, len(quiet))

        def table(rows: list[tuple]) -> pa.RecordBatch:
            keys, *numbers = zip(*rows, strict=True)
            arrays = [pa.array(keys, kind[0]), *(pa.array(n, pa.int64()) for n in numbers)]
            return pa.RecordBatch.from_arrays(arrays, names=[id_col, *names])

        rows: list[tuple] = []
        for n, pieces in enumerate(sequences(examples(), limits)):
            offset = 0
            for piece in pieces:
                rows.append((*piece, first + n, offset))
                offset += piece[2]
            if len(rows) >= 10_000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return docs.select(F.col(id_col), prompt.alias("prompt"), F.col(text_col).alias("body")).mapInArrow(packed, schema)
