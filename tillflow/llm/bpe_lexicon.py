"""Encoding texts to token ids and back with a compiled lexicon of frequent words.

The frequent words are compiled into a minimal acyclic transducer: an automaton over the words'
bytes whose arcs emit token ids, with equal endings shared (Mihov and Maurel, "Direct Construction
of Minimal Acyclic Subsequential Transducers"). It is one small file that every executor gets once
and its Python workers map into memory, so they share its pages. Words outside it are merged by
the tokenizer's own model. What a worker has looked up stays in its bounded cache.
"""

from __future__ import annotations

import json
import mmap
import re
import struct
import tempfile
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillflow.llm.common import BoundedCache
from tillflow.llm.token_counts import frequent_words

#: Words, and parts of words, whose ids a worker keeps.
CACHED = 150_000
#: Texts that a task handles at a time.
SLICE = 64
#: Python takes these for white space, tokenizers don't; texts that hold them are encoded whole.
ODD_SPACES = re.compile("[\x1c-\x1f]")
#: How the tokenizer file says that letters, single digits and signs are encoded apart.
APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for lower-case words of Latin-1 characters.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾]+")
BYTES = [bytes([b]) for b in range(256)]
LATIN = re.compile("[\x00-\xff]*")

Ids = tuple[int, ...]


class State:
    """A state under construction: arcs by byte, each a target and the ids it emits; ``last`` if a word may end here."""

    __slots__ = ("arcs", "last", "number")

    def __init__(self):
        self.arcs: dict[int, tuple[State, Ids]] = {}
        self.last: Ids | None = None
        self.number = -1


def _shared(a: Iterable, b: Iterable) -> int:
    """How many items two sequences share from their start."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def compile_lexicon(words: dict[bytes, Ids]) -> bytes:
    """The minimal transducer from the words to their ids, as the content of a file.

    Words are added in order of their bytes. Once the next word leaves a branch, that branch is
    final: a state like one already stored is replaced by it. Ids move towards the start as far as
    all words of a branch agree on them, which makes more endings equal.
    """
    stored: dict[tuple, State] = {}
    order: list[State] = []

    def settle(path: list[State], word: bytes, depth: int) -> None:
        for i in range(len(word), depth, -1):
            state = path[i]
            key = (state.last, tuple((b, t.number, ids) for b, (t, ids) in state.arcs.items()))
            if key not in stored:
                state.number, stored[key] = len(order), state
                order.append(state)
            parent = path[i - 1]
            parent.arcs[word[i - 1]] = (stored[key], parent.arcs[word[i - 1]][1])

    path, before = [State()], b""
    for word in sorted(words):
        ids, depth = words[word], _shared(before, word)
        settle(path, before, depth)
        path = path[: depth + 1] + [State() for _ in word[depth:]]
        for i in range(depth):
            target, emitted = path[i].arcs[word[i]]
            n = _shared(emitted, ids)
            rest, ids = emitted[n:], ids[n:]
            path[i].arcs[word[i]] = (target, emitted[:n])
            if rest:
                below = path[i + 1]
                below.arcs = {b: (t, rest + own) for b, (t, own) in below.arcs.items()}
                below.last = None if below.last is None else rest + below.last
        for i in range(depth, len(word)):
            path[i].arcs[word[i]] = (path[i + 1], ids if i == depth else ())
        path[-1].last = () if depth < len(word) else ids
        before = word
    settle(path, before, 0)
    root = path[0]
    root.number = len(order)
    order.append(root)

    # Emitted ids lie in one pool, each sequence once and after its length; 0 is the empty one.
    pool, at = array("I", [0]), {(): 0}

    def place(ids: Ids) -> int:
        if ids not in at:
            at[ids] = len(pool)
            pool.extend((len(ids), *ids))
        return at[ids]

    first, last, targets, emits = (array("I") for _ in range(4))
    labels = bytearray()
    for state in order:
        first.append(len(labels))
        last.append(0 if state.last is None else place(state.last) + 1)
        for byte, (target, ids) in state.arcs.items():
            labels.append(byte)
            targets.append(target.number)
            emits.append(place(ids))
    first.append(len(labels))
    numbers = b"".join(x.tobytes() for x in (first, last, targets, emits, pool))
    return struct.pack("3I", len(order), len(labels), len(pool)) + numbers + bytes(labels)


class Lexicon:
    """A compiled lexicon, read from bytes or from a file mapped into memory."""

    def __init__(self, content: bytes | mmap.mmap):
        states, arcs, pool = struct.unpack_from("3I", content)
        sizes = (states + 1, states, arcs, arcs, pool)
        self.root, self.labels = states - 1, 12 + 4 * sum(sizes)
        numbers, parts = memoryview(content)[12 : self.labels].cast("I"), []
        for size in sizes:
            parts.append(numbers[:size])
            numbers = numbers[size:]
        self.first, self.last, self.targets, self.emits, self.pool = parts
        self.search = content.find

    def _ids(self, at: int) -> list[int]:
        return self.pool[at + 1 : at + 1 + self.pool[at]].tolist()

    def find(self, word: bytes) -> list[int] | None:
        """The word's ids, or None if it isn't in the lexicon."""
        state, ids, labels, first, search = self.root, [], self.labels, self.first, self.search
        for byte in map(BYTES.__getitem__, word):
            arc = search(byte, labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            state = self.targets[arc]
            if at := self.emits[arc]:
                ids += self._ids(at)
        last = self.last[state]
        return ids + self._ids(last - 1) if last else None


@lru_cache(maxsize=4)
def mapped_lexicon(path: str) -> Lexicon:
    """A lexicon file mapped into memory, once for each worker."""
    with open(path, "rb") as f:
        return Lexicon(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))


@lru_cache(maxsize=2)
def _tokenizer(spec: str):
    """The tokenizer of a file's text, without its truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _printable() -> dict[int, int]:
    """The characters that stand for bytes in the tokenizer file: printable ones for themselves, the others for those from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(hidden)}


def encodes_words_apart(spec: str) -> bool:
    """Whether the file's tokenizer ignores letter case and white space, and encodes letters, digits and signs apart."""
    parts = json.loads(spec)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    splits = [s.get("pattern", {}).get("Regex") for s in (parts["pre_tokenizer"] or {}).get("pretokenizers", [])]
    return steps == ["NFC", "Replace", "Lowercase"] and splits[:1] == [APART] and parts["post_processor"] is None


def _share(spark: SparkSession, content: bytes) -> str:
    """Give every executor a file; its name there."""
    path = Path(tempfile.mkdtemp(prefix="tillflow-lexicon-")) / f"lexicon-{uuid.uuid4().hex}"
    path.write_bytes(content)
    spark.sparkContext.addFile(str(path))
    return path.name


def _with_computed(docs: DataFrame, source: str, into: str, kind: str, begin: Callable[[], Callable]) -> DataFrame:
    """The rows with a column computed from another; ``begin`` gives the function, once a task.

    Rows are handled a few at a time, so that long texts, their ids and what they decode to never
    lie in memory for a whole batch.
    """
    rows = docs.drop(into) if into != source else docs
    schema = T.StructType([*(f for f in rows.schema if f.name != into), T.StructField(into, getattr(T, f"{kind.title()}Type")())])
    at, names = rows.columns.index(source), [f.name for f in schema][:-1]

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = begin()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                values = pa.array(map(one, part.column(at).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), values], names=[*names, into])

    return rows.mapInArrow(computed, schema)


def with_token_ids(docs: DataFrame, tokenizer_file: str, text_col: str = "text", into: str = "ids") -> DataFrame:
    """The rows with each whole text's token ids, as little-endian unsigned 32-bit numbers in one binary value.

    The ids are the tokenizer's own, with special tokens only where a text spells them. Null counts
    as empty and gives no ids. A file whose tokenizer minds the words beside a word is used on whole
    texts. All other columns stay; an earlier column named ``into`` is replaced.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    apart, tokenizer, spark = encodes_words_apart(spec), _tokenizer(spec), docs.sparkSession
    frequent = {p for w in frequent_words(docs, text_col) if LATIN.fullmatch(w) for p in PARTS.findall(w.lower())} if apart else ()
    file = _share(spark, compile_lexicon({p.encode(): tuple(tokenizer.encode(p, add_special_tokens=False).ids) for p in frequent}))
    special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(spec)["added_tokens"]) or "(?!)")
    shared = spark.sparkContext.broadcast(spec)

    def encoder() -> Callable[[str | None], bytes]:
        lexicon, tokenizer, signs = mapped_lexicon(SparkFiles.get(file)), _tokenizer(shared.value), _printable()
        merge = tokenizer.model.tokenize

        def whole(text: str) -> bytes:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

        def part_ids(part: str) -> bytes:
            # Unseen parts are merged by the model alone, which skips the steps that are done already.
            data = part.encode()
            ids = lexicon.find(data)
            return array("I", [t.id for t in merge(data.decode("latin-1").translate(signs))] if ids is None else ids).tobytes()

        parts = BoundedCache(part_ids, CACHED)

        def word_ids(word: str) -> bytes:
            small = word.lower()
            if small.isascii() and small.isalpha():
                return parts[small]
            return b"".join(map(parts.__getitem__, PARTS.findall(small))) if LATIN.fullmatch(word) else whole(word)

        known = BoundedCache(word_ids, CACHED)

        def one(text: str | None) -> bytes:
            text = text or ""
            if not apart or special.search(text) or ODD_SPACES.search(text):
                return whole(text)
            return b"".join(map(known.__getitem__, text.split()))

        return one

    return _with_computed(docs, text_col, into, "binary", encoder)


def with_decoded_text(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """The rows with the text that the tokenizer makes of their ids, special tokens included.

    A tokenizer without a decoder puts a space between its pieces. Null and no ids give an empty
    text. All other columns stay; an earlier column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def decoder() -> Callable[[bytes | None], str]:
        tokenizer = _tokenizer(shared.value)
        pieces = None if tokenizer.decoder else [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]

        def one(ids: bytes | None) -> str:
            numbers = array("I", ids or b"")
            return " ".join(map(pieces.__getitem__, numbers)) if pieces else tokenizer.decode(numbers.tolist(), skip_special_tokens=False)

        return one

    return _with_computed(docs, ids_col, into, "string", decoder)
