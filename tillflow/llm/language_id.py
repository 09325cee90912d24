"""Language labels for every word of mixed-language texts by a conditional random field.

Words form a linear chain. A word's score for a language comes from its affixes, its letter
3-grams, the word itself and a lexicon of words typical of one language; learned transition
scores say how likely a text is to change language between two words. Forward-backward gives
each word's probability of each language given the whole text.

All texts of a batch are one chain that is reset at each text's first word. It is processed in
blocks: the products of the blocks' transition matrices carry the state from block to block,
so that the long loop over words becomes a short loop over many blocks at once.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import BoundedCache

BITS = 18
#: Texts for each language that training reads, about; chosen by a hash of their ids.
SAMPLE = 250
STEPS = 80
UNDETERMINED = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")
#: Words in one chain, and distinct words whose scores a worker keeps.
CHAIN, KEPT = 200_000, 500_000


@dataclass(frozen=True, eq=False)
class Model:
    """Feature weights (index, value for each language), transition scores and the lexicon."""

    languages: list[str]
    index: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    lexicon: dict[int, int]


def _code(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace"))


def letters_of(word: str) -> str:
    """The letters of a word, in lower case. Signs such as "½" count as digits."""
    letters = NO_LETTERS.sub("", word.lower())
    return letters if letters.isalpha() else "".join(filter(str.isalpha, letters))


def _place(feature: str) -> int:
    return _code(feature) & ((1 << BITS) - 1)


def word_features(word: str, lexicon: dict[int, int], places: dict[str, int]) -> list[int]:
    """Hashed features of a word in lower case: affixes of 1, 3 and 4 letters, 3-grams, the word, its lexicon entry.

    ``places`` keeps the hashes of the short ones.
    """
    edged = f"^{word}$"
    parts = [edged[:2], edged[:4], edged[:5], edged[-2:], edged[-4:], edged[-5:], *(edged[i : i + 3] for i in range(len(edged) - 2))]
    code = _code(word)
    found = [*map(places.__getitem__, parts), (code * 31 + 7) & ((1 << BITS) - 1)]
    typical = lexicon.get(code)
    return found if typical is None else [*found, places[f"lexicon {typical}"]]


def forward_backward(emit: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward vectors of a chain, each scaled to sum 1.

    ``emit`` has a factor for each word and language, ``moves`` one for each change, and
    ``first`` marks the words that start a text.
    """
    n, k = emit.shape
    steps = int(np.sqrt(n)) + 1
    blocks = -(-n // steps)
    padding = blocks * steps - n
    e = np.concatenate([emit, np.ones((padding, k))]).reshape(blocks, steps, k)
    reset = np.concatenate([first, np.ones(padding, dtype=bool)]).reshape(blocks, steps)
    product = np.tile(np.eye(k), (blocks, 1, 1))
    for t in range(steps):
        moved = np.where(reset[:, t, None, None], product.sum(axis=2, keepdims=True), product @ moves)
        product = moved * e[:, t, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    a, b = np.ones((blocks, k)), np.ones((blocks, k))
    for c in range(1, blocks):
        a[c] = a[c - 1] @ product[c - 1]
        a[c] /= a[c].sum()
        b[-c - 1] = product[-c] @ b[-c]
        b[-c - 1] /= b[-c - 1].sum()
    forward, backward = np.empty_like(e), np.empty_like(e)
    for t in range(steps):
        a = np.where(reset[:, t, None], a.sum(axis=1, keepdims=True), a @ moves) * e[:, t]
        a /= a.sum(axis=1, keepdims=True)
        forward[:, t] = a
    for t in reversed(range(steps)):
        backward[:, t] = b / b.sum(axis=1, keepdims=True)
        ahead = e[:, t] * backward[:, t]
        b = np.where(reset[:, t, None], ahead.sum(axis=1, keepdims=True), ahead @ moves.T)
    return forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]


def _normalized(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=1, keepdims=True)


def _factors(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(scores - scores.max(axis=-1, keepdims=True), -30, 0))


def train(texts: list[tuple[str, str]]) -> Model:
    """Fit on (text, language) pairs by gradient steps on the chain's conditional likelihood.

    Each step joins pieces of 3 to 40 words from random texts of all languages, so that the
    field also learns where languages change.
    """
    languages = sorted({lang for _, lang in texts})
    k, random = len(languages), np.random.default_rng(5)
    words, count = defaultdict(list), Counter()
    for text, lang in texts:
        found = [w for w in NO_LETTERS.split(text.lower()) if w]
        if found:
            words[languages.index(lang)].append(found)
            count.update((w, languages.index(lang)) for w in found)
    total = Counter()
    for (w, _), n in count.items():
        total[w] += n
    lexicon = {_code(w): lang for (w, lang), n in count.items() if n >= 5 and n >= 0.9 * total[w]}
    weights, squares = np.zeros((1 << BITS, k)), np.full((1 << BITS, k), 1e-6)
    moves, move_squares = np.zeros((k, k)), np.full((k, k), 1e-6)
    known: dict[str, np.ndarray] = {}
    places = BoundedCache(_place)
    labels = sorted(words)
    for _ in range(STEPS if labels else 0):
        joined, truth = [], []
        while len(joined) < 6_000:
            lang = labels[random.integers(len(labels))]
            found = words[lang][random.integers(len(words[lang]))]
            start = random.integers(len(found))
            piece = found[start : start + random.integers(3, 40)]
            joined += piece
            truth += [lang] * len(piece)
        distinct, place = np.unique(np.array(joined, dtype=object), return_inverse=True)
        for w in distinct:
            if w not in known:
                known[w] = np.array(word_features(w, lexicon, places))
        size = np.array([len(known[w]) for w in distinct])
        index = np.concatenate([known[w] for w in distinct])
        scores = np.add.reduceat(weights[index], np.cumsum(size) - size, axis=0)[place]
        emit, change = _factors(scores), np.exp(moves)
        first = np.arange(len(joined)) % 500 == 0
        forward, backward = forward_backward(emit, first, change)
        truth_of = np.eye(k)[truth]
        error = _normalized(forward * backward) - truth_of
        by_word = np.stack([np.bincount(place, error[:, j], len(distinct)) for j in range(k)], axis=1)
        used, at = np.unique(index, return_inverse=True)
        spread = np.repeat(by_word, size, axis=0)
        step = np.stack([np.bincount(at, spread[:, j], len(used)) for j in range(k)], axis=1) + 0.01 * weights[used]
        squares[used] += step**2
        weights[used] -= 0.3 * step / np.sqrt(squares[used])
        inner = np.flatnonzero(~first)
        both = forward[inner - 1][:, :, None] * change * (emit[inner] * backward[inner])[:, None, :]
        both /= both.sum(axis=(1, 2), keepdims=True)
        step = both.sum(axis=0) - truth_of[inner - 1].T @ truth_of[inner] + 0.01 * moves
        move_squares += step**2
        moves -= 0.3 * step / np.sqrt(move_squares)
    index = np.flatnonzero(np.abs(weights).max(axis=1) > 1e-3)
    return Model(languages, index, weights[index].astype(np.float32), moves, lexicon)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Model:
    """Fit on about ``sample`` texts of each language, in one task. Rows without text or language are left out."""
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = {r[0]: min(1.0, sample / r[1]) for r in usable.groupBy(lang_col).count().collect()}
    if not share:
        return Model([], np.array([], dtype=np.int64), np.zeros((0, 0), dtype=np.float32), np.zeros((0, 0)), {})
    part = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col(lang_col)]
    chance = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    chosen = usable.where(chance < part).select(F.xxhash64(id_col).alias("at"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r["text"], r["lang"]) for b in batches for r in b.to_pylist()]
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(train(rows))], pa.binary())})

    return pickle.loads(chosen.repartition(1).sortWithinPartitions("at", "text").mapInArrow(fitted, "model binary").first()["model"])


class WordScores(dict):
    """The row of ``factors`` for each word between spaces; row 0 is for words without letters.

    Words with the same letters, such as "Word" and "word,", share a row.
    """

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.weights = model, np.zeros((1 << BITS, len(model.languages)), dtype=np.float32)
        self.weights[model.index] = model.weights
        self.places = BoundedCache(_place)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.rows, self.held = {"": 0}, 0
        self.factors = np.ones((1, len(self.model.languages)))

    def add(self, words: set[str]) -> None:
        """Score the words that are new, all at once; forget the old ones when there are too many."""
        if len(self) > KEPT or self.held > 20 * KEPT:
            self.forget()
        new = {w: letters_of(w) for w in words - self.keys()}
        self.held += sum(map(len, new))
        unknown = list(set(new.values()) - self.rows.keys())
        if unknown:
            self.rows.update(zip(unknown, range(len(self.factors), len(self.factors) + len(unknown)), strict=True))
            found = [word_features(letters, self.model.lexicon, self.places) for letters in unknown]
            size = np.array([len(f) for f in found])
            index = np.fromiter(chain.from_iterable(found), dtype=np.int64, count=int(size.sum()))
            self.factors = np.concatenate([self.factors, _factors(np.add.reduceat(self.weights[index], np.cumsum(size) - size, axis=0))])
        self.update((w, self.rows[letters]) for w, letters in new.items())


@lru_cache(maxsize=1)
def _word_scores(model: Model) -> WordScores:
    """The scores that a worker keeps from task to task."""
    return WordScores(model)


def _label(texts: list[str], scores: WordScores) -> list[tuple]:
    """For each text: its main language, that language's share, and where each stretch of one language starts."""
    languages, moves = scores.model.languages, np.exp(scores.model.moves)
    words = [t.split() for t in texts]
    scores.add(set().union(*words))
    rows = [np.fromiter(map(scores.__getitem__, w), dtype=np.int64, count=len(w)) for w in words]
    places = [np.flatnonzero(r) for r in rows]
    size = np.array([len(p) for p in places])
    out: list[tuple] = [(UNDETERMINED, 0.0, [], [])] * len(texts)
    if not languages or not size.sum():
        return out
    first = np.zeros(size.sum(), dtype=bool)
    ends = np.cumsum(size)
    first[(ends - size)[size > 0]] = True
    forward, backward = forward_backward(scores.factors[np.concatenate([r[p] for r, p in zip(rows, places, strict=True)])], first, moves)
    chance = _normalized(forward * backward)
    best = chance.argmax(axis=1)
    for i in np.flatnonzero(size):
        part = slice(ends[i] - size[i], ends[i])
        share = chance[part].mean(axis=0)
        starts = np.flatnonzero(np.diff(best[part], prepend=-1))
        main = int(share.argmax())
        out[i] = (languages[main], float(share[main]), [languages[j] for j in best[part][starts]], places[i][starts].tolist())
    return out


def with_language(docs: DataFrame, model: Model, text_col: str = "text", into: str = "language") -> DataFrame:
    """The rows with a struct of what languages each whole text is in.

    ``lang`` is the language with the largest share of the words, ``score`` that share.
    ``span_langs`` and ``span_starts`` list the stretches of one language and the word (between
    white space, from 0) where each starts. Null texts and texts without a letter are ``und``
    with score 0. All other columns stay; an earlier column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, span_langs array<string>, span_starts array<int>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _word_scores(shared.value)
        for batch in batches:
            rows, waiting, held = [], [], 0
            for text in batch:
                waiting.append(text)
                held += len(text) // 6
                if held > CHAIN:
                    rows += _label(waiting, scores)
                    waiting, held = [], 0
            rows += _label(waiting, scores) if waiting else []
            yield pd.DataFrame(rows, columns=["lang", "score", "span_langs", "span_starts"])

    return docs.withColumn(into, label(F.coalesce(F.col(text_col), F.lit(""))))
