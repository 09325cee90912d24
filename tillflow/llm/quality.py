"""A text quality classifier: logistic regression on hashed word n-grams.

It is trained with the follow-the-regularised-leader updates of McMahan et al. ("Ad Click
Prediction: a View from the Trenches"), which leave most weights at exactly zero. Each word
gives two hashed codes, one for the word and one for its shape (letter case, digits, signs;
or "as the word before"). Features are single codes and pairs of neighbours.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import BoundedCache

BITS = 20
#: Labelled texts that training reads at most, chosen by a hash of their ids.
SAMPLE = 4_000
EPOCHS = 4
REPEATED = 0x5EED
_RUNS = [(re.compile(r"[^\W\d_a-zß-öø-ÿ]{2,}"), "XX"), (re.compile(r"\d+"), "9"), (re.compile(r"[^\W\d_]{2,}"), "x"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


@dataclass(frozen=True)
class Settings:
    """Learning rates and penalties of the updates."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1


def word_codes(word: str) -> int:
    """The hashes of a word and of its shape, in one number."""
    shape = word if len(word) < 200 else word[:200]
    for pattern, sign in _RUNS:
        shape = pattern.sub(sign, shape)
    return zlib.crc32(word.lower().encode("utf-8", "replace")) << 31 | zlib.crc32(shape.encode("utf-8", "replace")) >> 1


def features(text: str, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of a text's sparse vector, of length 1; empty texts have none."""
    words = text.split()
    both = np.fromiter(map(codes.__getitem__, words), dtype=np.int64, count=len(words))
    word, shape = both >> 31, both & 0x7FFFFFFF
    shape[1:][both[1:] == both[:-1]] = REPEATED
    pairs = [(c[:-1] * 0x9E3779B1 + c[1:] * 0x85EBCA6B) ^ salt for c, salt in ((word, 1), (shape, 2))]
    hashed = np.concatenate([word, shape * 0xC2B2AE35, *pairs])
    hashed ^= hashed >> 29
    index, count = np.unique(hashed & ((1 << BITS) - 1), return_counts=True)
    return index, count / max(1e-9, float(np.sqrt((count.astype(float) ** 2).sum())))


def train(examples: list[tuple[str, int]], settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray]:
    """Indexes and values of the weights that aren't zero; the last index is the intercept."""
    codes = BoundedCache(word_codes)
    vectors = [(*(np.append(a, b) for a, b in zip(features(text, codes), (1 << BITS, 1.0), strict=True)), label) for text, label in examples]
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(vectors)):
            i, x, label = vectors[k]
            i = i.astype(np.int64)
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            step = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / settings.alpha
            z[i] += gradient - step * w
            n[i] += gradient**2
    w = weights(np.arange(len(z)))
    return np.flatnonzero(w), w[w != 0]


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", id_col: str = "doc_id", sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier on at most ``sample`` labelled texts, in one task.

    Rows without a text or label are left out. Without any row, every weight is zero.
    """
    chosen = (
        labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.xxhash64(id_col).alias("at"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
        .orderBy("at", "text")
        .limit(sample)
    )

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r["text"], r["label"]) for b in batches for r in b.to_pylist()]
        index, value = train(rows) if rows else (np.array([], dtype=np.int64), np.array([]))
        yield pa.RecordBatch.from_pydict({"index": pa.array(index, pa.int64()), "value": pa.array(value, pa.float64())})

    model = chosen.coalesce(1).mapInArrow(fitted, "index long, value double").toPandas()
    return model["index"].to_numpy(), model["value"].to_numpy()


def with_quality_score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text", into: str = "score") -> DataFrame:
    """The rows with the probability, from 0 to 1, that a text is good.

    Null and empty texts get the probability of the intercept alone. All other columns stay;
    an earlier column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, codes = np.zeros((1 << BITS) + 1), BoundedCache(word_codes)
        weights[shared.value[0]] = shared.value[1]

        def one(text: str | None) -> float:
            index, value = features(text or "", codes)
            return float(1 / (1 + np.exp(-np.clip(weights[index] @ value + weights[-1], -30, 30))))

        for texts in batches:
            yield texts.map(one).astype("float64") if len(texts) else pd.Series([], dtype="float64")

    return docs.withColumn(into, score(F.coalesce(F.col(text_col), F.lit(""))))
