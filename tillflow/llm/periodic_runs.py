"""Finding passages that repeat a period of words again and again.

A run is a stretch of words with smallest period q that holds it ``times`` times or more and has
at least ``shortest`` words. Such a stretch overlaps itself, shifted by q, in a guaranteed number
of words, so some k-gram recurs after exactly q words. The search indexes a text's k-grams, takes
each one with its next occurrence, and extends the pair in both directions along its diagonal
(the lag between the two). A table of how far every lag is covered stops other pairs of the same
stretch. Longer periods need longer k-grams: k is doubled for as long as any k-gram recurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different words that a task numbers before it starts anew.
NUMBERED = 500_000
RESULT = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Numbers(dict):
    """A number for every new word."""

    def __missing__(self, word: bytes) -> int:
        n = self[word] = len(self)
        return n


def _any_recurs(words: np.ndarray, k: int) -> bool:
    """False only if no k-gram occurs twice, judged by 64-bit codes; equal k-grams have equal codes."""
    code, n = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while n < k:
        step = min(n, k - n)
        code = (code[:-step] ^ (code[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + code[step:]
        n += step
    code.sort()
    return bool((code[1:] == code[:-1]).any())


def _longer(grams: np.ndarray, by: int) -> np.ndarray:
    """Numbers of the grams that are ``by`` words longer; equal ones have equal numbers."""
    if len(grams) <= by:
        return grams[:0]
    return np.unique(grams[:-by] * (int(grams.max()) + 1) + grams[by:], return_inverse=True)[1]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two stretches share from their start, compared in growing blocks."""
    at, block, end = 0, 32, min(len(a), len(b))
    while at < end:
        differs = a[at : min(at + block, end)] != b[at : min(at + block, end)]
        if differs.any():
            return at + int(differs.argmax())
        at, block = at + block, 2 * block
    return end


def find_runs(words: np.ndarray, shortest: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and period of every run among numbered words, in this order."""
    k = shortest * (times - 1) // times
    if len(words) < shortest or not _any_recurs(words, k):
        return []
    grams, n = words.astype(np.int64), 1
    while n < k:
        step = min(n, k - n)
        grams, n = _longer(grams, step), n + step
    runs, lower = [], 0
    while len(grams):
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break
        first, lag = order[:-1][again], np.diff(order)[again]
        # Longer lags belong to longer k-grams, shorter ones were found before.
        mine = (lag > lower) & (lag <= k)
        first, lag = first[mine], lag[mine]
        covered: dict[int, int] = {}
        for i, q in sorted(zip(first.tolist(), lag.tolist())):
            if i < covered.get(q, 0):
                continue
            end = i + _agreeing(words[i:], words[i + q :])
            start = i - _agreeing(words[:i][::-1], words[: i + q][::-1])
            covered[q] = end
            if end + q - start >= max(shortest, times * q):
                runs.append((start, end + q - start, q))
        grams, lower, k = _longer(grams, k), k, 2 * k
    return sorted(runs, key=lambda r: (r[0], r[2]))


def with_runs(docs: DataFrame, text_col: str = "text", shortest: int = 24, times: int = 3) -> DataFrame:
    """The rows with ``runs`` (start, length and period in words, by start) and ``collapsed``.

    Words are what white space of ASCII parts, compared exactly. ``collapsed`` is the text with one
    period left of every run and one space between words. Null, empty and blank texts have no
    runs and an empty collapsed text. Repeated rows are searched each. Other columns stay; earlier
    ones named ``runs`` or ``collapsed`` are replaced. Texts of any length are searched whole.
    """
    if times < 3:
        raise ValueError("a run must hold its period at least three times")

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        numbers = Numbers()

        def one(text: str) -> tuple[list[dict], str]:
            words = text.encode().split()
            if len(numbers) > NUMBERED:
                numbers.clear()
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)), shortest, times)
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = compress(words, kept)
            return [dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(words).decode()

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["runs", "collapsed"])

    found = docs.withColumn("_found", search(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: how many runs it has, the one that repeats most often, and digests.

    The digests tell whether two versions of a corpus have the same runs and the same collapsed
    texts. Of runs that repeat equally often, the first and then the shortest period counts.
    """
    exponent = lambda r: r["length"] / r["period"]
    most = F.array_max(F.transform("runs", lambda r: F.struct(exponent(r).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        with_runs(docs.select(id_col, text_col), text_col)
        .withColumn("_most", most)
        .select(
            id_col,
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("_most.start")).alias("start"),
            F.col("_most.length").alias("length"),
            (-F.col("_most.period")).alias("period"),
            F.expr("1000 * _most.length div -_most.period").alias("exponent_milli"),
            F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
