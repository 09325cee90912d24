"""Counting tokens without shuffling words.

A word between white space gives the same tokens whatever stands beside it. So a text's count
is the sum over its words. Each task counts its own words and reports only its most frequent
ones; their token lengths are broadcast as one small table. Words outside it are encoded once
and then kept in the worker's bounded cache.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import BoundedCache

FREQUENT = 50_000
#: Python splits at these, the tokenizer doesn't; texts that hold them are encoded whole.
ODD_SPACES = "\x1c\x1d\x1e\x1f"


@lru_cache(maxsize=2)
def _tokenizer(spec: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def _length(tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def _adds_up(tokenizer) -> bool:
    """Whether a text's ids are those of its words in a row, whatever their letter case and the signs after them."""
    whole, *parts = (tokenizer.encode(t, add_special_tokens=False).ids for t in ("Two cats, one DOG.", "two", "cats", ",", "one", "dog", "."))
    return whole == sum(parts, [])


def frequent_words(docs: DataFrame, text_col: str = "text", n: int = FREQUENT) -> list[str]:
    """The ``n`` most frequent words, counted over all texts.

    A task sends at most ``n`` words, so what is shuffled doesn't grow with the texts. A word
    missed here costs time, never correctness.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(text.split())
            if len(seen) > 10 * n:
                seen = Counter(dict(seen.most_common(5 * n)))
        top = seen.most_common(n // 5)
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in top], "n": [c for _, c in top]}, pa.schema([("word", pa.string()), ("n", pa.int64())]))

    words = docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(counts, "word string, n long")
    return [r["word"] for r in words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n).collect()]


def with_token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """The rows with the number of tokens of each whole text; null counts as empty.

    Counts equal the tokenizer's own, special strings inside texts included. Texts are encoded
    whole if the tokenizer minds letter case or the words beside a word. All other columns
    stay; an earlier column named ``into`` is replaced. Empty tables stay empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    special = [t["content"] for t in _special(spec)]
    tokenizer = _tokenizer(spec)
    apart = _adds_up(tokenizer)
    table = dict.fromkeys(frequent_words(docs, text_col) if apart else ())
    for word in table:
        table[word] = _length(tokenizer, word)
    shared = docs.sparkSession.sparkContext.broadcast((spec, table))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spec, table = shared.value
        # Looked up once a task: each lookup may compare the whole file's text.
        tokenizer = _tokenizer(spec)

        def length(word: str) -> int:
            # The tokenizer ignores letter case and parts letters from signs, so most new words are known ones in disguise.
            if word.isascii() and (small := word.lower()) != word:
                return lengths[small]
            if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
                return lengths[word[:-1]] + lengths[word[-1]]
            return _length(tokenizer, word)

        lengths = BoundedCache(length, start=table)

        def count(text: str | None) -> int:
            if not text:
                return 0
            if not apart or any(s in text for s in special) or any(c in text for c in ODD_SPACES):
                return _length(tokenizer, text)
            return sum(map(lengths.__getitem__, text.split()))

        for texts in batches:
            yield texts.map(count).astype("int64")

    return docs.withColumn(into, tokens(F.col(text_col)))


def _special(spec: str) -> list[dict]:
    import json

    return json.loads(spec)["added_tokens"]
