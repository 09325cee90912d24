"""The compiled lexicon against a dictionary, and ids and texts against the tokenizer itself."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from tillflow.llm import bpe_lexicon

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_the_transducer_emits_the_ids_of_exactly_its_words():
    rng = random.Random(2)
    for _ in range(150):
        words = {bytes(rng.choices(b"abc", k=rng.randint(0, 6))): tuple(rng.choices([1, 2, 3], k=rng.randint(1, 4))) for _ in range(rng.randint(0, 60))}
        lexicon = bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon(words))
        assert all(lexicon.find(w) == list(ids) for w, ids in words.items())
        others = [bytes(rng.choices(b"abcd", k=rng.randint(0, 7))) for _ in range(100)]
        assert all((lexicon.find(w) is None) == (w not in words) for w in others)


def test_equal_endings_are_stored_once():
    words = {f"{first}ing".encode(): (i, 99) for i, first in enumerate("abcdefgh")}
    assert len(bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon(words)).last) == len("ing") + 2


def _odd_texts() -> list[str | None]:
    rng = random.Random(6)
    signs = ["a", "B", "the", "The", "don't", "'S", "x's", "9", "12", "½", "²", "ª", "Ä", "ÿ", "×", "\xad", "Ünï", "é", "é", "İ", "ß", "Σ", "ς", "日本", "ไทย", "😀", ",", "...", "$%", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "​", "\x00", "<|endoftext|>", "<|startoftext|", "|>", "_", "I'LL", "'"]
    return [None, "", " ", "word " * 30_000, "x" * 20_000, *("".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(4_000))]


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files")
def test_ids_and_texts_equal_the_tokenizer(spark):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*texts, texts[7]])], "doc_id long, text string, ids string").repartition(3)
    got = {r["doc_id"]: r for r in bpe_lexicon.with_decoded_text(bpe_lexicon.with_token_ids(docs, FILE), FILE).collect()}
    tokenizer = Tokenizer.from_file(FILE)
    assert len(got) == len(texts) + 1
    for i, text in enumerate([*texts, texts[7]]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(array("I", got[i]["ids"])) == ids, repr(text)
        assert got[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe_lexicon.with_token_ids(docs.limit(0), FILE).count() == 0


@pytest.mark.skipif(not os.path.exists(FILE), reason="needs the tokenizer files")
def test_a_tokenizer_that_minds_neighbours_gets_whole_texts(spark):
    file = os.path.join(os.path.dirname(FILE), "byte_bpe_50k.json")
    texts = ["Two  cats, one DOG.", "naïve café\n\n x", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(file)
    for r in bpe_lexicon.with_decoded_text(bpe_lexicon.with_token_ids(docs, file), file).collect():
        assert list(array("I", r["ids"])) == tokenizer.encode(r["text"], add_special_tokens=False).ids
        assert r["decoded"] == r["text"]
