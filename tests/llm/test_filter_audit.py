"""The matrix of documents and words, and the filter audit, against plain counts over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import types as T

from tillflow.llm import filter_audit, term_matrix

SCHEMA = "doc_id long, text string, source string, part string, bits int"


def _texts() -> list[tuple]:
    rng, rows = random.Random(8), []
    for i in range(150):
        words = rng.choices([f"w{n}" for n in range(rng.choice([3, 150, 400]))], k=rng.choice([0, 1, 150, 199, 200, 400]))
        if rng.random() < 0.3:
            words = [w.upper() if rng.random() < 0.1 else w for w in words]
        if rng.random() < 0.3 and words:
            words[0] = rng.choice(["#", "a&b", "5%", "é", "\xa0x", "|"])
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words), rng.choice([None, "", "web", "books"]), "own", 7))
    rows += [(200 + i, rows[5 + i % 3][1], "web", "own", 7) for i in range(40)]
    return [*rows, (300, None, "web", "own", 7), (None, rows[3][1], "web", "own", 7), rows[4], rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(5)


def _plain(rows: list[tuple], labels: dict) -> set:
    rows = [(i, t or "", s or "") for i, t, s, *_ in rows]
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    parts = defaultdict(list)
    for i, text, part in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and smallest[text] < i,
        }
        parts[part].append(({f for f, x in fails.items() if x}, *labels.get(i, (0, 0))))
    out = set()
    for part, texts in parts.items():
        steps, total = [], Counter()
        for order in permutations("ABCDE"):
            left = texts
            for step, f in enumerate(order, 1):
                removed = [t for t in left if f in t[0]]
                failing, left = [t for t in texts if f in t[0]], [t for t in left if f not in t[0]]
                total[f] += len(removed)
                steps.append((f, part, "".join(order), step, len(left), len(removed), len(failing) - len(removed), sum(t[0] == {f} for t in texts), sum(t[1] for t in removed), sum(t[2] for t in removed)))
        out |= {(*s, total[f]) for f, *s in steps}
    return out


def test_every_order_equals_filtering_one_after_the_other(spark, docs):
    labels = {i: (i % 2, int(i % 7 == 0)) for i in range(0, 240, 3)}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in filter_audit.audit_filters(docs, table).collect()]
    assert len(got) == 3 * 600 and set(got) == _plain(_texts(), labels)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def test_shards_share_one_dictionary(docs, monkeypatch):
    monkeypatch.setattr(term_matrix, "ENTRIES", 500)
    monkeypatch.setattr(term_matrix, "ROWS", 9)
    shards = term_matrix.term_matrix(docs, ["doc_id", "text"], measures={"size": (T.LongType(), len)}).collect()
    assert len(shards) > 15
    word_of, rows = {}, 0
    for shard in shards:
        starts, counts = (np.frombuffer(shard[c], "<i4") for c in ("starts", "counts"))
        columns = np.frombuffer(shard["columns"], "<i8")
        for row, a, z in zip(shard["documents"], starts[:-1], starts[1:], strict=True):
            words = Counter((row["text"] or "").encode().split())
            assert row["size"] == len((row["text"] or "").encode())
            assert sorted(words.values()) == sorted(counts[a:z])
            # A row's entries lie in the order in which its words come first.
            for word, column in zip(words, columns[a:z], strict=True):
                assert word_of.setdefault(column, word) == word
            rows += 1
    assert rows == docs.count() and len(set(word_of.values())) == len(word_of)
