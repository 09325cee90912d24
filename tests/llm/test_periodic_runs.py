"""Runs of repeated words against a plain search over every period."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from tillflow.llm.periodic_runs import find_runs, run_digests, with_runs


def _plain(words: list, shortest: int, times: int) -> list[tuple[int, int, int]]:
    runs = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            # Periods are tried in ascending order, so a stretch that is known has a smaller one.
            if j + q - i >= max(shortest, times * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("shortest", "times"), [(24, 3), (7, 3), (10, 4)])
def test_runs_equal_a_plain_search(shortest, times):
    rng, found = random.Random(1), 0
    for _ in range(800):
        words: list[int] = []
        for _ in range(rng.randint(0, 5)):
            letters, period = rng.choice([1, 2, 3, 50]), rng.randint(1, 40)
            block = [rng.randrange(letters) for _ in range(period)]
            words += (block * 10)[: rng.randint(1, 200)]
        runs = find_runs(np.array(words, dtype=np.int64), shortest, times)
        assert runs == _plain(words, shortest, times)
        found += len(runs)
    assert found > 500


def test_long_texts_take_no_longer_than_sorting_them():
    began = time.time()
    assert find_runs(np.zeros(1_000_000, dtype=np.int64)) == [(0, 1_000_000, 1)]
    assert find_runs(np.tile(np.arange(5_000), 100)) == [(0, 500_000, 5_000)]
    assert time.time() - began < 30


def test_odd_rows_and_digests(spark):
    song = "la " * 30 + "end"
    texts = [None, "", " \n", "one two", song, f"a\xa0b {song}", song.replace(" ", "\t")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*texts, song])], "doc_id long, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in with_runs(docs).collect()}
    assert [[tuple(x) for x in got[i]["runs"]] for i in range(8)] == [[], [], [], [], [(0, 30, 1)], [(1, 30, 1)], [(0, 30, 1)], [(0, 30, 1)]]
    assert [got[i]["collapsed"] for i in range(7)] == ["", "", "", "one two", "la end", "a\xa0b la end", "la end"]
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    assert tuple(digests[5])[1:6] == (1, 1, 30, 1, 30_000) and tuple(digests[3])[1:6] == (0, None, None, None, None)
    assert digests[4]["runs_sha256"] == digests[6]["runs_sha256"] != digests[0]["runs_sha256"] == digests[1]["runs_sha256"]
    assert with_runs(docs.limit(0)).count() == 0
