"""Finding licence notices in documents, paragraph by paragraph.

A multinomial logistic regression on hashed word 1-grams and 2-grams names a paragraph's
licence family. Next to the families it has a class for ordinary text and one for licence terms
of no known family. Its probabilities are calibrated on examples kept out of training, and a
notice whose best family stays unlikely counts as unknown. A named family is then confirmed by
comparing the paragraph's words with the family's templates.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.common import BoundedCache

#: Short notices by which works state their licence, by family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL v2 or later.",
    ],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the MPL 2.0."],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Content is available under CC BY-SA 3.0 unless otherwise noted.",
    ],
    "cc-noncommercial": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0, non-commercial use only.",
    ],
    "public-domain": ["This work has been dedicated to the public domain under CC0 1.0.", "This text is in the public domain."],
    "proprietary": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved.", "No part of this publication may be reproduced without prior written permission."],
}
#: Licence terms that name no known family.
UNKNOWN = [
    "Licensed under the terms of the accompanying license agreement.",
    "This work is licensed under the Example Community License.",
    "Use of this material is subject to the license of its publisher.",
    "Released under a custom license, see the license file for details.",
    "Distributed under the Open Content License, version 1.",
]
CLASSES = ["text", "unknown", *TEMPLATES]
BITS = 18
#: Ordinary paragraphs that training reads at most, chosen by a hash.
SAMPLE = 3_000
CERTAIN = 0.5
CONFIRMED = 0.6
WORD = re.compile(r"\w+")


def word_code(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace"))


def encoded(paragraphs: list[str], codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Feature indexes of all paragraphs in a row, and the paragraph of each."""
    words = [WORD.findall(p.lower()) for p in paragraphs]
    size = np.array([len(w) for w in words], dtype=np.int64)
    one = np.fromiter((codes[w] for found in words for w in found), dtype=np.int64, count=int(size.sum()))
    of = np.repeat(np.arange(len(words)), size)
    two = (one[:-1] * 0x9E3779B1 + one[1:] * 0x85EBCA6B) >> 7
    same = of[:-1] == of[1:]
    return np.concatenate([one, two[same]]) & ((1 << BITS) - 1), np.concatenate([of, of[:-1][same]])


def logits(paragraphs: list[str], weights: np.ndarray, bias: np.ndarray, codes: dict[str, int]) -> np.ndarray:
    """Class scores of paragraphs: the mean weight of their features, times the root of their number."""
    index, of = encoded(paragraphs, codes)
    total = np.zeros((len(paragraphs), len(CLASSES)))
    if len(index):
        order = np.argsort(of, kind="stable")
        starts = np.flatnonzero(np.diff(of[order], prepend=-1))
        total[of[order][starts]] = np.add.reduceat(weights[index[order]], starts, axis=0)
    return total / np.sqrt(np.maximum(1, np.bincount(of, minlength=len(paragraphs))))[:, None] + bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _variants(text: str, random: np.random.Generator, n: int) -> list[str]:
    """The text and copies of it with words left out, other numbers, or a name put before it."""
    out = [text]
    for _ in range(n - 1):
        words = [str(random.integers(1, 2030)) if w.isdigit() and random.random() < 0.5 else w for w in text.split() if random.random() > 0.08]
        out.append(" ".join((["©", str(random.integers(1990, 2030))] if random.random() < 0.2 else []) + words))
    return out


def train(ordinary: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, intercepts and the temperature that calibrates the probabilities."""
    random, codes = np.random.default_rng(11), BoundedCache(word_code)
    examples = [(p, 0) for p in ordinary if similarity(p, [t for ts in TEMPLATES.values() for t in ts]) < 0.5]
    for k, texts in enumerate([UNKNOWN, *TEMPLATES.values()], start=1):
        examples += [(v, k) for t in texts for v in _variants(t, random, 150 // len(texts))]
    examples = [examples[i] for i in random.permutation(len(examples))]
    fold = len(examples) // 5
    kept_out, used = examples[:fold], examples[fold:]
    weights, bias = np.zeros((1 << BITS, len(CLASSES))), np.zeros(len(CLASSES))
    squares = np.full(1 << BITS, 1e-6)
    for _ in range(15):
        for start in range(0, len(used), 64):
            part = used[start : start + 64]
            texts = [t for t, _ in part]
            error = _softmax(logits(texts, weights, bias, codes))
            error[np.arange(len(part)), [k for _, k in part]] -= 1
            index, of = encoded(texts, codes)
            size = np.sqrt(np.maximum(1, np.bincount(of, minlength=len(part))))
            found, place = np.unique(index, return_inverse=True)
            step = np.zeros((len(found), len(CLASSES)))
            np.add.at(step, place, (error / size[:, None])[of])
            squares[found] += (step**2).sum(axis=1)
            weights[found] -= 0.3 * step / np.sqrt(squares[found])[:, None] + 1e-4 * weights[found]
            bias -= 0.02 * error.sum(axis=0)
    raw, truth = logits([t for t, _ in kept_out], weights, bias, codes), [k for _, k in kept_out]
    loss = {t: -np.log(_softmax(raw / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.arange(0.5, 4, 0.1)}
    return weights, bias, float(min(loss, key=loss.get))


def similarity(paragraph: str, templates: list[str]) -> float:
    """The largest share of a template's word pairs that the paragraph has."""
    pairs = [set(zip(w, w[1:])) for w in (WORD.findall(t.lower()) for t in (paragraph, *templates))]
    return max((len(pairs[0] & t) / len(t) for t in pairs[1:] if t), default=0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row for each licence notice found in any paragraph (line) of any text.

    Columns: the id, ``paragraph`` (its number from 0), ``family`` (``unknown`` for licence
    terms of no known family), ``probability``, ``similarity`` to the family's nearest
    template, ``confirmed`` (the template agrees) and ``notice`` (the paragraph). Null, empty
    and licence-free texts give no rows; repeated rows give theirs each.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("at"), F.col(text_col).alias("text")).orderBy("at").limit(max(1, sample // 5))
    ordinary = [p for r in lines.collect() for p in r["text"].split("\n") if p.strip()][:sample]
    weights, bias, temperature = train(ordinary)
    used = np.flatnonzero(np.abs(weights).sum(axis=1) > 0)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used].astype(np.float32), bias, temperature))
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("paragraph", T.IntegerType()), T.StructField("family", T.StringType()),
        T.StructField("probability", T.DoubleType()), T.StructField("similarity", T.DoubleType()), T.StructField("confirmed", T.BooleanType()), T.StructField("notice", T.StringType()),
    ])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, bias, temperature = shared.value
        weights, codes = np.zeros((1 << BITS, len(CLASSES)), dtype=np.float32), BoundedCache(word_code)
        weights[used] = values
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                places, paragraphs = [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    for number, paragraph in enumerate((text or "").split("\n")):
                        if paragraph.strip():
                            places.append((row, number))
                            paragraphs.append(paragraph)
                chance = _softmax(logits(paragraphs, weights, bias, codes) / temperature) if paragraphs else np.zeros((0, len(CLASSES)))
                rows = []
                for k in np.flatnonzero(chance[:, 0] < 0.5):
                    best = int(chance[k, 1:].argmax()) + 1
                    family = CLASSES[best] if chance[k, best] >= CERTAIN else "unknown"
                    near = similarity(paragraphs[k], TEMPLATES.get(family, UNKNOWN))
                    rows.append((*places[k], family, float(chance[k, best]), near, family != "unknown" and near >= CONFIRMED, paragraphs[k]))
                if rows:
                    row, *others = zip(*rows, strict=True)
                    kinds = [pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.bool_(), pa.string()]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *(pa.array(c, k) for c, k in zip(others, kinds, strict=True))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scanned, schema)
