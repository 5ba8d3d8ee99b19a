"""Find licence notices in texts, paragraph by paragraph.

A logistic regression over sparse word n-grams names the licence family of each
line. It is trained on the notices below, cut and mixed with other words, against
lines of the corpus itself. A family counts only where its probability exceeds
what ordinary lines reach, and where the words of one of its notices are there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sampling import first_in_hash_order
from ledgerline.llm.shingles import hash_words, mix

#: Usual notices of each licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy at apache.org/licenses/LICENSE-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "Licensed under CC BY-NC 4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "Licensed under CC BY-SA 4.0"],
    "GPL": ["licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
FAMILIES = [*NOTICES]
#: Lines of the corpus that training reads at most, and rows that they come from.
SAMPLE_LINES, SAMPLE_TEXTS = 4_000, 500
#: Cells into which n-grams of one to three words are hashed.
CELLS = 1 << 16
#: Share of a notice's word pairs that a line must hold.
CONFIRMED = 0.7

_BETWEEN = np.array([not (chr(b).isalnum() or b >= 128) if b < 128 else False for b in range(256)])


def _grams(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells of all n-grams within a line, with the line."""
    rolling = np.zeros(len(words), np.uint64)
    for n in range(1, 4):
        if len(words) >= n:
            rolling = rolling[:len(words) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + words[n - 1:]
            inside = owner[:len(words) - n + 1] == owner[n - 1:]
            yield (mix(rolling[inside]) >> np.uint64(48)).astype(np.int64), owner[:len(words) - n + 1][inside]


def _lines(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all lines of all texts, the line of each, and how many lines come before each text."""
    lines = [(text or "").split("\n") for text in texts]
    raw = [line.encode() for own in lines for line in own]
    words, _, ends = hash_words(raw, _BETWEEN)
    return words, np.repeat(np.arange(len(raw)), np.diff(ends, prepend=0)), np.concatenate([[0], np.cumsum([len(own) for own in lines])])


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` and ``bias`` for every family and, last, none; ``threshold`` is what a family must exceed."""

    weights: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, words: np.ndarray, owner: np.ndarray, lines: int) -> np.ndarray:
        logits = np.zeros((lines, len(self.bias)))
        count = np.maximum(np.bincount(owner, minlength=lines), 1)
        for cells, line in _grams(words, owner):
            for k in range(len(self.bias)):
                logits[:, k] += np.bincount(line, self.weights[cells, k], lines)
        logits = logits / np.sqrt(count)[:, None] + self.bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)


def corpus_lines(df: DataFrame, key: str, text: str = "text", rows: int = SAMPLE_TEXTS, most: int = SAMPLE_LINES) -> list[str]:
    """At most ``most`` lines with words from the first ``rows`` texts in hash order of ``key``."""
    lines = first_in_hash_order(df, key, rows).select(F.explode(F.split(text, "\n")).alias("line")).where(F.length(F.trim("line")) > 0)
    return [row["line"] for row in lines.limit(most).collect()]


def fit(lines: list[str], epochs: int = 40, copies: int = 40, rate: float = 0.5, seed: int = 3) -> LicenceModel:
    """Train on the notices and ordinary ``lines``; every fourth line only sets the threshold.

    Lines that hold a notice are left out of the ordinary ones.
    """
    random = np.random.default_rng(seed)
    lines = [line for line, families in zip(lines, _confirmed(lines)) if not families]
    held, others = lines[::4], [line for i, line in enumerate(lines) if i % 4]
    filler = np.array(" ".join(others).split() or ["and"])
    texts, labels = list(others), [len(FAMILIES)] * len(others)
    for k, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            for copy in range(copies):
                words = [w for w in notice.split() if copy == 0 or random.random() > 0.05]
                before, after = random.integers(0, 1 + 12 * (copy > copies // 2), 2)
                texts.append(" ".join([*random.choice(filler, before), *words, *random.choice(filler, after)]))
                labels.append(k)
    words, owner, _ = _lines([text.replace("\n", " ") for text in texts])
    count = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    cell, line = (np.concatenate(parts) for parts in zip(*_grams(words, owner)))
    # Only n-grams of the notices get weights; a line without any is left to the bias.
    known = np.zeros(CELLS, bool)
    for cells, _ in _grams(*_lines([notice for notices in NOTICES.values() for notice in notices])[:2]):
        known[cells] = True
    cell, line = cell[known[cell]], line[known[cell]]
    value = 1 / np.sqrt(count[line])
    classes = len(FAMILIES) + 1
    truth = np.eye(classes)[labels]
    balance = (len(texts) / classes / np.maximum(truth.sum(axis=0), 1))[labels]
    weights, bias, steps = np.zeros((CELLS, classes)), np.zeros(classes), np.full((CELLS, classes), 1e-3)
    for _ in range(epochs):
        logits = np.stack([np.bincount(line, weights[cell, k] * value, len(texts)) for k in range(classes)], 1) + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) * balance[:, None] / len(texts)
        slope = np.stack([np.bincount(cell, error[line, k] * value, CELLS) for k in range(classes)], 1) + 1e-6 * weights
        steps += slope**2
        weights -= rate * slope / np.sqrt(steps)
        bias -= rate * error.sum(axis=0)
    model = LicenceModel(weights.astype(np.float32), bias, 0.5)
    words, owner, _ = _lines(held)
    ordinary = model.probabilities(words, owner, len(held))[:, :-1].max(axis=1) if held else np.zeros(1)
    return LicenceModel(model.weights, bias, max(0.5, float(np.quantile(ordinary, 0.999))))


def _pairs(text: str) -> set[int]:
    words, owner, _ = _lines([text.replace("\n", " ")])
    return set(mix(words[:-1] * np.uint64(3) + words[1:]).tolist()) if len(words) > 1 else set(words.tolist())


_NOTICE_PAIRS = {family: [_pairs(notice) for notice in notices] for family, notices in NOTICES.items()}


def _confirmed(lines: list[str]) -> list[set[str]]:
    """The families of which each line holds most of a notice."""
    found = []
    for line in lines:
        own = _pairs(line)
        found.append({f for f, notices in _NOTICE_PAIRS.items() if any(len(n & own) >= CONFIRMED * len(n) for n in notices)})
    return found


def scan(df: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of each whole text: ``key``, ``n_lines`` and ``notices``.

    ``notices`` lists line number (from 0), family and probability. NULL counts as one empty line.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start:start + 500]
                words, owner, begins = _lines(rows["text"].tolist())
                chance = model.probabilities(words, owner, begins[-1])
                likely = np.flatnonzero(chance[:, :-1].max(axis=1) > model.threshold)
                texts = np.searchsorted(begins, likely, side="right") - 1
                notices: list[list] = [[] for _ in range(len(rows))]
                for line, i in zip(likely.tolist(), texts.tolist()):
                    at, family = line - int(begins[i]), FAMILIES[int(chance[line, :-1].argmax())]
                    if family in _confirmed([rows["text"].iat[i].split("\n")[at]])[0]:
                        notices[i].append({"line": at, "family": family, "probability": float(chance[line, :-1].max())})
                yield pd.DataFrame({"key": rows["key"], "n_lines": np.diff(begins), "notices": notices})

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"key {kind}, n_lines long, notices array<struct<line:int,family:string,probability:double>>").withColumnRenamed("key", key)
