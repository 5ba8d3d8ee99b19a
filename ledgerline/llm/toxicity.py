"""Toxicity scores from bags of subwords.

Every word is a bag of character n-grams, so a misspelling still shares most
of its vectors with the word it hides. A text is the average of its words'
vectors, which a linear softmax turns into a probability. Vectors and softmax
are trained together, on a bounded sample of labelled texts; scoring reads
every whole text in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Lengths of the character n-grams of a word, its two edge marks included.
GRAMS = (3, 4, 5, 6)
#: Rows of the vector table; n-grams are hashed into it.
BUCKETS = 1 << 17
#: Labelled texts that training reads at most.
SAMPLE_TEXTS = 3_000
#: Words whose scores a task keeps for reuse.
KNOWN_WORDS = 300_000

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class SubwordModel:
    """``weights`` holds each n-gram's share of the log-odds, ``bias`` what an empty text has."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        bucket, owner = subwords(words)
        return np.bincount(owner, self.weights[bucket], len(words))


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every word, and the index of its word."""
    code = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    buckets, owners = [], []
    rolling = np.zeros(len(code), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        if len(code) < n:
            break
        rolling = rolling[:len(code) - n + 1] * np.uint64(0x100000001B3) + code[n - 1:] + np.uint64(n)
        if n in GRAMS:
            inside = word[:len(code) - n + 1] == word[n - 1:]
            mixed = rolling[inside] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32))
            owners.append(word[:len(code) - n + 1][inside].astype(np.int32))
    return (np.concatenate(buckets), np.concatenate(owners)) if buckets else (np.zeros(0, np.int32), np.zeros(0, np.int64))


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the given runs, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def training_texts(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                   most: int = SAMPLE_TEXTS) -> pd.DataFrame:
    """Distinct words with their counts and the label, of at most ``most`` labelled texts.

    The sample is the first rows of ``labels`` in hash order of ``key``; only
    labels 0 and 1 count. NULL texts have no words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [pd.Series(_words(t), dtype=object).value_counts(sort=False) for t in batch["text"]]
            yield pd.DataFrame({"words": [list(c.index) for c in counts], "times": [c.tolist() for c in counts],
                                "label": batch["label"]})

    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
              .orderBy(F.xxhash64("key"), "key", "label").limit(most))
    return (texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
            .select("text", "label").mapInPandas(count, "words array<string>, times array<int>, label int").toPandas())


def _telling(held_by: np.ndarray, positives: float, texts: int, min_texts: int, least_evidence: float) -> np.ndarray:
    """Emphasis of each n-gram: 0 unless its texts differ in their labels from all texts, and more if it is rare.

    ``held_by`` counts the texts of either label that hold it. The difference
    is measured in standard deviations of what chance would give.
    """
    held, share = held_by.sum(axis=0), positives / texts
    chance = np.sqrt(np.maximum(held * share * (1 - share) * (1 - held / texts), 1e-9))
    telling = (held >= min_texts) & (np.abs(held_by[1] - held * share) >= least_evidence * chance)
    return np.where(telling, np.sqrt(texts / np.maximum(held, 1)), 0.0)


def fit(texts: pd.DataFrame, dimensions: int = 8, epochs: int = 12, batch: int = 250, rate: float = 0.3,
        min_texts: int = 10, least_evidence: float = 4.0, seed: int = 7) -> SubwordModel:
    """Train vectors and softmax together, by mini-batches with a step size for each parameter.

    N-grams in fewer than ``min_texts`` texts, and those that tell nothing
    about the label, get no vector, so that texts aren't learnt by heart.
    Without texts of both labels, the smoothed share of label 1 scores every text.
    """
    label = texts["label"].to_numpy(np.float64)
    prior = (label.sum() + 0.5) / (len(label) + 1.0)
    bias = float(np.log(prior / (1 - prior)))
    if not 0 < label.sum() < len(label):
        return SubwordModel(np.zeros(BUCKETS, np.float32), bias)
    # The words of all texts as numbers, and the n-grams of each word, one after another.
    word, words = pd.factorize(np.concatenate([np.asarray(x, object) for x in texts["words"]]))
    times = np.concatenate([np.asarray(x, np.float32) for x in texts["times"]])
    sizes = texts["words"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    bucket, grams = _grams_of(words)
    held_by = np.zeros((2, BUCKETS))
    for i, own in enumerate(np.split(word, begins[1:])):
        held_by[int(label[i]), np.unique(bucket[runs(grams[own], grams[own + 1] - grams[own])])] += 1
    emphasis = _telling(held_by, label.sum(), len(label), min_texts, least_evidence)
    kept = np.flatnonzero(emphasis[bucket])
    bucket, grams = _by_word(bucket[kept], np.searchsorted(grams, kept, side="right") - 1, len(words))

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.01, (BUCKETS, dimensions))
    softmax = random.normal(0, 1, dimensions)
    vector_steps, softmax_steps, bias_steps = np.full(BUCKETS, 1e-6), np.full(dimensions, 1e-6), 1e-6
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(label)), -(-len(label) // batch)):
            entries = runs(begins[rows], sizes[rows])
            owner = np.repeat(np.arange(len(rows)), sizes[rows])
            weight = times[entries] / np.maximum(np.bincount(owner, times[entries], len(rows)), 1)[owner]
            held = grams[word[entries] + 1] - grams[word[entries]]
            gram = bucket[runs(grams[word[entries]], held)]
            owner, weight = np.repeat(owner, held), np.repeat(weight, held) * emphasis[gram]
            pooled = np.stack([np.bincount(owner, weight * vectors[gram, d], len(rows)) for d in range(dimensions)], 1)
            error = 1 / (1 + np.exp(-(pooled @ softmax + bias))) - label[rows]
            slope = np.bincount(gram, weight * error[owner], BUCKETS)
            touched = np.flatnonzero(slope)
            vector_steps[touched] += slope[touched] ** 2
            vectors[touched] -= (rate * slope[touched] / np.sqrt(vector_steps[touched]))[:, None] * softmax
            by_softmax = pooled.T @ error
            softmax_steps += by_softmax**2
            softmax -= 0.05 * by_softmax / np.sqrt(softmax_steps)
            bias_steps += error.sum() ** 2
            bias -= 0.05 * error.sum() / np.sqrt(bias_steps)
    return SubwordModel((emphasis * (vectors @ softmax)).astype(np.float32), float(bias))


def _grams_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of all words in their order, and where each word's begin; built in parts to save memory."""
    buckets, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for start in range(0, len(words), 20_000):
        part = words[start:start + 20_000].tolist()
        bucket, begins = _by_word(*subwords(part), len(part))
        buckets.append(bucket)
        sizes.append(np.diff(begins))
    return np.concatenate(buckets), np.cumsum(np.concatenate(sizes))


def _by_word(bucket: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams sorted by their word, and where each word's begin (one more than words)."""
    return bucket[np.argsort(owner, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=words))])


def score_texts(df: DataFrame, model: SubwordModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the probability of label 1 for each whole ``text``; NULL and empty texts get that of no words."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = df.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, values = shared.value, {}, np.zeros(0)
        for batch in batches:
            logits = np.full(batch.num_rows, model.bias)
            for start in range(0, batch.num_rows, 500):
                lists = [_words(t.as_py()) for t in batch.column(text)[start:start + 500]]
                if len(known) > KNOWN_WORDS:
                    known, values = {}, np.zeros(0)
                new = list({w for words in lists for w in words if w not in known})
                if new:
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    values = np.concatenate([values, model.word_scores(new)])
                for i, words in enumerate(lists, start):
                    if words:
                        logits[i] += values[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].mean()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-logits)))],
                                             [*batch.schema.names, score])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(score, T.DoubleType())]))
