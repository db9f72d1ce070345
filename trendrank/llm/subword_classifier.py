"""A text classifier over learned vectors of hashed words and character n-grams.

A text is the mean of the vectors of its words and of their n-grams, followed by
a softmax layer over two labels.  Both are trained together, text by text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (2, 3, 4)

#: Words whose values a Python worker remembers before it starts afresh.
REMEMBERED = 200_000

#: Stands for a word that repeats the one before it.  No word has a blank in it.
REPEATED = b" "


class Remembered(dict):
    """Calls a function once for each word, while there is room."""

    def __init__(self, make: Callable):
        self.make = make

    def __missing__(self, word: bytes):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = self.make(word)
        return value


def subwords(word: bytes, buckets: int) -> np.ndarray:
    """Hashes of a word and of the character n-grams in it, its ends marked, so that unseen words have known parts."""
    if word == REPEATED:
        return np.array([crc32(word) % buckets])
    marked = f"<{word.decode()}>"
    parts = [marked, *(marked[i:i + n] for n in SIZES for i in range(len(marked) - n + 1))]
    return np.array([crc32(part.encode()) % buckets for part in parts])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; those equal to the word before them all become the same one."""
    words = (text or "").encode().split()
    return words[:1] + [REPEATED if word == before else word for before, word in zip(words, words[1:])]


@dataclass
class SubwordModel:
    """``values``: what each bucket adds to the logit of label 1, being its vector times the output layer."""

    values: np.ndarray
    intercept: float
    words: Remembered = field(init=False)

    def __post_init__(self):
        self.words = Remembered(self.value_of)

    def __reduce__(self):
        return SubwordModel, (self.values, self.intercept)

    def value_of(self, word: bytes) -> tuple[float, int]:
        own = self.values[subwords(word, len(self.values))]
        return float(own.sum()), len(own)

    def score(self, text: str | None) -> float:
        known = list(map(self.words.__getitem__, words_of(text)))
        total = self.intercept + sum(v for v, _ in known) / max(1, sum(n for _, n in known))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most so many labelled documents, which a hash of the id picks.

    Labels other than 0 and 1 are ignored; of several texts with one id the least
    counts, and null texts are empty.  Labels are picked before any text is read,
    so no text but theirs is shuffled.
    """
    own = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    picked = own.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def fit_subwords(docs: DataFrame, labels: DataFrame, label: str = "quality", fit_rows: int = 4000, buckets: int = 1 << 17,
                 width: int = 8, rounds: int = 5, rate: float = 0.2) -> SubwordModel:
    """Learn a label of documents from at most ``fit_rows`` of those that have it (see ``labelled_sample``).

    With one label only, or none, every text gets about the share of that label
    as its score.  The driver holds the hashes of the picked texts, so
    ``fit_rows`` bounds its memory.
    """

    @F.arrow_udf("struct<bucket: array<int>, share: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        known = Remembered(lambda word: subwords(word, buckets))
        found = [np.unique(np.concatenate([np.empty(0, int), *map(known.__getitem__, words_of(t.as_py()))]), return_counts=True) for t in texts]
        return pa.array([{"bucket": ids.astype(np.int32), "share": (n / max(1, n.sum())).astype(np.float32)} for ids, n in found],
                        pa.struct([("bucket", pa.list_(pa.int32())), ("share", pa.list_(pa.float32()))]))

    rows = labelled_sample(docs, labels, label, fit_rows).select("label", F.xxhash64("text").alias("key"), features("text").alias("own"))
    table = rows.toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    texts = [(x["bucket"].values.to_numpy(), x["share"].values.to_numpy()) for x in table.column("own")]
    return _train(texts, table.column("label").to_numpy(), buckets, width, rounds, rate)


def _train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, buckets: int, width: int, rounds: int, rate: float) -> SubwordModel:
    """Stochastic gradient descent with a falling rate; each text moves the vectors that it uses."""
    make = np.random.default_rng(0)
    vectors = make.uniform(-1 / width, 1 / width, (buckets, width)).astype(np.float32)
    output = np.zeros((width, 2), np.float32)
    intercept = np.log(np.bincount(labels, minlength=2) + 0.5).astype(np.float32)
    steps = max(1, rounds * len(texts))
    for step, at in enumerate(i for _ in range(rounds) for i in make.permutation(len(texts))):
        bucket, share = texts[at]
        hidden = share @ vectors[bucket]
        logits = hidden @ output + intercept
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[at]] -= 1
        pace = rate * (1 - step / steps)
        vectors[bucket] -= (pace * len(bucket) * share)[:, None] * (output @ error)
        output -= pace * np.outer(hidden, error)
        intercept -= 0.1 * pace * error
    difference = output[:, 1] - output[:, 0]
    return SubwordModel((vectors @ difference).astype(float), float(intercept[1] - intercept[0]))


def label_probability(text: Column, model: SubwordModel) -> Column:
    """The probability (0 to 1) that a text has label 1.  Null counts as empty; an empty text gets the model's prior."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value.as_py()) for value in texts], pa.float64())

    return score(text)
