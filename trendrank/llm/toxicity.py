"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendrank.llm.grams import Tally, characters, gram_codes

SIZES = (3, 4, 5)

#: Keeps the sum over a text's n-grams small, so that training takes even steps.
SCALE = 0.1


def _gram_set(text: str | None) -> np.ndarray:
    return np.unique(gram_codes(characters(text or ""), SIZES))


@dataclass
class ToxicityModel:
    """Weights by n-gram code; ``prior`` is the logit of the label's share."""

    grams: np.ndarray  # sorted
    ratios: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, text: str | None) -> np.ndarray:
        """Places in ``grams`` of those that the text has."""
        if not len(self.grams):
            return np.empty(0, np.int64)
        codes = gram_codes(characters(text or ""), SIZES)
        at = np.searchsorted(self.grams, codes)
        at[at == len(self.grams)] = 0
        return np.unique(at[self.grams[at] == codes])

    def score(self, text: str | None) -> float:
        """The probability of the label.  An n-gram counts the same in texts of every length."""
        own = self.features(text)
        total = self.prior + SCALE * (self.ratios[own] * self.weights[own]).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def gram_ratios(rows: DataFrame, all_yes: int, all_no: int, features: int) -> DataFrame:
    """The ``features`` n-grams that tell the label best (columns gram, ratio), from rows of text and label.

    Counts the texts with and without the label that have each n-gram, over
    all rows, and keeps those whose log-likelihood ratio against "same share
    on both sides" is largest.
    """

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier steps left in this worker
        tally = Tally(columns=2, room=250_000)
        for batch in batches:
            for value, positive in zip(batch.column(0), batch.column(1).to_pylist()):
                own = _gram_set(value.as_py())
                tally.add(own, np.tile([positive, 1 - positive], (len(own), 1)))
        codes, counts = tally.merge()
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["gram", "yes", "no"])

    def likelihood(k: Column, n: int, share: Column) -> Column:
        return F.when(k > 0, k * F.log(share)).otherwise(0) + F.when(k < n, (n - k) * F.log(1 - share)).otherwise(0)

    counts = rows.select("text", "label").mapInArrow(tallies, "gram bigint, yes bigint, no bigint").groupBy("gram").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    yes, no = F.col("yes"), F.col("no")
    share = (yes + no) / (all_yes + all_no)
    gain = likelihood(yes, all_yes, yes / all_yes) + likelihood(no, all_no, no / all_no) - likelihood(yes, all_yes, share) - likelihood(no, all_no, share)
    ratio = F.log((yes + 1) / (all_yes + 2)) - F.log((no + 1) / (all_no + 2))
    return counts.select("gram", ratio.alias("ratio"), gain.alias("gain")).orderBy(F.desc("gain"), "gram").limit(features).select("gram", "ratio")


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", features: int = 4000, fit_rows: int = 8000, steps: int = 200,
                 false_alarms: float = 0.005) -> ToxicityModel:
    """Learn from the labelled rows of a table (label 1 or 0; rows with another label or none are ignored).

    The log-count ratios come from all labelled texts but a fifth, which a hash
    keeps aside.  The weights are fitted by logistic regression on at most
    ``fit_rows`` different texts, as many with the label as without, which a hash
    picks.  The fifth kept aside sets the scale: a score of 0.5 is where about
    ``false_alarms`` of its texts without the label lie above, unless fewer do so
    anyway.  With one label only, or none, each text gets the share of that label as its
    score.  ``labelled`` is read a few times; pass a stored table rather than a join.
    """
    every = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    aside = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    rows = every.where(~aside)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    yes, no = counts.get(1, 0), counts.get(0, 0)
    prior = float(np.log((yes + 0.5) / (no + 0.5)))
    model = ToxicityModel(np.empty(0, np.int64), np.empty(0), np.empty(0), prior)
    if not (yes and no):
        return model
    best = sorted((r["gram"], r["ratio"]) for r in gram_ratios(rows, yes, no, features).collect())
    model.grams, model.ratios = np.array([b[0] for b in best], np.int64), np.array([b[1] for b in best])

    @F.arrow_udf("array<int>")
    def features_of(texts: pa.Array) -> pa.Array:
        return pa.array([model.features(value.as_py()).astype(np.int32) for value in texts], pa.list_(pa.int32()))

    # Only hashes are sorted; the texts that they pick are looked up afterwards.
    key = F.xxhash64("text")
    picked = []
    for side in (0, 1):
        own = rows.where(F.col("label") == side)
        last = own.select(key.alias("key")).distinct().orderBy("key").limit(fit_rows // 2).agg(F.max("key")).first()[0]
        chosen = own.where(key <= last).groupBy(key.alias("key")).agg(F.first("text").alias("text"))
        picked += [(r["key"], side, r["own"]) for r in chosen.select("key", features_of("text").alias("own")).collect()]
    picked.sort(key=lambda r: r[:2])
    labels = np.array([r[1] for r in picked])
    model.weights, intercept = _regression([np.array(r[2], np.int64) for r in picked], labels, model.ratios, steps)
    # The even choice of both sides is undone in the intercept.
    model.prior = intercept + prior - float(np.log(labels.sum() / (len(labels) - labels.sum())))
    cut = every.where(aside & (F.col("label") == 0)).agg(F.percentile_approx(toxicity(F.col("text"), model), 1 - false_alarms, 100_000)).first()[0]
    cut = max(cut or 0.5, model.score(None))  # an empty text says nothing, so it stays below
    if cut < 0.5:
        model.prior -= float(np.log(cut / (1 - cut))) + 1e-6
    return model


def _regression(own: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, steps: int, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam over all rows at once; rows list the features that they have."""
    size = np.array([len(x) for x in own])
    column, row = np.concatenate([*own, np.empty(0, np.int64)]).astype(np.int64), np.repeat(np.arange(len(own)), size)
    value = SCALE * ratios[column]
    weights = np.zeros(len(ratios) + 1)  # the last is the intercept
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        total = np.bincount(row, weights[column] * value, len(own)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - labels
        slope = np.append(np.bincount(column, error[row] * value, len(ratios)) / len(own) + decay * weights[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic.  Null counts as empty; an empty text gets the model's prior."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(value.as_py()) for value in texts], pa.float64())

    return score(text)
