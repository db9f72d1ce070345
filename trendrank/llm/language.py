"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.llm.grams import Tally, gram_codes, letters

SIZES = (1, 2, 3)
UNDETERMINED = "und"


def _gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(gram_codes(letters(text or ""), SIZES), return_counts=True)


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", length: int = 400) -> DataFrame:
    """The ``length`` most frequent n-grams of each language: lang, gram, place (from 0).

    All rows with a language count.  Each task sums its own texts first, so a
    dominant language sends no more rows than its distinct n-grams.  Rows
    without a language or text add nothing; ties are placed by gram code.
    """

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, Tally] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_lang.setdefault(name, Tally()).add(*_gram_counts(value.as_py()))
        for name, tally in by_lang.items():
            codes, counts = tally.merge()
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(counts[:, 0])], ["lang", "gram", "n"])

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = known.mapInArrow(tallies, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < length).select("lang", "gram", "place")


class Profiles:
    """Language profiles in memory, as a table of places by language and n-gram."""

    def __init__(self, rows: list[tuple[str, int, int]], length: int):
        self.length = length
        self.langs = sorted({r[0] for r in rows})
        self.grams = np.unique(np.array([r[1] for r in rows], np.int64))
        self.places = np.full((len(self.langs), len(self.grams) + 1), length, np.float32)
        for name, gram, place in rows:
            self.places[self.langs.index(name), np.searchsorted(self.grams, gram)] = place

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is nearest by out-of-place distance, and by what share the next one is farther."""
        codes, counts = _gram_counts(text)
        if not len(codes) or not self.langs:
            return UNDETERMINED, 0.0
        order = np.lexsort((codes, -counts))[:self.length]
        codes, counts = codes[order], counts[order]
        # N-grams that are equally frequent share the middle of their places.
        _, group, size = np.unique(-counts, return_inverse=True, return_counts=True)
        place = (np.cumsum(size) - (size + 1) / 2)[group]
        at = np.searchsorted(self.grams, codes)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != codes)] = len(self.grams)
        theirs = self.places[:, at]
        distance = np.where(theirs == self.length, self.length, np.abs(theirs - place)).sum(axis=1)
        best = int(np.argmin(distance))
        others = np.delete(distance, best)
        farther = others.min() if len(others) else self.length * len(codes)
        return self.langs[best], float(1 - distance[best] / farther) if farther else 0.0


def identify_language(text: Column, profiles: DataFrame, length: int = 400) -> Column:
    """A struct of lang_pred and score (0 to 1) for a text column.

    ``profiles`` comes from ``language_profiles`` with the same ``length``; it
    holds at most that many rows for each language and is sent to every task.
    Null texts, texts without a letter and an empty set of profiles give
    ``und`` with score 0.
    """
    table = Profiles([tuple(r) for r in profiles.select("lang", "gram", "place").collect()], length)

    @F.arrow_udf("lang_pred string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        found = [table.guess(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return guess(text)
