"""A sparse document-term matrix over one dictionary of all words.

Tasks turn their documents into shards: blocks of rows in compressed sparse row
form, whose columns are places in the shard's own word list.  The different
words of all shards, sorted, are the dictionary; a word's number is its place in
it.  Only word lists are shuffled to look the numbers up, once a shard for each
word, so a word that stands in every text costs one row a shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.operators.ordering import with_position
from trendrank.operators.staging import stored

#: A shard ends with the document that brings it to so many entries.
SHARD_ENTRIES = 500_000


class _Places(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def _shards(docs: DataFrame, text: str, keep: Sequence[str], entries: int) -> DataFrame:
    """Shards with columns rows (the ``keep`` columns of each document), starts, terms, counts and words."""
    kept = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, terms, counts, starts, first = _Places(), [], [], [0], 0
            for at, value in enumerate(batch.column(1), 1):
                # Splits at space and U+0009 to U+000D, as only these are blank in bytes.
                own = [places[word] for word in (value.as_py() or "").encode().split()]
                found, times = np.unique(np.array(own, np.int32), return_counts=True)
                terms.append(found)
                counts.append(times)
                starts.append(starts[-1] + len(found))
                if starts[-1] >= entries or at == len(batch):
                    columns = [np.array(starts), np.concatenate(terms), np.concatenate(counts)]
                    rows = pa.ListArray.from_arrays(pa.array([0, at - first], pa.int32()), _whole(batch.column(0).slice(first, at - first)))
                    words = pa.array([list(places)], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
                    yield pa.RecordBatch.from_arrays([rows, *[pa.array([c.astype(np.int32)], pa.list_(pa.int32())) for c in columns], words],
                                                     ["rows", "starts", "terms", "counts", "words"])
                    places, terms, counts, starts, first = _Places(), [], [], [0], at

    row = kept.schema["row"].dataType.simpleString()
    return kept.mapInArrow(build, f"rows array<{row}>, starts array<int>, terms array<int>, counts array<int>, words array<string>")


def _whole(part: pa.Array) -> pa.Array:
    """A copy of a slice that starts at place 0, as list arrays need."""
    return pa.concat_arrays([part])


def term_matrix(docs: DataFrame, keep: Sequence[str], text: str = "text", shard_entries: int = SHARD_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """The matrix and the dictionary of the words in a column of texts; words lie between blanks and differ by case.

    Matrix: one row per shard with ``rows`` (the ``keep`` columns of its
    documents), ``starts`` (where each document's entries begin, and the end of
    the last), ``terms`` (word numbers) and ``counts``.  Dictionary: ``word,
    term``, from 1.  A null text has no words, repeated rows are rows of their
    own, and an empty table gives two empty ones.
    """
    shards = stored(_shards(docs, text, keep, shard_entries).withColumn("shard", F.monotonically_increasing_id()), "shards")
    listed = shards.select("shard", F.posexplode("words").alias("place", "word"))
    dictionary = with_position(listed.select("word").distinct(), ["word"], position="term")
    numbers = listed.join(dictionary, "word").groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("numbers"))

    @F.arrow_udf("array<bigint>")
    def numbered(terms: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.array([_numpy(known)[_numpy(own)] for own, known in zip(terms, numbers)], pa.list_(pa.int64()))

    known = F.coalesce("numbers", F.array().cast("array<bigint>"))
    matrix = shards.drop("words").join(numbers, "shard", "left").select("rows", "starts", numbered("terms", known).alias("terms"), "counts")
    return matrix, dictionary


def _numpy(value: pa.ListScalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each document's kept columns with ``n_words`` (its row's sum) and ``n_different`` (its row's entries that aren't 0)."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, counts in zip(*batch.columns):
                begin, upto = _numpy(starts), np.r_[0, np.cumsum(_numpy(counts), dtype=np.int64)]
                filled = np.r_[0, np.cumsum(_numpy(counts) != 0, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([_whole(rows.values), *[pa.array(np.diff(x[begin])) for x in (upto, filled)]], ["row", "n_words", "n_different"])

    row = matrix.schema["rows"].dataType.elementType.simpleString()
    return matrix.select("rows", "starts", "counts").mapInArrow(totals, f"row {row}, n_words bigint, n_different bigint").select("row.*", "n_words", "n_different")
