"""Language-model scores: the probability of a text over all its segmentations into subwords.

The pieces come from an existing vocabulary.  Their weights start from its
scores and are then estimated from the words of the training texts, each
segmentation counting by its probability.  Pieces don't reach over words, so
the forward recursion runs over words, many of equal length at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.shingles import spaced_words
from trendrank.session import scratch_path

SPACE = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(44)

#: Words of at most LONGEST characters that make up at least one token in FREQUENT are sent
#: to every task; there can't be more than FREQUENT of them.
FREQUENT = 1_000_000
LONGEST = 40


class Lattice:
    """A subword vocabulary with the natural logarithm of each piece's probability."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(lib.get_piece_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        texts = {lib.id_to_piece(i): lib.get_score(i) for i in ids if not lib.is_byte(i)}
        # Byte pieces stand behind the others, in the order of their bytes.
        pieces = sorted(texts)
        codes = np.array([self._code(p) for p in pieces], np.uint64)
        order = np.argsort(codes)
        self.codes, self.longest = codes[order], max(map(len, pieces))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.codes * _FACTOR) >> _TOP] = True
        self.begins = np.zeros(1 << 20, bool)  # what some piece begins with
        starts = {p[:n] for p in pieces for n in range(1, len(p) + 1)}
        self.begins[(np.array([self._code(p) for p in starts], np.uint64) * _FACTOR) >> _TOP] = True
        scores = np.array([texts[pieces[i]] for i in order])
        # Scores of merge-based vocabularies are ranks; a rank's share falls as one over it.
        weights = 1 / (2 + np.argsort(np.argsort(-scores))) if scores.min() < -100 else np.exp(scores)
        self.logs = np.log(np.append(weights, np.full(256, weights.min())) / (weights.sum() + 256 * weights.min()))
        self.end = 0.0

    @staticmethod
    def _code(piece: str) -> int:
        code = 0
        for c in piece:
            code = (code * int(_FACTOR) + ord(c) + 1) % 2**64
        return code

    def reweigh(self, counts: np.ndarray, texts: int) -> None:
        """New weights from expected counts by piece and the number of texts; a piece that never came keeps a small one."""
        counts = counts + 0.01
        total = counts.sum() + texts + 0.01
        self.logs, self.end = np.log(counts / total), float(np.log((texts + 0.01) / total))

    def word_logs(self, words: list[bytes], times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of each word; with ``times``, also the expected count of each piece."""
        texts = [SPACE + w.decode() for w in words]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        logs, counts = np.empty(len(texts)), np.zeros(len(self.logs))
        order = np.argsort(sizes, kind="stable")
        edges = np.flatnonzero(np.diff(sizes[order], prepend=-1, append=-1)) if len(texts) else []
        for low, high in zip(edges[:-1], edges[1:]):
            size = int(sizes[order[low]])
            step = max(1, 2_000_000 // size)
            for at in range(low, high, step):
                own = order[at:min(at + step, high)]
                chars = np.frombuffer("".join([texts[i] for i in own]).encode("utf-32-le"), "<u4").reshape(len(own), size)
                logs[own] = self._forward(chars, None if times is None else times[own], counts)
        return logs, counts

    def _forward(self, chars: np.ndarray, times: np.ndarray | None, counts: np.ndarray) -> np.ndarray:
        rows, size = chars.shape
        columns = np.ascontiguousarray(chars.T).astype(np.uint64) + np.uint64(1)
        reach = np.full((size + 1, rows), -np.inf)
        reach[0] = 0
        steps = []
        for start in range(size):
            live, code = np.arange(rows), np.zeros(rows, np.uint64)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                code = code * _FACTOR + columns[end - 1][live]
                slot = (code * _FACTOR) >> _TOP
                going = self.begins[slot]
                live, code, slot = live[going], code[going], slot[going]
                maybe = np.flatnonzero(self.seen[slot])
                piece = np.minimum(np.searchsorted(self.codes, code[maybe]), len(self.codes) - 1)
                right = self.codes[piece] == code[maybe]
                own, piece = live[maybe[right]], piece[right]
                if len(own):
                    reach[end, own] = np.logaddexp(reach[end, own], reach[start, own] + self.logs[piece])
                    if times is not None:
                        steps.append((start, end, own, piece, self.logs[piece]))
                if end == start + 1 and len(own) < rows:  # characters without a piece go by their bytes
                    other = np.setdiff1d(np.arange(rows), own, assume_unique=True)
                    for c in np.unique(chars[other, start]):
                        own = other[chars[other, start] == c]
                        spelled = len(self.codes) + np.frombuffer(chr(c).encode(), np.uint8).astype(np.int64)
                        reach[end, own] = np.logaddexp(reach[end, own], reach[start, own] + self.logs[spelled].sum())
                        if times is not None:
                            steps.append((start, end, own, spelled, self.logs[spelled].sum()))
                if not len(live):
                    break
        if times is not None:
            back = np.full((size + 1, rows), -np.inf)
            back[size] = 0
            for start, end, own, piece, log in reversed(steps):
                on = log + back[end, own]
                share = np.exp(reach[start, own] + on - reach[size, own]) * times[own]
                back[start, own] = np.logaddexp(back[start, own], on)
                if len(piece) == len(own) and np.ndim(log):
                    counts += np.bincount(piece, share, len(counts))
                else:
                    np.add.at(counts, piece, share.sum())
        return reach[size]


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts (columns word, n); A-Z count as lower case.  Tasks sum before they send."""

    def tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(list(own.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                own.update(spaced_words(value.as_py() or b""))
                if len(own) > 500_000:
                    yield rows()
                    own.clear()
        yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(tallies, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(counts: DataFrame, texts: int, model: bytes, rounds: int = 2) -> Lattice:
    """Estimate piece weights from all words of a table of word and n (how often)."""
    lattice = Lattice(model)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(lattice.logs))
        for batch in batches:
            total += lattice.word_logs(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_numpy().astype(float))[1]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["piece", "n"])

    for _ in range(rounds):
        rows = counts.select("word", "n").mapInArrow(expected, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        found = np.zeros(len(lattice.logs))
        for piece, n in rows:
            found[piece] = n
        lattice.reweigh(found, texts)
    return lattice


def score_texts(docs: DataFrame, training: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores for every text of ``docs`` from what ``training`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, a row
    for each row of ``docs``.  Tokens are the words and one end for each text;
    base_score is their log10 probability by add-one counts, score that of the
    subword model.  Null counts as an empty text, which is its end alone.
    Words that are frequent in the training texts are looked up in each task,
    all others by a join.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "words")
    word_counts(training, text).write.parquet(stored)
    counts = spark.read.parquet(stored)
    ends = training.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = sums[0] + ends, sums[1] + (ends > 0)
    lattice = fit_lattice(counts, ends, model)
    least = max(1, tokens // FREQUENT + 1)
    common = (F.col("n") >= least) & (F.length("word") <= LONGEST)
    frequent = {r["word"].encode(): r["n"] for r in counts.where(common).collect()}
    end_log, end_known = float(np.log10(ends + 1)), int(ends > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log: dict[bytes, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                own = [Counter(spaced_words(value.as_py() or b"")) for value in part.column(1).cast(pa.binary())]
                if len(log) > 300_000:
                    log.clear()
                words = list(set().union(*own).difference(log))
                log.update(zip(words, lattice.word_logs(words)[0].tolist()))
                row, ids, word, times, n, known, base, total = [], [], [], [], [], [], [], []
                for key, own_id, counter in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), own):
                    usual = [(frequent[w], k) for w, k in counter.items() if w in frequent]
                    rare = [(w, k) for w, k in counter.items() if w not in frequent]
                    # A row for the text itself; no word has a space.
                    row += [key] * (len(rare) + 1)
                    word += [b" %d" % key, *[w for w, _ in rare]]
                    times += [0, *[k for _, k in rare]]
                    rest = [None] * len(rare)
                    ids += [own_id, *rest]
                    n += [sum(counter.values()) + 1, *rest]
                    known += [sum(k for _, k in usual) + end_known, *rest]
                    base += [float(sum(k * np.log10(c + 1) for c, k in usual)) + end_log, *rest]
                    total += [(sum(k * log[w] for w, k in counter.items()) + lattice.end) / np.log(10), *rest]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row, pa.int64()), pa.array(ids, part.schema.field(2).type), pa.array(word, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()), pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(total, pa.float64())],
                    ["row", "doc_id", "word", "times", "n_tokens", "known", "base", "score"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    # The id comes along with the text, since another scan of a shuffled input might number its rows otherwise.
    parts = rows.mapInArrow(score, f"row bigint, doc_id {rows.schema['doc_id'].dataType.simpleString()}, word string, times bigint, n_tokens bigint, known bigint, base double, score double")
    rare = counts.where(~common)
    total = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max_by("doc_id", "n_tokens").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        (F.sum("known") + F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))), F.lit(0))).alias("n_known"),
        (F.sum("base") + F.coalesce(F.sum(F.col("times") * F.log10(F.col("n") + 1)), F.lit(0.0))).alias("base"),
        F.max("score").alias("score"),
    )
    return total.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"), "score")
