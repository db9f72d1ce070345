"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, which
MinHash can't see.  So items are partitioned by size, and for each size class a
document is cut into overlapping windows about as long as the class's items.
An item inside a document then makes up a good part of some window, and shares
a minimum with it under one of many hash functions.  Whatever shares one is
checked exactly: the share of the item's shingles that the document has.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.llm.shingles import plain_words, shingle_codes

#: Items that are held in memory at once; more are searched for block by block.
BLOCK = 20_000
HASHES = 40


def _factors(hashes: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Minimum hashes of benchmark items, by size class."""

    def __init__(self, items: list[tuple[int, str | None]], words: int, share: float, hashes: int = HASHES):
        self.words, self.share, self.factors = words, share, _factors(hashes)
        self.ids, self.sets = [], []
        self.short: list[tuple[int, bytes]] = []  # too short for a shingle
        classes: dict[int, list[int]] = defaultdict(list)
        for item, text in items:
            parts = plain_words((text or "").encode())
            if len(parts) >= words:
                codes = np.unique(shingle_codes(parts, words))
                classes[1 << int(len(codes) - 1).bit_length()].append(len(self.ids))
                self.ids.append(item)
                self.sets.append(codes)
            elif parts:
                self.short.append((item, b" %s " % b" ".join(parts)))
        self.minima = {size: self._by_minimum(own) for size, own in classes.items()}

    def _by_minimum(self, own: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The sorted minima under all hash functions, and the items that have them."""
        minima = np.concatenate([[(self.sets[i] * factor).min() for factor in self.factors] for i in own])
        order = np.argsort(minima)
        return minima[order], np.repeat(own, len(self.factors))[order]

    def search(self, text: str | None) -> list[tuple[int, float]]:
        """Items of which the text has at least ``share`` of the shingles, with that share."""
        parts = plain_words((text or "").encode())
        found = []
        if self.short and parts:
            whole = b" %s " % b" ".join(parts)
            found = [(item, 1.0) for item, words in self.short if words in whole]
        if len(parts) < self.words or not self.minima:
            return found
        codes = shingle_codes(parts, self.words)
        near: set[int] = set()
        for factors in np.array_split(self.factors, 1 + len(codes) // 100_000):
            hashed = factors[:, None] * codes
            for size, (minima, items) in self.minima.items():
                blocks = np.minimum.reduceat(hashed, np.arange(0, len(codes), size), axis=1)
                windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
                at = np.searchsorted(minima, windows.ravel())
                hit = np.append(minima, 0)[at] == windows.ravel()
                if hit.any():
                    same = np.unique(minima[at[hit]])
                    for low, high in zip(np.searchsorted(minima, same), np.searchsorted(minima, same, "right")):
                        near.update(items[low:high].tolist())
        if near:
            own = np.unique(codes)
            for i in sorted(near):
                share = float(np.isin(self.sets[i], own).mean())
                if share >= self.share:
                    found.append((self.ids[i], share))
        return found


def benchmark_matches(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", words: int = 5, share: float = 0.8) -> DataFrame:
    """A row (doc_id, item_id, containment) for each item that a document contains.

    Containment is the share of an item's distinct ``words``-word shingles that
    the document has, case and ASCII punctuation aside.  Items with fewer words
    match where the document has them in a row; null and empty texts match
    nothing.  Repeated documents and items each get their rows.  Documents are
    read once for each ``BLOCK`` items and are not shuffled.
    """
    chosen = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(item_text).alias("text"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    blocks = max(1, -(-chosen.count() // BLOCK))
    found = None
    for block in range(blocks):
        index = ItemIndex([tuple(r) for r in chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()], words, share)
        part = rows.select("doc_id", F.inline(_search(index)("text")))
        found = part if found is None else found.union(part)
    return found


def _search(index: ItemIndex):
    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([[{"item_id": i, "containment": s} for i, s in index.search(value.as_py())] for value in texts],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return search


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", words: int = 5, share: float = 0.8) -> DataFrame:
    """The documents that contain no item, all columns kept."""
    chosen = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(item_text).alias("text"))
    blocks = max(1, -(-chosen.count() // BLOCK))
    for block in range(blocks):
        index = ItemIndex([tuple(r) for r in chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()], words, share)
        docs = docs.where(F.size(_search(index)(text)) == 0)
    return docs
