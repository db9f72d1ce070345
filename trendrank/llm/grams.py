"""Character n-grams of whole texts as 64-bit codes, and sums over them."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np

SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def characters(text: str) -> np.ndarray:
    """Code points of the text in lower case, with one space between words and at both ends."""
    return np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le"), "<u4")


def letters(text: str) -> np.ndarray:
    """Code points of the text in lower case between two spaces, with a space for whatever is no letter."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    return np.where(_is_letter()[chars], chars, np.uint32(SPACE))


def gram_codes(chars: np.ndarray, sizes: tuple[int, ...]) -> np.ndarray:
    """A code for each n-gram of the given sizes that lies within a word, which may include the spaces around it."""
    letter = chars != SPACE
    found = []
    for n in sizes:
        count = len(chars) - n + 1
        if count <= 0:
            continue
        code = chars[:count].astype(np.uint64) + np.uint64(n)
        for i in range(1, n):
            code *= _FACTOR
            code += chars[i:count + i]
        inside = letter[1:count + 1].copy() if n > 2 else letter[:count] | letter[n - 1:count + n - 1]
        for i in range(2, n - 1):
            inside &= letter[i:count + i]
        code = code[inside]
        code *= _FACTOR
        code ^= code >> _SHIFT
        found.append(code)
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


class Tally:
    """Sums by code, merged whenever ``room`` entries have come together."""

    def __init__(self, columns: int = 1, room: int = 1_000_000):
        self.columns, self.room = columns, room
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """``counts``: a row for each code, a column for each sum."""
        self.parts.append((codes, counts.reshape(len(codes), self.columns)))
        self.waiting += len(codes)
        if self.waiting >= self.room:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """All codes so far with their sums."""
        if not self.parts:
            return np.empty(0, np.int64), np.empty((0, self.columns), np.int64)
        codes, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
        if len(first):
            codes, counts = codes[first], np.add.reduceat(counts[order], first, axis=0)
        self.parts, self.waiting = [(codes, counts)], 0
        # Room for as much again, so that merging stays a small part of the work.
        self.room = max(self.room, 2 * len(codes))
        return codes, counts
