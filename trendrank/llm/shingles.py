"""Words of whole texts and 64-bit codes of their word n-grams."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """As ``spaced_words``, but ASCII punctuation also parts words."""
    return text.translate(_PLAIN).split()


class _WordCodes(dict):
    """Codes by word; starts afresh when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 200_000:
            self.clear()
        code = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            self[word] = code
        return code


_codes = _WordCodes()


def word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))


_IN_WORD = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: A random odd number for each byte, the same for A-Z and a-z.
_BYTES = np.random.default_rng(11).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BASE = 0xC2B2AE3D27D4EB4F


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, for as many bytes as the longest text had."""

    up = down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= size:
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(2 * size, base, np.uint64)))) for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up, self.down


_powers = _Powers()


def spaced_word_codes(text: bytes) -> np.ndarray:
    """Codes of the words that ``spaced_words`` finds, without a Python object for each.

    They differ from those of ``word_codes``.  A word's code is a polynomial of its
    bytes, read off running sums; long words, for which these are weak, are hashed one by one.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    up, down = _powers.upto(len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:len(data)], dtype=np.uint64)))
    codes = (sums[end] - sums[start]) * down[start]
    for i in np.flatnonzero(end - start > 64):
        codes[i] = xxhash.xxh3_64_intdigest(text[start[i]:end[i]].lower())
    codes ^= codes >> _SHIFT
    return codes * _FACTOR


def plain_word_codes(text: bytes) -> np.ndarray:
    """As ``spaced_word_codes``, for the words that ``plain_words`` finds."""
    return spaced_word_codes(text.translate(_PLAIN))


def shingle_codes(words: list[bytes], size: int) -> np.ndarray:
    """A code for each run of ``size`` words, in order; a shorter text is one run, an empty one has none."""
    return run_codes(word_codes(words), size)


def run_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """As ``shingle_codes``, from the codes of the words."""
    count = max(len(codes) - size + 1, min(len(codes), 1))
    total = np.full(count, min(size, len(codes)), np.uint64)
    for i in range(min(size, len(codes))):
        total = (total ^ codes[i:count + i]) * _FACTOR
        total ^= total >> _SHIFT
    return total
