"""SentencePiece BPE encoding by a table of last tokens, and decoding.

BPE has one encoding per text, and each prefix of an encoding is the encoding
of the text before it.  So every prefix of a text has one last token.  An
automaton lists the pieces that end at each character; the last token is the
one that is compatible with the last token of the prefix before it, where two
tokens are compatible if BPE leaves their joined text as exactly those two.
The ids are then read off backwards.  The work is linear in the text, whatever
its length, and no merge queue is kept.
"""

from __future__ import annotations

import math
import re
import struct
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"

#: Segments and token pairs remembered by a Python worker before it starts afresh.
REMEMBERED = 1_000_000

#: Two ids make one key: first * PAIR + second.
PAIR = 1 << 32


def merged(text: str, scores: dict[str, float], parts_left: int = 1) -> list[str]:
    """BPE as defined: join the adjacent pair with the best score, leftmost first, until none or ``parts_left`` are left."""
    parts = list(text)
    while len(parts) > parts_left:
        best, at = max((scores.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == float("-inf"):
            break
        parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
    return parts


class PieceTable(dict):
    """Maps a segment of normalized text to its ids as little-endian 32-bit integers."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.get_piece_size())
        plain = [i for i in ids if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.pieces = {i: lib.id_to_piece(i) for i in plain}
        self.scores = {self.pieces[i]: lib.get_score(i) for i in plain}
        self.byte_ids = [struct.pack("<I", lib.piece_to_id(f"<0x{b:02X}>")) for b in range(256)]
        self.halves: dict[str, tuple[str, str]] = {}  # what the last merge of a piece joined
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            halves = merged(piece, self.scores, parts_left=2)
            if len(halves) <= 2:  # else BPE never makes this piece
                self.automaton.add_word(piece, (i, len(piece)))
                if len(halves) == 2 and all(len(h) == 1 or self.scores[h] > self.scores[piece] for h in halves):
                    self.halves[piece] = tuple(halves)
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.packed = [struct.pack("<I", i) for i in ids]
        # Segments end where no piece goes on, so they can be encoded apart: after a letter or
        # digit with neither behind it, before a space, around a line break.
        inner = re.escape("_" + "".join({a for piece in self.scores for a, b in zip(piece, piece[1:]) if a.isalnum() and not b.isalnum()}))
        word, other = rf"[^\W{inner}]", rf"(?:[^\w{SPACE}\n]|[{inner}])"
        self.segments = re.compile(f"{SPACE}*{other}*{word}+|{SPACE}*{other}+|{SPACE}+|\n")
        if not all(self.segments.fullmatch(piece) for piece in self.scores):
            self.segments = re.compile(".+", re.S)

    def fits(self, pair: int) -> bool:
        """Whether BPE leaves the two pieces, joined, as these two; remembered for the next time."""
        if len(self.compatible) >= self.remembered:
            self.compatible.clear()
        first, second = divmod(pair, PAIR)
        known = self.compatible[pair] = self.stay_apart(self.pieces[first], self.pieces[second])
        return known

    def stay_apart(self, a: str, b: str) -> bool:
        """Undo the merges of both pieces, latest first, and look for one across their border that was due before."""
        scores, whole, undone = self.scores, (a, b), float("-inf")
        while True:
            across = scores.get(a + b)
            if across is not None and across >= undone:
                return False
            if len(a) == 1 and len(b) == 1:
                return True
            if len(a) > 1 and (len(b) == 1 or scores[a] < scores[b]):
                if a not in self.halves:
                    break
                # Of equal scores the leftmost is merged first, here the one within a.
                undone, a = math.nextafter(scores[a], math.inf), self.halves[a][1]
            else:
                if b not in self.halves:
                    break
                undone, b = scores[b], self.halves[b][0]
        return merged("".join(whole), scores) == list(whole)  # pieces whose halves score no better than they do

    def __missing__(self, segment: str) -> bytes:
        compatible = self.compatible
        size = len(segment)
        last, start = [-1] * size, list(range(-1, size - 1))  # last token (-1: a character without a piece), end of the one before
        done = -1
        for end, (piece, length) in self.automaton.iter(segment):
            if end != done:  # else the last token is known
                at = end - length
                before = last[at] if at >= 0 else -1
                if before >= 0:
                    pair = before * PAIR + piece
                    known = compatible.get(pair)
                    if not (self.fits(pair) if known is None else known):
                        continue
                last[end], start[end], done = piece, at, end
        found, end = [], size - 1
        while end >= 0:
            piece = last[end]
            found.append(self.packed[piece] if piece >= 0 else b"".join([self.byte_ids[b] for b in segment[end].encode()]))
            end = start[end]
        found.reverse()
        ids = b"".join(found)
        if size <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text with begin and end ids, as little-endian 32-bit integers."""
        normal = (SPACE + text.replace(" ", SPACE)) if text else ""
        body = b"".join(map(self.__getitem__, self.segments.findall(normal)))
        return struct.pack("<I", self.library.bos_id()) + body + struct.pack("<I", self.library.eos_id())

    def decode(self, ids: bytes) -> str:
        return self.library.decode(memoryview(ids).cast("I").tolist())


def encode_texts(text: Column, model: bytes, remembered: int = REMEMBERED) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers in a row; null counts as empty, which has begin and end.

    Fewer ``remembered`` segments take less memory and more time.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        table = piece_table(model, remembered)
        pa.default_memory_pool().release_unused()  # what earlier steps left in this worker
        return pa.array([table.encode(value.as_py() or "") for value in texts], pa.binary())

    return encode(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text of ids as ``encode_texts`` returns them; null stays null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        table = piece_table(model)
        return pa.array([None if value is None else table.decode(value) for value in rows.to_pylist()], pa.string())

    return decode(ids)


@lru_cache(maxsize=2)
def piece_table(model: bytes, remembered: int = REMEMBERED) -> PieceTable:
    """One table for all tasks of a Python worker."""
    return PieceTable(model, remembered)
