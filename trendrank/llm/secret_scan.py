"""Finds credentials in texts: by fixed patterns, and by formats inferred from the credentials that those find.

A format is a probabilistic automaton over classes of characters.  It starts
as the prefix tree of a kind's credentials; states at the same place whose ways
on are statistically alike are merged, so random parts become one state a
place, and fixed prefixes and lengths stay.  Each token of a text that is as long
as a credential is then scored by its likelihood under every format.
"""

from __future__ import annotations

import functools
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Kinds in the order in which spans with the same start are listed; the last are those found by format.
KINDS = ("assign", "access", "hex", "format")

#: Tokens with a letter and a digit from this length on are always scored, shorter ones if credentials are as short.
LONG = 16
_CLASSES = str.maketrans({**{c: "0" for c in "0123456789"}, **{c: "a" for c in "abcdef"}, **{c: "z" for c in "ghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEF"}, **{c: "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"}})


@functools.cache
def candidate(least: int) -> re.Pattern:
    """Tokens of at least so many characters with a letter and a digit."""
    return re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}" % least)


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, credential) of what the fixed patterns find, in code points."""
    found = []
    lower = text.lower()
    if any(w in lower for w in WORDS):
        found += [(m.start(), m.end(), "assign", m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex", m[0]) for m in HEX.finditer(text)]
    return found


class Format:
    """A probabilistic automaton of one kind of credential."""

    def __init__(self, credentials: list[str], confidence: float = 0.05):
        self.shortest = min(map(len, credentials), default=LONG)
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]  # ways on; "" counts ends
        for credential in credentials:
            state = 0
            for c in credential.translate(_CLASSES):
                self.count[state][c] = self.count[state].get(c, 0) + 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                state = self.next[state][c]
            self.count[state][""] = self.count[state].get("", 0) + 1
        self.spread = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        scores = sorted(self.score(c) for c in credentials)
        self.least = scores[len(scores) // 100] if scores else math.inf

    def _alike(self, a: int, b: int) -> bool:
        """Whether the ways on from two states, and from those they lead to, differ by no more than chance allows."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            if a == b:
                continue
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            bound = self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound >= 1:  # too few to tell, here and further on
                continue
            for c in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > bound:
                    return False
            waiting += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            for c, n in self.count[tree].items():
                self.count[into][c] = self.count[into].get(c, 0) + n
            for c, child in self.next[tree].items():
                if c in self.next[into]:
                    waiting.append((self.next[into][c], child))
                else:
                    self.next[into][c] = child

    def _merge_states(self) -> None:
        """Merge alike states place by place, and number those that are left.

        States at different places stay apart: most have too few examples to
        tell them from others, and merging them would lose the length.
        """
        level, states = [0], [0]
        while level:
            ways = [(parent, c, child) for parent in level for c, child in self.next[parent].items()]
            kept: list[int] = []
            # Those with the most examples come first, so that rare ones join a state that is well known.
            for parent, c, child in sorted(ways, key=lambda way: (-sum(self.count[way[2]].values()), way)):
                like = next((state for state in kept if self._alike(state, child)), None)
                if like is None:
                    kept.append(child)
                else:
                    self.next[parent][c] = like
                    self._fold(like, child)
            states += kept
            level = kept
        number = {state: i for i, state in enumerate(states)}
        self.count = [self.count[state] for state in states]
        self.next = [{c: number[child] for c, child in self.next[state].items()} for state in states]

    def score(self, token: str) -> float:
        """Log2 likelihood a character, its end included; minus infinity if the format has no such way."""
        state, total = 0, 0.0
        for c in [*token.translate(_CLASSES), ""]:
            n = self.count[state].get(c)
            if not n:
                return -math.inf
            total += math.log2(n / sum(self.count[state].values()))
            state = self.next[state].get(c, state)
        return total / (len(token) + 1)


def infer_formats(docs: DataFrame, text: str = "text", sample: int = 1000) -> dict[str, Format]:
    """A format for each kind of credential that the fixed patterns find in any text.

    Each is inferred from at most ``sample`` different credentials of the kind,
    which a hash picks.  Values without a digit are left out, since words
    follow "token:" too.  Null texts have none, and a kind without any has no format.
    """

    @F.arrow_udf("array<struct<kind: string, credential: string>>")
    def credentials(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": s[2], "credential": s[3]} for s in known_spans(value.as_py() or "") if re.search("[0-9]", s[3])] for value in texts],
                        pa.list_(pa.struct([("kind", pa.string()), ("credential", pa.string())])))

    order = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("credential"), "credential"))
    found = docs.select(F.inline(credentials(F.col(text)))).distinct().withColumn("place", order).where(F.col("place") <= sample)
    by_kind: dict[str, list[str]] = {}
    for row in found.orderBy("kind", "place").collect():
        by_kind.setdefault(row["kind"], []).append(row["credential"])
    return {kind: Format(credentials) for kind, credentials in by_kind.items()}


def scan(text: str, formats: dict[str, Format]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all credentials, by start and kind; tokens found by format overlap no other span."""
    found = [s[:3] for s in known_spans(text)]
    taken = sorted(found)
    least = min([LONG, *(f.shortest for f in formats.values())])
    for m in candidate(least).finditer(text):
        if not any(s < m.end() and m.start() < e for s, e, _ in taken) and any(f.score(m[0]) >= f.least for f in formats.values()):
            found.append((m.start(), m.end(), "format"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, formats: dict[str, Format]) -> Column:
    """All credentials of a text as an array of structs (start, end, kind), in code points; null counts as empty."""

    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in scan(value.as_py() or "", formats)] for value in texts],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))

    return spans(text)


def redacted(text: Column, formats: dict[str, Format]) -> Column:
    """The text with each credential replaced by ``[REDACTED]``; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if value is None else _without(value, scan(value, formats)) for value in (v.as_py() for v in texts)], pa.string())

    return redact(text)


def _without(text: str, spans: list[tuple[int, int, str]]) -> str:
    parts, done = [], 0
    for start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], "[REDACTED]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
