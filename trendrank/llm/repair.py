"""Repairs conversations whose turns are missing, blank, repeated, cut short or out of order.

A good conversation is empty, or an optional system turn and then user and
assistant turns in exchange, an assistant turn last.  The cheapest edits that
get there are found turn by turn: for each place in this pattern, one cheapest
list of edits that ends there.  These lists share what they have in common, as
linked nodes.  Of equally cheap lists the one whose letters come first in ASCII
order wins.  Hashes of all beginnings, and links to the nodes 1, 2, 4, ... places
before, find the first letter in which two lists differ without reading them.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"

PRIME, FACTOR = (1 << 61) - 1, 1_000_003

# Places in the pattern: nothing yet, after the system, a user and an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

# Where a new or renamed turn leads, which is a user or assistant turn.
NEXT = (USER, USER, ASSISTANT, USER)

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

UNUSABLE = "-"

#: Conversations of up to so many turns are remembered by the kinds of their turns.
SHORT = 64


class Edits:
    """A list of edits as its last letter and the list before it."""

    __slots__ = ("letter", "hash", "size", "back")

    def __init__(self, before: Edits | None, letter: str = ""):
        self.letter = letter
        self.back: list[Edits] = []  # the lists 1, 2, 4, ... letters shorter
        if before is None:
            self.size = self.hash = 0
            return
        self.size, self.hash = before.size + 1, (before.hash * FACTOR + ord(letter)) % PRIME
        node, level = before, 0
        while True:
            self.back.append(node)
            if level >= len(node.back):
                break
            node, level = node.back[level], level + 1

    def shortened(self, size: int) -> Edits:
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.size:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))

    def comes_before(self, other: Edits) -> bool:
        """Whether these letters come first in ASCII order, by the longest beginning that both share."""
        size = min(self.size, other.size)
        one, two = self.shortened(size), other.shortened(size)
        if one.hash == two.hash:
            return self.size < other.size if one is two else self.letters() < other.letters()
        for level in reversed(range(len(one.back))):
            if level < len(one.back) and one.back[level].hash != two.back[level].hash:
                one, two = one.back[level], two.back[level]
        if one.back[0] is not two.back[0]:  # equal hashes of different lists, or copies of one list
            return self.letters() < other.letters()
        return one.letter < two.letter


def _offer(best: dict[int, tuple[int, Edits]], place: int, cost: int, before: Edits, letter: str) -> None:
    known = best.get(place)
    if known is None or cost < known[0]:
        best[place] = cost, Edits(before, letter)
    elif cost == known[0] and (edits := Edits(before, letter)).comes_before(known[1]):
        best[place] = cost, edits


def _with_inserts(best: dict[int, tuple[int, Edits]]) -> dict[int, tuple[int, Edits]]:
    """Two new turns in a row reach every place that new turns can reach."""
    for _ in range(2):
        for place, (cost, edits) in list(best.items()):
            _offer(best, NEXT[place], cost + INSERT, edits, "I")
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the letters of the cheapest edits for turns given by a letter each.

    The letter is the initial of the turn's role, a capital if its text is cut
    short, or ``-`` for a turn that must go.  Edits: K keeps a turn, R gives it
    the role that fits, D deletes it, I inserts one.
    """
    best = {NOTHING: (0, Edits(None))}
    for turn in turns:
        after: dict[int, tuple[int, Edits]] = {}
        for place, (cost, edits) in _with_inserts(best).items():
            _offer(after, place, cost + DELETE, edits, "D")
            if turn != UNUSABLE:
                cost += TRUNCATED * turn.isupper()
                _offer(after, NEXT[place], cost + REROLE, edits, "R")
                if (kept := KEPT.get((place, turn.lower()))) is not None:
                    _offer(after, kept, cost, edits, "K")
        best = after
    best = _with_inserts(best)
    ends = [best[place] for place in (NOTHING, ASSISTANT) if place in best]
    cost, edits = ends[0]
    for other in ends[1:]:
        if other[0] < cost or other[0] == cost and other[1].comes_before(edits):
            cost, edits = other
    return cost, edits.letters()


_remembered = lru_cache(maxsize=100_000)(cheapest_edits)


def repaired_turns(turns: list[dict[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns after the edits; new ones have an empty text."""
    found, rest = [], iter(turns)
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "K":
            found.append(turn)
        elif edit != "D":
            found.append({"role": "assistant" if found and found[-1]["role"][:1] == "u" else "user", "text": turn["text"]})
    return found


def _repair(turns: list[dict]) -> dict:
    """All that ``repair_conversations`` returns for the turns of one conversation, in order."""
    own = [{"role": turn["role"] or "", "text": turn["text"] or ""} for turn in turns]
    kinds, seen = [], set()
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in own:
        said, key = turn["text"].rstrip(BLANKS), (turn["role"], turn["text"])
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(key)
        initial = turn["role"][:1] if turn["role"][:1] in ("s", "u", "a") else "x"
        kinds.append(initial if fault is None else initial.upper() if fault == "truncated" else UNUSABLE)
        if fault:
            count[fault] += 1
    numbers = {turn["turn"] for turn in turns} - {None}
    illegal = sum(a["role"][:1] + b["role"][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
    cost, audit = (_remembered if len(kinds) <= SHORT else cheapest_edits)("".join(kinds))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": gaps, **count, "illegal": illegal, "cost": cost, "audit": audit, "repaired": repaired_turns(own, audit)}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of a table of turns (conv_id, turn, role, text): its faults, edits and repaired turns.

    Turns come by number, nulls first, then by role and text.  Columns: ``gaps``
    (missing numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by
    their first fault; the last means no ``.``, ``!`` or ``?`` at the end),
    ``illegal`` (neighbours that don't follow each other in a good conversation),
    ``cost``, ``audit`` (see ``cheapest_edits``) and ``repaired``, an array of
    role and text.  Null roles and texts count as empty.  All turns of a
    conversation depend on each other, so a task holds a whole one at a time.
    """
    result = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired array<struct<role: string, text: string>>"
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    fields = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired", pa.list_(turn))]

    @F.arrow_udf(f"struct<{result}>")
    def repair(conversations: pa.Array) -> pa.Array:
        return pa.array([_repair(value.as_py()) for value in conversations], pa.struct(fields))

    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", repair("turns").alias("found")).select("conv_id", "found.*")
