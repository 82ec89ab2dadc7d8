"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn.  Each turn is kept, given another role or deleted, and empty turns may be
inserted; the cheapest such edits are found turn by turn, with one best list of edits (an
audit) for each role that may stand last.

Audits are stored as linked nodes, so those that start alike share their start.  Each node
knows ancestors at distances of powers of two and a rolling hash of its whole audit: of two
equally cheap audits, the first difference is found by search over shared starts,
without reading them through.  Equal starts are one node, which shows up hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of a changed role, a deleted turn, an inserted turn, and a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: What may follow: the role's initial by the last one.  A conversation ends with "" or "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}

BLANKS = " \t\n\v\f\r"

_MODULUS, _BASE = (1 << 61) - 1, 911_382_323


class Audits:
    """Lists of edits that share their starts.  An audit is the number of its last node; 0 is the empty one."""

    def __init__(self) -> None:
        self.edit, self.size, self.hash, self.up = [""], [0], [0], [[0]]
        self._known: dict[tuple[int, str], int] = {}

    def add(self, audit: int, edit: str) -> int:
        """The audit with one more edit; the same number each time."""
        node = self._known.setdefault((audit, edit), len(self.edit))
        if node == len(self.edit):
            up = [audit]
            while up[-1] and len(self.up[up[-1]]) >= len(up):
                up.append(self.up[up[-1]][len(up) - 1])
            self.edit.append(edit)
            self.size.append(self.size[audit] + 1)
            self.hash.append((self.hash[audit] * _BASE + ord(edit)) % _MODULUS)
            self.up.append(up)
        return node

    def start(self, audit: int, size: int) -> int:
        """The audit's first ``size`` edits."""
        while (more := self.size[audit] - size) > 0:
            audit = self.up[audit][more.bit_length() - 1]
        return audit

    def text(self, audit: int) -> str:
        edits = []
        while audit:
            edits.append(self.edit[audit])
            audit = self.up[audit][0]
        return "".join(reversed(edits))

    def less(self, a: int, b: int) -> bool:
        """Whether audit ``a`` stands before ``b`` in ASCII order."""
        size = min(self.size[a], self.size[b])
        x, y = self.start(a, size), self.start(b, size)
        if x == y:
            return self.size[a] < self.size[b]
        if self.hash[x] == self.hash[y]:
            return self.text(a) < self.text(b)  # unequal audits with one hash
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self.up[x][0] != self.up[y][0]:
            return self.text(a) < self.text(b)
        return self.edit[x] < self.edit[y]


class Repair:
    """Takes a conversation's turns in order and keeps the cheapest edits so far."""

    def __init__(self) -> None:
        self._audits = Audits()
        #: By the last role's initial: cost, audit, and the repaired turns as links to earlier ones.
        self._best: dict[str, tuple[int, int, tuple | None]] = {"": (0, 0, None)}
        self._insert()
        self._seen: set[bytes] = set()
        self._last: str | None = None
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def _offer(self, best: dict, last: str, cost: int, audit: int, edit: str, turns: tuple | None) -> bool:
        now = best.get(last)
        if now and now[0] < cost:
            return False
        audit = self._audits.add(audit, edit)
        if now and now[0] == cost and not self._audits.less(audit, now[1]):
            return False
        best[last] = cost, audit, turns
        return True

    def _insert(self) -> None:
        """Let empty turns follow, as long as that is better for some last role."""
        open_ = list(self._best)
        while open_:
            last = open_.pop()
            cost, audit, turns = self._best[last]
            for role in ("user", "assistant"):
                if role[0] in NEXT[last] and self._offer(self._best, role[0], cost + INSERT, audit, "I", (turns, role, "")):
                    open_.append(role[0])

    def add(self, role: str, text: str) -> None:
        if self._last is not None and self._last + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self._last = role[:1]
        digest = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        said, again = text.strip(BLANKS), digest in self._seen
        self._seen.add(digest)
        cut_off = 0
        if not said:
            self.blank += 1
        elif again:
            self.duplicate += 1
        elif said[-1] not in ".!?":
            self.truncated += 1
            cut_off = CUT_OFF
        best: dict = {}
        for last, (cost, audit, turns) in self._best.items():
            self._offer(best, last, cost + DELETE, audit, "D", turns)
            if not said or again:
                continue
            if role and role[0] in NEXT[last]:
                self._offer(best, role[0], cost + cut_off, audit, "K", (turns, role, text))
            for other in ("user", "assistant"):
                if other[0] in NEXT[last]:
                    self._offer(best, other[0], cost + REROLE + cut_off, audit, "R", (turns, other, text))
        self._best = best
        self._insert()

    def result(self) -> dict:
        ends = [self._best[x] for x in ("", "a") if x in self._best]
        cost, audit, turns = ends[0]
        for other in ends[1:]:
            if other[0] < cost or other[0] == cost and self._audits.less(other[1], audit):
                cost, audit, turns = other
        repaired = []
        while turns:
            turns, role, text = turns
            repaired.append({"role": role, "text": text})
        return {"blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal,
                "cost": cost, "audit": self._audits.text(audit), "repaired": repaired[::-1]}


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation, with its faults and the cheapest edits that repair it.

    Turns are taken by number, nulls first, and by role and text where numbers repeat.
    The first fault of a turn counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text occur before), ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't
    follow each other.  Blank turns and duplicates are always deleted.  ``audit`` has a
    letter for each edit: K keep, R change the role, D delete, I insert; of equally cheap
    ones it is the first in ASCII order.  ``repaired`` holds the turns after these edits.

    A null role or text counts as empty; rows with a null conversation form one
    conversation.  Other columns aren't read; an empty table gives no rows.  A task
    streams over its conversations and holds one at a time.
    """
    key = turns.schema[conversation].dataType.simpleString()
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        empty(role).alias("role"), empty(text).alias("text"))
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, numbers, done, open_ = None, [], [], None

        def closed() -> dict:
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return {"conversation": now, "gaps": gaps} | open_.result()

        for batch in batches:
            keys = batch["conversation"].astype(object).where(batch["conversation"].notna(), None)
            for key, number, role, text in zip(keys, batch["turn"], batch["role"], batch["text"]):
                if open_ is None or key != now:
                    if open_ is not None:
                        done.append(closed())
                    now, numbers, open_ = key, [], Repair()
                if not pd.isna(number):
                    if not numbers:
                        numbers = [int(number), int(number), 1]  # first, last, how many different ones
                    elif number != numbers[1]:
                        numbers = [numbers[0], int(number), numbers[2] + 1]
                open_.add(role, text)
            if done:
                yield pd.DataFrame(done)
                done = []
        if open_ is not None:
            yield pd.DataFrame([closed()])

    return ordered.mapInPandas(
        run, f"conversation {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired array<struct<role: string, text: string>>").withColumnRenamed("conversation", conversation)
