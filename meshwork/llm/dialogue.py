"""Repair the structure of conversations: who speaks, in which order, and what is left over.

A sound conversation is empty, or an optional system turn followed by exchanges of a user and an
assistant turn.  The turns are parsed by that grammar with a stack that may branch: every turn can
be kept, given another role or deleted, and a missing turn can be inserted, each at its cost.
Branches with the same stack top accept the same continuations, so only the one with the least
(cost, edits) goes on, and there are never more branches than tops.

The edits that all branches share are settled and leave memory, so a conversation of any length is
repaired while it streams through a task in order.  Duplicates are found in the same shuffle, which
brings each conversation to one task.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a turn that ends in mid-sentence and stays

# Stack tops, with the top that follows each initial of a role.  An assistant turn completes an
# exchange, which is reduced at once.
START, SYSTEM, USER, EXCHANGE = range(4)
SHIFT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": EXCHANGE}, EXCHANGE: {"u": USER}}
ACCEPTED = (START, EXCHANGE)
# The role that a reroled or inserted turn takes.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", EXCHANGE: "user"}
LEGAL_PAIRS = {"su", "ua", "au"}

SPACES = " \t\n\x0b\f\r"
SETTLE_EVERY = 64

TURN_SCHEMA = "conv_id long, place long, edit string, role string, text string"
AUDIT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Repair:
    """Parses one conversation turn by turn and yields its repaired turns as they are settled."""

    def __init__(self) -> None:
        self.tops: dict[int, tuple[int, str]] = {START: (0, "")}
        self.pending: deque[tuple[str, str]] = deque()
        self.settled_top = START

    def _insert_missing(self) -> None:
        """Let every branch insert the turn it misses, as long as that makes a better branch."""
        waiting = list(self.tops)
        while waiting:
            top = waiting.pop()
            cost, edits = self.tops[top]
            inserted = (cost + COSTS[INSERT], edits + INSERT)
            reached = SHIFT[top][NEXT_ROLE[top][0]]
            if reached not in self.tops or inserted < self.tops[reached]:
                self.tops[reached] = inserted
                waiting.append(reached)

    def add(self, role: str, text: str, fault: str | None) -> Iterator[tuple[str, str, str]]:
        """Read the next turn; yields (edit, role, text) of the turns settled by now."""
        self._insert_missing()
        stay = COSTS[KEEP] + TRUNCATED_COST * (fault == "truncated")
        branches = []
        for top, (cost, edits) in self.tops.items():
            branches.append((top, (cost + COSTS[DELETE], edits + DELETE)))
            if fault in (None, "truncated"):
                if role[:1] in SHIFT[top]:
                    branches.append((SHIFT[top][role[:1]], (cost + stay, edits + KEEP)))
                branches.append((SHIFT[top][NEXT_ROLE[top][0]], (cost + stay + COSTS[REROLE], edits + REROLE)))
        self.tops = {}
        for top, branch in branches:
            self.tops[top] = min(branch, self.tops.get(top, branch))
        self.pending.append((role, text))
        if len(self.pending) % SETTLE_EVERY == 0:
            yield from self._settle(len(commonprefix([edits for _, edits in self.tops.values()])))

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """End the conversation; yields the turns that weren't settled.  ``cost`` is final then."""
        self._insert_missing()
        top = min((t for t in ACCEPTED if t in self.tops), key=self.tops.__getitem__)
        self.tops = {top: self.tops[top]}
        self.cost = self.tops[top][0]
        yield from self._settle(len(self.tops[top][1]))

    def _settle(self, length: int) -> Iterator[tuple[str, str, str]]:
        edits = next(iter(self.tops.values()))[1][:length]
        self.tops = {top: (cost, branch[length:]) for top, (cost, branch) in self.tops.items()}
        for edit in edits:
            role, text = ("", "") if edit == INSERT else self.pending.popleft()
            if edit in (INSERT, REROLE):
                role = NEXT_ROLE[self.settled_top]
            if edit != DELETE:
                self.settled_top = SHIFT[self.settled_top][role[0]]
            yield edit, role, text


def _ordered(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): each conversation in one task, in order."""
    given = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    visible = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("seen") > 1, "duplicate")
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), "truncated")
    )
    numbered = given.repartition("conv_id").withColumn("seen", F.row_number().over(same))
    ordered = numbered.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    return ordered.select("conv_id", "turn", "role", "text", "fault")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 4096) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``most`` rows."""
    for _, part in groupby(enumerate(rows), key=lambda numbered: numbered[0] // most):
        columns = zip(*(row for _, row in part))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of every repaired conversation.

    ``place`` counts them from 0; ``edit`` is K for a turn that was kept, R for one that was given
    another role and I for one that was inserted, with an empty text.  Turns are handled as in
    :func:`audit_conversations`; a conversation of which nothing remains has no rows.
    """
    text = pa.string()
    schema = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "edit": text, "role": text, "text": text})

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            repair, place = Repair(), 0
            for found in _repaired_turns(repair, rows):
                if found[0] != DELETE:
                    yield conversation, place, *found
                    place += 1

    return _ordered(turns).mapInArrow(lambda batches: _batches(repaired(batches), schema), TURN_SCHEMA)


def _repaired_turns(repair: Repair, rows: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    for _, _, role, text, fault in rows:
        yield from repair.add(role, text, fault)
    yield from repair.finish()


class Faults:
    """Counts what is wrong with one conversation while its rows pass by."""

    def __init__(self) -> None:
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = self.speaker = None

    def watch(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            _, turn, role, _, fault = row
            if fault:
                self.counts[fault] += 1
            if self.speaker is not None and self.speaker + role[:1] not in LEGAL_PAIRS:
                self.illegal += 1
            self.speaker = role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
            yield row

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, the cheapest
    repair and a digest of the result.

    ``gaps`` counts turn numbers that are missing; ``blank``, ``duplicate`` and ``truncated`` turns
    by their first fault; ``illegal`` neighbours that can't follow each other.  ``audit`` spells the
    edits in order (K, R, D, I), the first in the alphabet where several cost the same, and
    ``repaired_sha256`` is of the repaired ``role:text`` lines.

    Turns are read by number, those without one first, and turns that share a number by role and
    text.  A NULL role or text reads as one space, so such turns are reroled or deleted; repeated
    rows are duplicates.  Other columns are ignored, and an empty table gives no rows.
    """
    number, text = pa.int64(), pa.string()
    names = [column.split()[0] for column in AUDIT_SCHEMA.split(", ")]
    schema = pa.schema([(name, text if name in ("audit", "repaired_sha256") else number) for name in names])

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
            repair, faults = Repair(), Faults()
            edits, digest, separator = [], hashlib.sha256(), b""
            for edit, role, said in _repaired_turns(repair, faults.watch(rows)):
                edits.append(edit)
                if edit != DELETE:
                    digest.update(separator + f"{role}:{said}".encode())
                    separator = b"\n"
            counts = faults.counts.values()
            yield conversation, faults.gaps, *counts, faults.illegal, repair.cost, "".join(edits), digest.hexdigest()

    return _ordered(turns).mapInArrow(lambda batches: _batches(audited(batches), schema), AUDIT_SCHEMA)
