"""Repair the turn structure of conversations.

A sound conversation is an optional system turn followed by question and answer
pairs. Damaged ones are parsed by a generalised LR parser: its graph-structured
stack follows all ways to read the turns at once, where a turn may be kept, given
another role or deleted, and missing turns may be inserted, each at a cost. Stacks
with equal tops are merged into the cheapest one (ties: the least letters of its
edits), so their number never exceeds that of the parser's states.

Turns stream through sorted by conversation. Edits leave the parser as soon as all
stacks agree on them, so that memory doesn't grow with a conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits, by their letters: keep, rerole, delete, insert.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a truncated turn that isn't deleted.
TRUNCATED = 5
ROLES = {"u": "user", "a": "assistant"}
_SPACE = r"\x20\x09-\x0D"

# The LR table of: conversation = nothing | s pairs | pairs; pairs = pairs u a | u a.
_SHIFT = {(0, "s"): 1, (0, "u"): 3, (1, "u"): 3, (2, "u"): 5, (4, "u"): 5, (3, "a"): 6, (5, "a"): 7}
#: How many symbols a finished rule takes off the stack, and where its ``pairs`` then lead.
_REDUCE = {6: 2, 7: 3}
_GOTO = {0: 2, 1: 4}
_ACCEPT = (0, 2, 4)
#: No stack catches up with one that is this much cheaper: two insertions and a
#: deletion let the cheaper one follow whatever the other can still do.
_HOPELESS = 2 * COSTS["I"] + COSTS["D"]


class Stack(NamedTuple):
    """A stack's top, what it has cost, its edits not yet agreed on, and the stack below."""

    cost: int
    edits: str
    top: int
    below: Stack | None


class Parser:
    """Reads the turns of one conversation and finds its cheapest repair."""

    def __init__(self):
        self.heads = {0: Stack(0, "", 0, None)}
        self.deleted = 0  # turns that all stacks have deleted since their last edits

    @staticmethod
    def _offer(heads: dict[int, Stack], head: Stack) -> bool:
        """Merge a stack into those with the same top; whether it is better than what was there."""
        held = heads.get(head.top)
        better = held is None or head[:2] < held[:2]
        if better:
            heads[head.top] = head
        return better

    @staticmethod
    def _shifted(head: Stack, role: str, cost: int, edit: str) -> Stack | None:
        """The stack after reading a role, with finished rules reduced."""
        top = _SHIFT.get((head.top, role))
        if top is None:
            return None
        cost, edits = head.cost + cost, head.edits + edit
        if top not in _REDUCE:
            return Stack(cost, edits, top, head)
        base = head
        for _ in range(_REDUCE[top] - 1):
            base = base.below
        return Stack(cost, edits, _GOTO[base.top], base)

    def _with_insertions(self) -> dict[int, Stack]:
        heads, fresh = dict(self.heads), deque(self.heads.values())
        while fresh:
            head = fresh.popleft()
            for role in ROLES:
                longer = self._shifted(head, role, COSTS["I"], "I")
                if longer and self._offer(heads, longer):
                    fresh.append(longer)
        return heads

    def _catch_up(self) -> None:
        """Write down the deletions that all stacks share."""
        if self.deleted:
            letters, cost = "D" * self.deleted, COSTS["D"] * self.deleted
            self.heads = {t: h._replace(cost=h.cost + cost, edits=h.edits + letters) for t, h in self.heads.items()}
            self.deleted = 0

    def read(self, initial: str, fault: str | None) -> str:
        """Take the next turn; returns the letters of the edits that are certain by now."""
        if fault in ("blank", "duplicate"):  # must go; deleting comes before inserting in equally good repairs
            self.deleted += 1
            return ""
        self._catch_up()
        more = TRUNCATED if fault == "truncated" else 0
        heads = {}
        for head in self.heads.values():
            self._offer(heads, head._replace(cost=head.cost + COSTS["D"], edits=head.edits + "D"))
        for head in self._with_insertions().values():
            for role, edit in ((initial, "K"), *((role, "R") for role in ROLES)):
                longer = self._shifted(head, role, COSTS[edit] + more, edit)
                if longer:
                    self._offer(heads, longer)
        limit = min(h.cost for h in heads.values()) + _HOPELESS
        self.heads = {t: h for t, h in heads.items() if h.cost <= limit}
        return self._agreed()

    def _agreed(self) -> str:
        certain = commonprefix([h.edits for h in self.heads.values()])
        if certain:
            self.heads = {t: h._replace(edits=h.edits[len(certain):]) for t, h in self.heads.items()}
        return certain

    def end(self) -> tuple[str, int]:
        """The remaining edits of the cheapest repair, and the whole repair's cost."""
        self._catch_up()
        best = min((h for t, h in self._with_insertions().items() if t in _ACCEPT), key=lambda h: h[:2])
        return best.edits, best.cost


def marked_turns(turns: DataFrame) -> DataFrame:
    """Add the first fault of every turn, or null: ``blank`` (no text but white space),
    ``duplicate`` (role and text stood earlier in the conversation) or ``truncated`` (the
    text doesn't end in a sentence mark).

    Turns are in order of ``turn``, nulls first, then role and text. A null text counts
    as empty, and a null role as one of its own.
    """
    text = F.coalesce("text", F.lit(""))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return turns.select("conv_id", "turn", "role", text.alias("text")).withColumn(
        "fault", F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
        .when(F.row_number().over(copies) > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))


_REPAIRED = ("conv_id long, turn long, edit string, role string, text string, was string, fault string, cost long")


class _Repair:
    """Turns of the conversation at hand that wait for their edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.parser, self.waiting = conv_id, Parser(), deque()
        self.expected = "s"  # or u, a: the role that stands next in the repaired conversation

    def rows(self, edits: str, cost: int | None = None) -> Iterator[tuple]:
        for edit in edits:
            turn, was, text, fault = (None, None, "", None) if edit == "I" else self.waiting.popleft()
            role = None
            if edit != "D":
                if edit == "K" and self.expected == "s" and (was or "").startswith("s"):
                    role, self.expected = was, "u"
                else:
                    place = "a" if self.expected == "a" else "u"
                    role, self.expected = was if edit == "K" else ROLES[place], "u" if place == "a" else "a"
            yield self.conv_id, turn, edit, role, None if edit == "D" else text, was, fault, None
        if cost is not None:
            yield self.conv_id, None, None, None, None, None, None, cost

    def read(self, turn: int | None, role: str | None, text: str, fault: str | None) -> Iterator[tuple]:
        self.waiting.append((turn, role, "" if fault in ("blank", "duplicate") else text, fault))
        return self.rows(self.parser.read((role or " ")[0], fault))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64() if n in ("conv_id", "turn", "cost") else pa.string())
                        for n in (part.split()[0] for part in _REPAIRED.split(", "))])
    repair = None
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if repair is None or conv_id != repair.conv_id:
                if repair:
                    rows += repair.rows(*repair.parser.end())
                repair = _Repair(conv_id)
            rows += repair.read(*turn)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema,
                                                                                strict=True)], schema=schema)
    if repair:
        rows = list(repair.rows(*repair.parser.end()))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema,
                                                                            strict=True)], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in (conv_id, turn, role, text), edit by edit.

    Blank and duplicate turns must be deleted; keeping a truncated one costs extra.
    Each row holds an ``edit`` (K keep, R rerole, D delete, I insert an empty turn), the
    repaired ``role`` and ``text`` (null where deleted), and the turn's earlier role ``was``
    and ``fault``. After the edits of a conversation, a row without edit gives its total
    ``cost``. Rows of a conversation stay together and in order. Equal turns of a
    conversation count as duplicates, rows without conv_id as one conversation; further
    columns are left out, and an empty table gives no rows.
    """
    ordered = marked_turns(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault").eqNullSafe("duplicate"))
    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repaired, _REPAIRED)


class _Summary:
    """Figures of the conversation at hand."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.turns = self.illegal = 0
        self.audit: list[str] = []
        self.digest = None

    def add(self, turn: int | None, edit: str, role: str | None, text: str | None, was: str | None,
            fault: str | None) -> None:
        self.audit.append(edit)
        if edit != "I":
            initial = (was or " ")[0]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != "D":
            line = f"{role}:{text}".encode()
            if self.digest is None:
                self.digest = hashlib.sha256(line)
            else:
                self.digest.update(b"\n" + line)

    def row(self, conv_id: int | None, cost: int) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        digest = self.digest or hashlib.sha256()
        return conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), digest.hexdigest()


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (part.split() for part in _REPORT.split(", "))])
    summary = _Summary()
    for batch in batches:
        rows = []
        for conv_id, turn, edit, role, text, was, fault, cost in zip(*(c.to_pylist() for c in batch.columns),
                                                                     strict=True):
            if edit:
                summary.add(turn, edit, role, text, was, fault)
            else:
                rows.append(summary.row(conv_id, cost))
                summary = _Summary()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema,
                                                                                strict=True)], schema=schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it and how it was repaired.

    ``conversations`` has the distinct conv_id to report; those without turns get zeros,
    no edits and the digest of nothing. ``gaps`` counts turn numbers that are missing
    between the first and the last, ``illegal`` neighbours whose roles can't follow each
    other, ``audit`` lists the edits' letters, and ``repaired_sha256`` digests the repaired
    turns as ``role:text`` lines.
    """
    report = repair_turns(turns).mapInArrow(_summed_up, _REPORT)
    zeros = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    same = conversations["conv_id"].eqNullSafe(report["conv_id"])
    return conversations.join(report, same, "left").select(conversations["conv_id"], *report.columns[1:]).fillna(
        zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
