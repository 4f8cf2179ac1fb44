"""Repair conversations with the cheapest edits that give well-formed turns.

A well-formed conversation is empty, or an optional system turn and then pairs
of a user's and an assistant's turn.  Rows are kept, given another role or
deleted, and turns without text are inserted.  The cheapest edits come from a
Viterbi search over the last role: after every row there is one best way (a
survivor) to end in each role.

The edits so far form a tree of backpointers in which every edit knows the
edits that build on it.  A survivor that is beaten gives its branch back.  Once
all survivors descend from one edit, that edit can't change any more; it is
handed on and forgotten.  A conversation of any length therefore passes through
memory a few turns at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# One insertion and one deletion lead from any last role to what may follow any
# other, so a way that is dearer than the cheapest by more than this never wins.
_MOST_BEHIND = COSTS[INSERT] + COSTS[DELETE]
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_ROLES = {"u": "user", "a": "assistant"}
# The role that has to follow, by the last role's initial; "" is the start.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_BATCH_ROWS = 4096


class Turn(NamedTuple):
    """A row of a conversation, with the first fault it has, if any."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """What becomes of a row; ``turn`` is None where a turn is inserted."""

    kind: str
    role: str
    text: str
    turn: Turn | None


class _Node:
    """An edit in the tree; the number of ``kids`` is its reference count."""

    __slots__ = ("edit", "kids", "parent")

    def __init__(self, parent: _Node | None, edit: Edit | None):
        self.parent, self.edit, self.kids = parent, edit, []
        if parent:
            parent.kids.append(self)


class _Survivor(NamedTuple):
    cost: int
    order: int
    node: _Node


class TurnRepair:
    """Repairs one conversation, given turn by turn."""

    def __init__(self) -> None:
        self._root = _Node(None, None)
        self._best = {"": _Survivor(0, 0, self._root)}

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; gives the edits that no later turn can change.

        Ways of equal cost are compared by all their edits' initials.  The
        survivors have as many rows each and end with a row's edit, so none is
        the start of another: their order, kept in ``order``, decides between
        edits that are added to different survivors.
        """
        ways: dict[str, tuple] = {}
        for last, (cost, order, _) in self._best.items():
            for edits, state, price in _ways(last, turn):
                way = (cost + price, order, edits, last)
                if state not in ways or way < ways[state]:
                    ways[state] = way
        limit = min(way[0] for way in ways.values()) + _MOST_BEHIND
        ways = {state: way for state, way in ways.items() if way[0] <= limit}
        order = {way[1:3]: i for i, way in enumerate(sorted(ways.values(), key=lambda w: w[1:3]))}
        old, self._best = self._best, {
            state: _Survivor(way[0], order[way[1:3]], self._grow(self._best[way[3]].node, way, turn))
            for state, way in ways.items()}
        for survivor in old.values():
            self._release(survivor.node)
        yield from self._settled()

    def finish(self) -> Iterator[Edit]:
        """End the conversation; gives the remaining edits."""
        ends = []
        for last, (cost, order, node) in self._best.items():
            missing = {"": "", "s": INSERT * 2, "u": INSERT, "a": ""}[last]
            ends.append((cost + COSTS[INSERT] * len(missing), order, missing, last, node))
        _, _, missing, last, node = min(ends, key=lambda e: e[:3])
        rest = [*_inserts(last, len(missing))][::-1]
        while node.parent:
            rest.append(node.edit)
            node = node.parent
        yield from reversed(rest)

    @staticmethod
    def _grow(node: _Node, way: tuple, turn: Turn) -> _Node:
        _, _, edits, last = way
        for edit in _inserts(last, len(edits) - 1):
            node, last = _Node(node, edit), edit.role[0]
        role = _ROLES[_NEXT[last]] if edits[-1] == REROLE else turn.role
        return _Node(node, Edit(edits[-1], role, turn.text, turn))

    @staticmethod
    def _release(node: _Node) -> None:
        while not node.kids and node.parent:
            node.parent.kids.remove(node)
            node = node.parent

    def _settled(self) -> Iterator[Edit]:
        while len(self._root.kids) == 1 and self._root.kids[0].kids:
            self._root = self._root.kids[0]
            self._root.parent = None
            yield self._root.edit


def _ways(last: str, turn: Turn) -> Iterator[tuple[str, str, int]]:
    """(edits, last role, cost) of taking a turn after ``last``, with a turn inserted before or not."""
    yield DELETE, last, COSTS[DELETE]
    if turn.fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    initial = turn.role[:1]
    for before, at in ((0, last), (1, _NEXT[last])):
        edits, cost = INSERT * before, COSTS[INSERT] * before + extra
        if initial == _NEXT[at] or (initial == "s" and at == ""):
            yield edits + KEEP, initial, cost
        yield edits + REROLE, _NEXT[at], cost + COSTS[REROLE]


def _inserts(last: str, n: int) -> Iterator[Edit]:
    for _ in range(n):
        last = _NEXT[last]
        yield Edit(INSERT, _ROLES[last], "", None)


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, in order."""
    conversation = TurnRepair()
    for turn in turns:
        yield from conversation.add(turn)
    yield from conversation.finish()


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault`` to rows of (conv_id, turn, role, text): the first one that a row has.

    ``blank``: no character but white space.  ``duplicate``: its role and text
    came earlier in the conversation.  ``truncated``: the last character that
    isn't white space doesn't end a sentence.
    """
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text")
                                  .orderBy(F.asc_nulls_first("turn"))) > 1
    return turns.withColumn("fault", F.when(said == "", BLANK).when(earlier, DUPLICATE)
                            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED))


_EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()),
                    ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
                    ("role_before", pa.string())])


def _batched(schema: pa.Schema, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH_ROWS:
            yield _batch(schema, held)
            held = []
    if held:
        yield _batch(schema, held)


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema,
                                                                strict=True)], schema)


def _streamed(schema: pa.Schema, function: Callable[[Iterator[tuple]], Iterator[tuple]]
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of rows, applied to a partition's batches as they come."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns),
                                                    strict=True))
        return _batched(schema, function(rows))

    return run


def _edit_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    def out(conv_id: int, edits: Iterator[Edit]) -> Iterator[tuple]:
        for kind, role, text, turn in edits:
            yield (conv_id, turn and turn.turn, kind, role, text, turn and turn.fault,
                   turn and turn.role)

    current, conversation = None, None
    for conv_id, *turn in rows:
        if conversation is None or conv_id != current:
            if conversation:
                yield from out(current, conversation.finish())
            current, conversation = conv_id, TurnRepair()
        yield from out(conv_id, conversation.add(Turn(*turn)))
    if conversation:
        yield from out(current, conversation.finish())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits that repair conversations given as rows of (conv_id, turn, role, text).

    Rows are taken by turn (NULL first), then role and text.  A NULL role or
    text is one space, so such a role is never kept and such a text is blank.
    Other columns are ignored; an empty table gives an empty result.  Cheapest
    edits win, and of equally cheap ones those whose initials come first in
    the alphabet.

    One row per edit: ``conv_id``, ``turn`` (NULL if inserted), ``edit`` (K, R,
    D or I), ``role`` and ``text`` after it, ``fault``, ``role_before``.  The
    rows of a conversation stand together and in order in one partition.  A
    conversation passes through one task, but is never held there whole.
    """
    space = F.lit(" ")
    rows = with_faults(turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")))
    placed = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text", F.col("fault") == DUPLICATE)
    return placed.mapInArrow(_streamed(_EDITS, _edit_rows), _sql_schema(_EDITS))


def _sql_schema(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


_REPORT = pa.schema([(n, pa.int64()) for n in
                     ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                    + [("audit", pa.string()), ("repaired_sha256", pa.string())])


class _Report:
    """Counts of one conversation's faults and edits, and a digest of what they give."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.before = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn: int | None, edit: str, role: str, text: str, fault: str | None,
            role_before: str | None) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit]
        if edit != DELETE:
            self.cost += TRUNCATED_COST * (fault == TRUNCATED)
            self.digest.update(self.joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.joint = b"\n"
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        pair = None if self.before is None else self.before[:1] + role_before[:1]
        self.illegal += pair not in (None, "su", "ua", "au")
        self.before = role_before
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.turns += 1

    def row(self, conv_id: int) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost,
                "".join(self.audit), self.digest.hexdigest())


def _report_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, report = None, None
    for conv_id, *edit in rows:
        if report is None or conv_id != current:
            if report:
                yield report.row(current)
            current, report = conv_id, _Report()
        report.add(*edit)
    if report:
        yield report.row(current)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: its faults, edits and digest.

    ``gaps``: turn numbers missing between the first and the last.
    ``illegal``: neighbouring rows whose roles may not follow each other.
    ``audit``: the edits' initials.  ``repaired_sha256``: digest of the
    repaired turns as ``role:text``, one a line.
    """
    return edits.mapInArrow(_streamed(_REPORT, _report_rows), _sql_schema(_REPORT))


def empty_report() -> dict[str, Column]:
    """The report of a conversation without rows, as default values by column."""
    return {name: F.lit(value) for name, value in
            zip(_REPORT.names[1:], _Report().row(0)[1:], strict=True)}
