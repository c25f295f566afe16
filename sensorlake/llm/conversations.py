"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last. Turns can be kept (K), given another role (R), deleted (D) or
inserted empty (I), each at a price. Of all cheapest ways the one whose edit letters come
first in ASCII order is taken.

The edits are found by depth-first branch and bound: an explicit stack of prefixes, a lower
bound on what the remaining turns cost, the best way known so far, and for each place and
role the best prefix that led there, which cuts off worse ones.

Conversations are streamed in order of their turns and solved in blocks. Between blocks only
the best way to each of four states is carried, with the running hash of its text, so memory
doesn't grow with a conversation. A conversation's hash is one chain over all its text, which
is why one task reads it from start to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: What the conversation holds so far: nothing, a system turn only, or turns up to a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
SPACES = " \t\n\x0b\x0c\r"
SOUND_PAIRS = {"su", "ua", "au"}
BLOCK_TURNS = 32
#: From the cheapest state, two inserted turns and a deleted system turn replace any other state.
STATE_SLACK = 2 * INSERT_COST + DELETE_COST

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
_EMPTY_HASH = hashlib.sha256().hexdigest()


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or nothing


def fault_of(text: str, seen: bool) -> str:
    rest = text.rstrip(SPACES)
    if not rest:
        return "blank"
    return "duplicate" if seen else "" if rest[-1] in ".!?" else "truncated"


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[tuple[str, str], ...], entries: tuple[tuple[int, int], ...], last: bool) -> tuple:
    """The cheapest edits of a block of (role initial, fault), as (state, cost, entry, letters).

    ``entries`` are (state, cost) of the ways that lead to the block, ordered by their letters.
    The last block has one result, ending in a sound conversation; others have one for each
    state in which they can end, ordered by letters again. Turns are never inserted at the end of
    a block but the last, so that of two ways to the same place neither starts with all of the other.
    """
    n = len(turns)
    least = [0] * (n + 1)
    for k in range(n - 1, -1, -1):
        fault = turns[k][1]
        least[k] = least[k + 1] + (0 if not fault else TRUNCATED_COST if fault == "truncated" else DELETE_COST)
    limit = float("inf")
    best: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, state, cost, chr(k)) for k, (state, cost) in enumerate(entries)][::-1]
    while stack:
        at, state, cost, letters = stack.pop()
        if cost + least[at] > limit or (known := best.get((at, state))) is not None and known <= (cost, letters):
            continue
        best[at, state] = cost, letters
        after = _next(state)
        if at == n:
            if not last:
                limit = min(limit, cost + STATE_SLACK)
            elif state in (START, ASSISTANT):
                limit = min(limit, cost)
            else:
                stack.append((at, after, cost + INSERT_COST, letters + INSERT))
            continue
        initial, fault = turns[at]
        stack.append((at, after, cost + INSERT_COST, letters + INSERT))
        stack.append((at + 1, state, cost + DELETE_COST, letters + DELETE))
        if fault in ("", "truncated"):
            cost += TRUNCATED_COST if fault else 0
            stack.append((at + 1, after, cost + REROLE_COST, letters + REROLE))
            if initial == ("a" if after == ASSISTANT else "u"):
                stack.append((at + 1, after, cost, letters + KEEP))
            elif initial == "s" and state == START:
                stack.append((at + 1, SYSTEM, cost, letters + KEEP))
    ends = sorted((letters, cost, state) for (at, state), (cost, letters) in best.items()
                  if at == n and (not last or state in (START, ASSISTANT)))
    if last:
        ends = [min(ends, key=lambda end: (end[1], end[0]))]
    return tuple((state, cost, ord(letters[0]), letters[1:]) for letters, cost, state in ends)


def apply_edits(turns: list[Turn], state: int, letters: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that ``letters`` make of ``turns``."""
    rest = iter(turns)
    for letter in letters:
        turn = None if letter == INSERT else next(rest)
        if letter == DELETE:
            continue
        if letter == KEEP and state == START and turn.role[:1] == "s":
            state = SYSTEM
        else:
            state = _next(state)
        yield (turn.role if letter == KEEP else "assistant" if state == ASSISTANT else "user"), turn.text if turn else ""


class _Way(NamedTuple):
    """The best edits so far that end in ``state``."""

    state: int
    cost: int
    hash: Any
    letters: tuple  # (earlier letters, letters of the last block)


class _Conversation:
    """Counts, and the best ways to edit the turns seen so far."""

    def __init__(self):
        self.ways = [_Way(START, 0, hashlib.sha256(), ())]
        self.turns: list[Turn] = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal = self.distinct = 0
        self.initial = self.first = self.latest = None

    def add(self, number: int | None, role: str, text: str, seen: bool) -> None:
        if len(self.turns) == BLOCK_TURNS:
            self._solve(last=False)
        turn = Turn(role, text, fault_of(text, seen))
        self.turns.append(turn)
        self.faults[turn.fault] += 1
        if self.initial is not None and self.initial + role[:1] not in SOUND_PAIRS:
            self.illegal += 1
        self.initial = role[:1]
        if number is not None and number != self.latest:
            self.first = number if self.first is None else self.first
            self.latest = number
            self.distinct += 1

    def _solve(self, last: bool) -> None:
        spent = min(w.cost for w in self.ways)
        found = cheapest_edits(tuple((t.role[:1], t.fault) for t in self.turns),
                               tuple((w.state, w.cost - spent) for w in self.ways), last)
        ways = []
        for state, cost, entry, letters in found:
            before = self.ways[entry]
            text = "\n".join(f"{role}:{text}" for role, text in apply_edits(self.turns, before.state, letters))
            running = before.hash.copy()
            if state != START:
                joint = "\n" if before.state != START and any(x != DELETE for x in letters) else ""
                running.update((joint + text).encode())
            ways.append(_Way(state, cost + spent, running, (before.letters, letters)))
        self.ways, self.turns = ways, []

    def report(self) -> tuple:
        self._solve(last=True)
        way, letters, parts = self.ways[0], self.ways[0].letters, []
        while letters:
            letters, part = letters
            parts.append(part)
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.distinct
        return (gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal, way.cost,
                "".join(reversed(parts)), way.hash.hexdigest())


def _reports(names: list[str], id_type: pa.DataType):
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, name, done = None, None, []
        for batch in batches:
            for conv_id, number, role, text, seen in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != name:
                    if current is not None:
                        done.append((name, *current.report()))
                    current, name = _Conversation(), conv_id
                current.add(number, role, text, seen)
            if len(done) > 1000:
                yield pack(done)
                done = []
        if current is not None:
            yield pack([*done, (name, *current.report())])
    return run


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns of each conversation together, in order, with ``seen``: whether an equal one came before."""
    place = [F.col("turn").asc_nulls_first(), "role", "text"]
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text")).repartition("conv_id")
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(place[0]))
    return rows.withColumn("seen", copies > 1).sortWithinPartitions(F.col("conv_id"), *place)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation its faults, and cost, letters and text hash of its cheapest repair.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. A null role or text is
    one space. Turns go by number, null first, then by role and text; equal rows are duplicates.
    Turns without a conv_id form one conversation. ``conversations`` (conv_id) adds those that have
    no turns left. An empty table gives an empty report.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = turns.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, {REPORT}"
    names = [field.split()[0] for field in schema.split(", ")]
    found = _in_order(turns).mapInArrow(_reports(names, to_arrow_type(kind)), schema)
    if conversations is None:
        return found
    nothing = {"audit": "", "repaired_sha256": _EMPTY_HASH}
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in names[1:]])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["place", "position", "edit", "new_role"]
    for batch in batches:
        for conv_id, letters in zip(batch.column("conv_id"), batch.column("audit").to_pylist()):
            # Users and assistants come in pairs, so an odd number of turns opens with a system turn.
            user, rows, place = (len(letters) - letters.count(DELETE)) % 2 == 0, [], 0
            opened = user
            for letter in letters:
                place += letter != INSERT
                if letter != DELETE:
                    role = None if letter == KEEP else "user" if user else "assistant"
                    rows.append((None if letter == INSERT else place, len(rows), letter, role))
                    user, opened = (not user if opened else True), True
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([pa.repeat(conv_id, len(rows)), *columns], ["conv_id", *names])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position, role, text and the edit that made each turn.

    Same cases as :func:`repair_report`. Conversations of which nothing stays are absent.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    steps = repair_report(turns).select("conv_id", "audit").mapInArrow(
        _steps, f"conv_id {kind}, place long, position long, edit string, new_role string")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = _in_order(turns).select(F.col("conv_id").alias("id"), F.row_number().over(order).alias("row"), "role", "text")
    return steps.join(rows, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("place") == F.col("row")), "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
