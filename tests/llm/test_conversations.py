"""Repair of conversations against a plain search over all edits."""

import hashlib
import random

import pytest

from sensorlake.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_repairs(turns, state=C.START, inserts=0):
    """Every (cost, letters) of edits that lead to a sound conversation, with up to two turns inserted in a row."""
    after = C.ASSISTANT if state == C.USER else C.USER
    if not turns and state in (C.START, C.ASSISTANT):
        yield 0, ""
    if inserts < 2:
        yield from ((cost + 3, "I" + rest) for cost, rest in all_repairs(turns, after, inserts + 1))
    if not turns:
        return
    (initial, fault), rest_turns = turns[0], turns[1:]
    yield from ((cost + 4, "D" + rest) for cost, rest in all_repairs(rest_turns, state))
    if fault not in ("blank", "duplicate"):
        extra = 3 if fault else 0
        yield from ((cost + 3 + extra, "R" + rest) for cost, rest in all_repairs(rest_turns, after))
        kept = C.SYSTEM if (initial, state) == ("s", C.START) else after if initial == "  ua"[after] else None
        if kept is not None:
            yield from ((cost + extra, "K" + rest) for cost, rest in all_repairs(rest_turns, kept))


def solved(kinds, block):
    """Cost and letters, found in blocks of ``block`` turns."""
    ways, at = [(C.START, 0, "")], 0
    while True:
        last = at + block >= len(kinds)
        found = C.cheapest_edits(tuple(kinds[at:at + block]), tuple((s, c) for s, c, _ in ways), last)
        ways = [(state, cost, ways[entry][2] + letters) for state, cost, entry, letters in found]
        at += block
        if last:
            return ways[0][1:]


@pytest.mark.parametrize("block", [1, 2, 3, 32])
def test_edits_are_the_cheapest_and_first_in_order(block):
    rng = random.Random(block)
    for _ in range(150):
        kinds = [(rng.choice("uuaas "), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        assert solved(kinds, block) == min(all_repairs(kinds)), kinds


def test_long_conversations_do_not_depend_on_blocks():
    rng = random.Random(9)
    for _ in range(20):
        kinds = [(rng.choice("uuaas "), rng.choice(["", "", "blank", "truncated"])) for _ in range(120)]
        assert solved(kinds, 7) == solved(kinds, 16) == solved(kinds, 40)


# Conversations made up for the test.
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello!")],
    2: [(0, "user", "Hi."), (0, "user", "Hi."), (4, "assistant", " \t"), (5, "assistant", "Well")],
    3: [(None, "user", None), (3, None, "Why?"), (3, None, "Why?")],
    4: [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(100)],
    None: [(2, "assistant", "Lost."), (1, "user", "Who?")],
}


def expected(talk):
    rows = sorted(((t, r or " ", x or " ") for t, r, x in talk), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = [C.Turn(r, x, C.fault_of(x, (r, x) in [row[1:] for row in rows[:k]])) for k, (_, r, x) in enumerate(rows)]
    kinds = [(t.role[:1], t.fault) for t in turns]
    cost, letters = min(all_repairs(kinds)) if len(kinds) < 9 else (0, "K" * len(kinds))
    numbers = {t for t, *_ in talk if t is not None}
    faults = [t.fault for t in turns]
    repaired = list(C.apply_edits(turns, C.START, letters))
    return (max(numbers) - min(numbers) + 1 - len(numbers), *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[0] + b[0] not in C.SOUND_PAIRS for a, b in zip(kinds, kinds[1:])), cost, letters,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()), repaired


def test_reports_and_turns(spark):
    rows = [(c, *row, "clash") for c, talk in TALKS.items() for row in talk]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*TALKS, 7, 7]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in C.repair_report(df, ids).collect()}
    assert found == {**{c: expected(talk)[0] for c, talk in TALKS.items()}, 7: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    turns = C.repaired_turns(df).collect()
    for c, talk in TALKS.items():
        own = sorted((r.position, r.role, r.text) for r in turns if r.conv_id == c)
        assert [r[1:] for r in own] == expected(talk)[1] and [r[0] for r in own] == list(range(len(own)))


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert C.repair_report(none).isEmpty() and C.repaired_turns(none).isEmpty() and C.repair_report(none, none).isEmpty()
