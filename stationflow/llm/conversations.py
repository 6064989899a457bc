"""Repairing the structure of conversations at the least cost.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  An empty one is sound too.

The edits that turn a conversation into a sound one are the paths through a
lattice.  A place in it says how many turns have been dealt with and what may
come next; an edge keeps, re-roles or deletes the next turn, or inserts an
empty one.  The cheapest path is searched for from both ends at once, by
Dijkstra's method: a heap of places reached from the start and one of places
that reach the end, until no path that is still open can be as cheap as the
best.  Every cheapest path then has an edge from a place settled from the start
to one settled from the end, and of these paths the one whose edits read first
in the alphabet is taken.

A long conversation is searched in blocks of turns.  Between two blocks only
the best way to each of the four states has to be known, so time and memory
grow with the number of turns.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs more if it stays.
TRUNCATED_COST = 3
#: Turns searched together.
BLOCK = 128

# What may come next.  Nothing yet; the first user turn after a system turn; an assistant turn; a user turn or the end.
EMPTY, OPENED, ASKED, ANSWERED = range(4)
STATES = (EMPTY, OPENED, ASKED, ANSWERED)
#: The state after a turn of a role, for each state that the role may follow.
FOLLOWS = {"s": {EMPTY: OPENED}, "u": {EMPTY: ASKED, OPENED: ASKED, ANSWERED: ASKED}, "a": {ASKED: ANSWERED}}
SOUND_PAIRS = {"su", "ua", "au"}

SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")

Place = tuple[int, int]
Way = tuple[int, str]


def edges(turns: list[tuple[str, str]], at: int, state: int) -> Iterator[tuple[str, int, Place]]:
    """Edits that lead on from a place, with their cost and where they lead."""
    for role in "ua":
        if state in FOLLOWS[role]:
            yield INSERT, COST[INSERT], (at, FOLLOWS[role][state])
    if at == len(turns):
        return
    role, fault = turns[at]
    yield DELETE, COST[DELETE], (at + 1, state)
    if fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST if fault == "truncated" else 0
    if state in FOLLOWS.get(role, {}):
        yield KEEP, COST[KEEP] + more, (at + 1, FOLLOWS[role][state])
    for other in "ua":
        if other != role and state in FOLLOWS[other]:
            yield REROLE, COST[REROLE] + more, (at + 1, FOLLOWS[other][state])


def cheapest(turns: list[tuple[str, str]], start: int, end: int) -> Way | None:
    """Cost and edits of the best way from one state before the turns to another after them; None if there is none.

    Only keeping a turn is free, and it leads to a later place.  Of places that
    cost the same, the search from the start takes the earlier first and the
    search from the end the later, so a place is complete when it is taken.
    """
    back: dict[Place, list[tuple[str, int, Place]]] = {}
    for at in range(len(turns) + 1):
        for state in STATES:
            for edit, cost, place in edges(turns, at, state):
                back.setdefault(place, []).append((edit, cost, (at, state)))
    # For each direction: best way known to a place, places taken, and the heap.
    ahead: dict[Place, Way] = {(0, start): (0, "")}
    behind: dict[Place, Way] = {(len(turns), end): (0, "")}
    taken_ahead: set[Place] = set()
    taken_behind: set[Place] = set()
    heap_ahead, heap_behind = [(0, 0, start)], [(0, -len(turns), end)]
    best: Way | None = (0, "") if not turns and start == end else None

    def crossing(front: Place, edit: str, cost: int, rear: Place) -> None:
        nonlocal best
        way = (ahead[front][0] + cost + behind[rear][0], ahead[front][1] + edit + behind[rear][1])
        if best is None or way < best:
            best = way

    while heap_ahead and heap_behind:
        if best is not None and heap_ahead[0][0] + heap_behind[0][0] > best[0]:
            break
        if heap_ahead[0][0] <= heap_behind[0][0]:
            so_far, at, state = heapq.heappop(heap_ahead)
            here = (at, state)
            if here in taken_ahead:
                continue
            taken_ahead.add(here)
            for edit, cost, place in edges(turns, at, state):
                way = (so_far + cost, ahead[here][1] + edit)
                if place in taken_behind:
                    crossing(here, edit, cost, place)
                if place not in ahead or way < ahead[place]:
                    if place not in ahead or way[0] < ahead[place][0]:
                        heapq.heappush(heap_ahead, (way[0], *place))
                    ahead[place] = way
        else:
            so_far, at, state = heapq.heappop(heap_behind)
            here = (-at, state)
            if here in taken_behind:
                continue
            taken_behind.add(here)
            for edit, cost, place in back.get(here, ()):
                way = (so_far + cost, edit + behind[here][1])
                if place in taken_ahead:
                    crossing(place, edit, cost, here)
                if place not in behind or way < behind[place]:
                    if place not in behind or way[0] < behind[place][0]:
                        heapq.heappush(heap_behind, (way[0], -place[0], place[1]))
                    behind[place] = way
    return best


def best_edits(turns: list[tuple[str, str]]) -> Way:
    """Least cost of a sound conversation, and its edits; turns are given by the role's initial and the fault, if any."""
    ways: dict[int, Way] = {EMPTY: (0, "")}
    blocks = [turns[at:at + BLOCK] for at in range(0, len(turns), BLOCK)] or [[]]
    for block in blocks:
        reached: dict[int, Way] = {}
        for end in (STATES if block is not blocks[-1] else (EMPTY, ANSWERED)):
            for start, (cost, edits) in ways.items():
                found = cheapest(block, start, end)
                if found is not None:
                    way = (cost + found[0], edits + found[1])
                    reached[end] = min(reached.get(end, way), way)
        ways = reached
    return min(ways.values())


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, given by role and text; an empty string for none."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def edited(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The conversation after the edits.  A role that is not kept follows from what came before."""
    result, left, state = [], iter(turns), EMPTY
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == ASKED else "user"
        state = FOLLOWS[role[0]][state]
        result.append({"role": role, "text": text})
    return result


REPORT = pa.schema([("conv_id", pa.int64()), *[(fault, pa.int64()) for fault in FAULTS], ("illegal", pa.int64()), ("cost", pa.int64()),
                    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _report(conv_id: int | None, turns: list[tuple[str, str]]) -> dict:
    faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
    cost, audit = best_edits(list(zip(initials, faults)))
    return {"conv_id": conv_id, **{fault: faults.count(fault) for fault in FAULTS},
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in pairwise(initials)),
            "cost": cost, "audit": audit, "repaired": edited(turns, audit)}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report for each conversation of rows sorted by conversation and turn, which may go on in the next batch."""
    open_id, turns = None, []
    for batch in batches:
        reports = []
        for conv_id, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
            if turns and conv_id != open_id:
                reports.append(_report(open_id, turns))
                turns = []
            open_id = conv_id
            turns.append((role, text))
        yield pa.RecordBatch.from_pylist(reports, REPORT)
    if turns:
        yield pa.RecordBatch.from_pylist([_report(open_id, turns)], REPORT)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest repair.

    ``turns`` needs conv_id, turn, role and text; others are not read.  Turns
    are taken by number, those without one first, and equal numbers by role
    and text.  A null role or text counts as one space.

    Returns one row per conversation: conv_id, gaps (missing turn numbers),
    how many turns are blank, a duplicate of an earlier one or truncated (only
    the first of these counts), illegal (neighbours whose roles may not follow
    each other), cost and audit (the edits: K keeps a turn, R gives it another
    role, D deletes it, I inserts one), and repaired, the turns afterwards.
    Rows without a conv_id are one conversation.  An empty table has none.

    A conversation is one sequence and one row, so one task reads it, turn by turn.
    """
    known = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                         *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")])
    dealt = known.repartition("conv_id")
    gaps = dealt.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    schema = ("conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
              "repaired array<struct<role: string, text: string>>")
    reports = (dealt.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
               .select("conv_id", "role", "text").mapInArrow(_repaired, schema))
    return (reports.withColumnRenamed("conv_id", "_id").join(gaps, F.col("_id").eqNullSafe(F.col("conv_id")))
            .select("conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired"))
