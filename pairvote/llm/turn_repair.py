"""Repairing the structure of conversations with the cheapest edits, found by iterative-deepening A*.

A sound conversation is empty, or holds user and assistant turns in alternation, from a user to
an assistant, after one system turn at most. Every turn is deleted, kept or given another role,
and missing turns are inserted with an empty text. The search tries edits in the ASCII order of
their initials, depth first, and gives up where the cost so far and the least that the turns
ahead can cost exceed a bound; the bound then rises to the least cost that was refused. So the
first repair found is the cheapest, and of equally cheap ones the first in ASCII order.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from pairvote.llm.tables import words_pattern

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: What a conversation holds so far: nothing, a system turn, a last user turn, a last assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
SOUND = frozenset((EMPTY, ASSISTANT))
#: Longer conversations are searched in blocks of this many turns, so that work grows with their length.
BLOCK = 64


def after_role(state: int, initial: str) -> int | None:
    """The state after a turn of this role, or None if the turn can't stand there."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    if initial == "u":
        return USER if state != USER else None
    return ASSISTANT if initial == "a" and state == USER else None


def edits(turn: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of each edit of a turn, or at the end (None), in ASCII order.

    A turn is written as the initial of its role, in upper case if its text is truncated, or as
    ``-`` if it must go.
    """
    missing = ASSISTANT if state == USER else USER
    if turn is not None:
        yield DELETE, DELETE_COST, state
    yield INSERT, INSERT_COST, missing
    if turn is not None and turn != "-":
        damage = TRUNCATED_COST if turn.isupper() else 0
        kept = after_role(state, turn.lower())
        if kept is not None:
            yield KEEP, damage, kept
        yield REROLE, REROLE_COST + damage, missing


def least_cost(turn: str) -> int:
    """What a turn costs at least, whatever stands around it."""
    if turn == "-" or turn.isupper():
        return DELETE_COST
    return 0 if turn in "sua" else REROLE_COST


def search(turns: str, start: int, goals: frozenset[int]) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from ``start`` to one of ``goals``, or None."""
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + least_cost(turn))
    ahead.reverse()
    opening = max(goals) < USER  # only reached as long as there is no user turn
    found: list[str] = []

    def walk(place: int, state: int, left: int) -> bool:
        nonlocal refused
        if opening and state >= USER:
            return False
        if ahead[place] > left:
            refused = min(refused, ahead[place] - left)
            return False
        if place == len(turns) and state in goals:
            return True
        if failed.get((place, state), -1) >= left:
            return False
        for initial, cost, then in edits(turns[place] if place < len(turns) else None, state):
            found.append(initial)
            if walk(place + (initial != INSERT), then, left - cost):
                return True
            found.pop()
        failed[place, state] = left
        return False

    bound = ahead[0]
    while True:
        failed: dict[tuple[int, int], int] = {}  # the largest budget that did not suffice from here
        refused = math.inf
        if walk(0, start, bound):
            return bound, "".join(found)
        if refused == math.inf:
            return None
        bound += refused


@functools.lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make the turns a sound conversation.

    Blocks are joined by keeping, for each state between them, the best edits that lead there.
    That loses nothing: of two equally dear edits of the same turns, neither begins with the
    other, so the order of the whole strings is the order of their first parts.
    """
    best = {EMPTY: (0, "")}
    for start in range(0, max(len(turns), 1), BLOCK):
        block = turns[start : start + BLOCK]
        goals = [SOUND] if start + BLOCK >= len(turns) else [frozenset((state,)) for state in range(4)]
        reached = {}
        for goal in goals:
            ways = [(before, search(block, state, reachable)) for state, before in best.items() if (reachable := goal if state < USER else goal - {EMPTY, SYSTEM})]
            whole = [(cost + more, made + then) for (cost, made), way in ways if way for more, then in [way]]
            if whole:
                reached[min(goal) if len(goal) == 1 else ASSISTANT] = min(whole)
        best = reached
    return best[ASSISTANT]


def repaired_turns(turns: str, made: str) -> tuple[list[int | None], list[str | None]]:
    """Of each repaired turn: its number (from 0) among ``turns``, or None if inserted, and its new role, or None if kept."""
    places, roles, place, state = [], [], 0, EMPTY
    for initial in made:
        if initial in (INSERT, REROLE):
            state = ASSISTANT if state == USER else USER
            roles.append("assistant" if state == ASSISTANT else "user")
        elif initial == KEEP:
            state = after_role(state, turns[place].lower())
            roles.append(None)
        if initial != DELETE:
            places.append(None if initial == INSERT else place)
        place += initial != INSERT
    return places, roles


def _plan(turns: pa.Array) -> pa.Array:
    plans = []
    for written in turns.to_pylist():
        cost, made = cheapest_edits(written)
        places, roles = repaired_turns(written, made)
        plans.append({"cost": cost, "audit": made, "places": places, "roles": roles})
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("places", pa.list_(pa.int32())), ("roles", pa.list_(pa.string()))])
    return pa.array(plans, kind)


def _fault(text: Column, seen_before: Column) -> Column:
    # The last character that is no white space decides whether a text was cut off.
    return (
        F.when(~text.rlike(words_pattern()), "blank").when(seen_before, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``, with its faults and its repair.

    Columns: conv_id; gaps (numbers missing between the least and the greatest turn); blank,
    duplicate and truncated (turns whose first fault that is); illegal (neighbours whose roles
    can't follow each other); cost and audit (the initials) of the cheapest edits; and repaired,
    the repaired turns as an array of (role, text).

    Turns are taken by number, nulls first, then by role and text. Null roles and texts count as
    empty, so such texts are blank, and a repeated row is a duplicate. Rows without a conv_id are
    one conversation. Blank and duplicate turns are always deleted. An empty table gives no rows,
    and other columns are ignored. A conversation is put together in one task, as its repair is
    one row; the search itself sees one character a turn.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", empty("role"), empty("text"))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("fault", _fault(F.col("text"), F.row_number().over(alike) > 1))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.isnotnull("turn").alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "fault",
    ))).alias("turns"))

    initial = lambda turn: F.substring(turn["role"], 1, 1)
    letter = lambda turn: F.when(initial(turn).isin("s", "u", "a"), initial(turn)).otherwise("x")
    written = lambda turn: (
        F.when(turn["fault"].isin("blank", "duplicate"), "-").when(turn["fault"] == "truncated", F.upper(letter(turn))).otherwise(letter(turn))
    )
    count = lambda fault: F.size(F.filter("turns", lambda turn: turn["fault"] == fault)).cast("long").alias(fault)
    numbers = F.transform(F.filter("turns", lambda turn: turn["numbered"]), lambda turn: turn["turn"])
    span = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    follows = lambda turn, then: ~F.concat(initial(turn), initial(then)).isin("su", "ua", "au")
    size = F.size("turns")
    illegal = F.filter(F.zip_with(F.slice("turns", 1, size - 1), F.slice("turns", 2, size), lambda turn, then: then.isNotNull() & follows(turn, then)), lambda bad: bad)
    plan = F.arrow_udf(_plan, "cost long, audit string, places array<int>, roles array<string>")
    planned = whole.select(
        "conv_id", "turns", F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
        F.size(illegal).cast("long").alias("illegal"), plan(F.array_join(F.transform("turns", written), "")).alias("plan"),
    )
    own = lambda place, name: F.get(F.col("turns"), place)[name]
    repaired = F.zip_with("plan.places", "plan.roles", lambda place, role: F.struct(
        F.coalesce(role, own(place, "role")).alias("role"), F.coalesce(own(place, "text"), F.lit("")).alias("text"),
    ))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit", repaired.alias("repaired"))
