import heapq
import random

import pytest

from pairvote.llm import turn_repair as R


def brute_force(turns):
    """Cheapest edits by trying all in the order of (cost, initials)."""
    waiting, done = [(0, "", 0, R.EMPTY)], set()
    while True:
        cost, made, place, state = heapq.heappop(waiting)
        if place == len(turns) and state in R.SOUND:
            return cost, made
        if (place, state) not in done:
            done.add((place, state))
            for initial, more, then in R.edits(turns[place] if place < len(turns) else None, state):
                heapq.heappush(waiting, (cost + more, made + initial, place + (initial != R.INSERT), then))


@pytest.mark.parametrize("block", [64, 3, 1])
def test_edits_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(R, "BLOCK", block)
    draw = random.Random(block)
    for _ in range(1500):
        turns = "".join(draw.choice("uauauasxUAS-") for _ in range(draw.randrange(11)))
        assert R.cheapest_edits.__wrapped__(turns) == brute_force(turns), turns


def test_long_conversations_are_repaired():
    assert R.cheapest_edits("s" + "ua" * 3000 + "a") == (2, "K" * 6000 + "DK")


def test_faults_and_repairs(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n"), (1, 5, "user", "And then"),
        (2, None, "user", "Why?"), (2, 3, "user", "Why?"), (2, 3, None, "Because."), (2, 4, "tool", " \t"),
        (3, 1, "user", None),
        (None, None, "assistant", "Yes."),
    ]
    found = R.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    whole = {r.conv_id: tuple(r)[1:-1] + ([tuple(turn) for turn in r.repaired],) for r in found}
    assert whole == {
        1: (2, 0, 0, 1, 0, 2, "KKKD", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!\n")]),
        # Null roles come first among turns of one number.
        2: (0, 1, 1, 0, 3, 5, "KRDD", [("user", "Why?"), ("assistant", "Because.")]),
        3: (0, 1, 0, 0, 0, 2, "D", []),
        None: (0, 0, 0, 0, 0, 2, "D", []),
    }


def test_other_columns_and_empty_tables(spark):
    columns = "conv_id string, turn int, role string, text string, fault int, turns string, plan string"
    rows = spark.createDataFrame([("a", 1, "user", "Hm.", 1, "x", None), ("a", 2, "assistant", "So.", 1, "x", None)], columns)
    assert [r.audit for r in R.repair(rows).collect()] == ["KK"]
    assert R.repair(rows.limit(0)).count() == 0
