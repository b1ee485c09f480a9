"""Line parsing against a plain-Python model of the two readings, on generated lines."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pairvote.functions import parsing as P
from pairvote.functions import votes as V

# Generated lines are made up for the test from a few awkward pieces.
PIECES = st.sampled_from(["a", "bb", "", ",", ",,", "\\N", " ", "\r", "LEFT", "left", "x" * 11, "é"])
LINES = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


def jvm_split(line: str) -> list[str]:
    """A JVM ``String.split(",")``: every comma splits, trailing empty pieces are dropped."""
    pieces = line.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces if line else [""]


def lenient(line: str, i: int):
    pieces = line.split(",")
    if i >= len(pieces) or pieces[i] == "\\N":
        return None
    return pieces[i]


def problem(line: str):
    if line == "":
        return "blank"
    pieces = line.split(",")
    if len(pieces) != 3:
        return "fields"
    well_formed = re.compile(r"[A-Za-z0-9_-]{11}")
    if not well_formed.fullmatch(pieces[0]) or not well_formed.fullmatch(pieces[1]):
        return "id"
    if pieces[2] not in ("left", "right"):
        return "side"
    return None


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_split_rules_match_the_model(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    got = df.select(
        "i",
        P.strict_piece_count("value").alias("strict"),
        *[P.lenient_field(P.split_fields("value"), j).alias(f"f{j}") for j in range(3)],
        P.line_problem("value").alias("problem"),
    ).collect()
    for row in got:
        line = lines[row.i]
        stripped = line[:-1] if line.endswith("\r") else line
        assert row.strict == (len(jvm_split(line)) if line.strip(",") or line == "" else 0), line
        assert [row.f0, row.f1, row.f2] == [lenient(line, j) for j in range(3)], line
        assert row.problem == problem(stripped), line


def test_calendar_parts(spark):
    utc = dt.timezone.utc
    stamps = [dt.datetime(2017, 1, 1, 23, 59, 59, 999000, tzinfo=utc), dt.datetime(2016, 12, 31, 0, 0, tzinfo=utc),
              dt.datetime(2017, 1, 2, 0, 0, tzinfo=utc), dt.datetime(2016, 9, 4, 12, 30, tzinfo=utc)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = df.select(V.utc_day("ts").alias("d"), V.utc_hour("ts").alias("h"),
                    V.week_monday(V.utc_day("ts")).alias("w")).collect()
    assert [(r.d, r.h, r.w) for r in got] == [
        (dt.date(2017, 1, 1), 23, dt.date(2016, 12, 26)),
        (dt.date(2016, 12, 31), 0, dt.date(2016, 12, 26)),
        (dt.date(2017, 1, 2), 0, dt.date(2017, 1, 2)),
        (dt.date(2016, 9, 4), 12, dt.date(2016, 8, 29)),
    ]
    folded = spark.createDataFrame([("AbC-é_Z",)], "s string").select(V.fold_ascii_case("s")).first()[0]
    assert folded == "abc-é_z"
