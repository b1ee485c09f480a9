"""Column helpers shared by the vote reports: outcomes, ids and UTC calendar parts.

Calendar parts are computed from epoch microseconds, so days and hours are UTC
whatever time zone the session uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairvote.functions.parsing import ITEM_ID_PATTERN, SIDES

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# ASCII letters, upper and lower case, for case folding that leaves other characters alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decided(voted="voted") -> Column:
    """A vote decides a winner only when voted is exactly ``left`` or ``right``."""
    return _col(voted).isin(*SIDES)


def decided_votes(df: DataFrame, distinct_pairs: bool = True) -> DataFrame:
    """Rows with both ids present and a decisive side; ``distinct_pairs`` drops self-pairs."""
    cond = F.col("lid").isNotNull() & F.col("rid").isNotNull() & is_decided()
    if distinct_pairs:
        cond = cond & (F.col("lid") != F.col("rid"))
    return df.where(cond)


def winner(lid="lid", rid="rid", voted="voted") -> Column:
    return F.when(_col(voted) == "left", _col(lid)).otherwise(_col(rid))


def loser(lid="lid", rid="rid", voted="voted") -> Column:
    return F.when(_col(voted) == "left", _col(rid)).otherwise(_col(lid))


def well_formed_id(c) -> Column:
    """True when the value is exactly 11 characters of A-Z, a-z, 0-9, '-' or '_'."""
    return _col(c).rlike(ITEM_ID_PATTERN)


def fold_ascii_case(c) -> Column:
    """Lower-case ASCII letters only; every other character is unchanged."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def week_monday(day) -> Column:
    """The Monday that starts the week of a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(_col(day))
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def seconds_between(start, end) -> Column:
    """end - start in seconds, fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def item_sides(df: DataFrame, *extra: str) -> DataFrame:
    """One row per (vote, side) with the id on that side as ``item``: the unpivot of lid and rid.

    ``is_left`` tells the side. Both halves come from one scan through ``explode`` of a
    two-element array, so the log is read once.
    """
    sides = F.array(
        F.struct(F.col("lid").alias("item"), F.lit(True).alias("is_left")),
        F.struct(F.col("rid").alias("item"), F.lit(False).alias("is_left")),
    )
    return df.select(*extra, F.inline(sides))
