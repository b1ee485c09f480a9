"""Reports over time: per day, hour and week, rolling windows, first and last sightings.

Days, hours and weeks are UTC calendar parts of ``voted_at``. Per-group leaders are
aggregates over structs (count, then id) rather than windows, so a busy day never has
to sit in one task; rankings within a group use ``row_number`` filters that Spark
turns into a partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairvote.functions.votes import decided_votes, item_sides, utc_day, utc_hour, week_monday, winner
from pairvote.operators.quality import one_per_vote


def _share(num: str, other: str) -> F.Column:
    den = F.col(num) + F.col(other)
    return F.when(den > 0, F.col(num) / den).otherwise(F.lit(None).cast("double"))


def daily_votes_by_side(log: DataFrame) -> DataFrame:
    """(day, left, right, other, total, left_share) per UTC day of voted_at."""
    agg = log.groupBy(utc_day("voted_at").alias("day")).agg(
        F.count_if(F.col("voted") == "left").alias("left"),
        F.count_if(F.col("voted") == "right").alias("right"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "day",
        "left",
        "right",
        (F.col("total") - F.col("left") - F.col("right")).alias("other"),
        "total",
        _share("left", "right").alias("left_share"),
    )


def votes_per_hour_of_day(log: DataFrame) -> DataFrame:
    """(hour, votes, left, right, left_share) per UTC hour of the day, over the whole log."""
    agg = log.groupBy(utc_hour("voted_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("voted") == "left").alias("left"),
        F.count_if(F.col("voted") == "right").alias("right"),
    )
    return agg.select("hour", "votes", "left", "right", _share("left", "right").alias("left_share"))


def daily_leader(log: DataFrame) -> DataFrame:
    """(day, lid, count, day_total): the left id shown most that day, ties to the smaller id."""
    per_item = (
        log.where(F.col("lid").isNotNull())
        .groupBy(utc_day("voted_at").alias("day"), "lid")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    best = per_item.groupBy("day").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("lid"))).alias("best"),
        F.sum("count").alias("day_total"),
    )
    return best.select("day", F.col("best.lid").alias("lid"), (-F.col("best.neg")).alias("count"), "day_total")


def weekly_top_left_items(log: DataFrame, k: int = 10) -> DataFrame:
    """(week, rank, lid, count): the ``k`` most frequent left ids of each Monday-started week."""
    per_item = (
        log.where(F.col("lid").isNotNull())
        .groupBy(week_monday(utc_day("voted_at")).alias("week"), "lid")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("week").orderBy(F.col("count").desc(), F.col("lid").asc())
    return (
        per_item.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("week", F.col("rank").cast("int").alias("rank"), "lid", "count")
    )


def item_day_counts(log: DataFrame) -> DataFrame:
    """(item, day, day_count): appearances per id and UTC day; a self-pair counts twice."""
    sides = item_sides(log, "voted_at").where(F.col("item").isNotNull())
    return sides.groupBy("item", utc_day("voted_at").alias("day")).agg(F.count(F.lit(1)).alias("day_count"))


def rolling_7day_item_votes(log: DataFrame) -> DataFrame:
    """(item, day, day_count, rolling_7d): appearances that day and over the six days before it.

    The window runs over the per-day aggregate, so one item's partition holds at most one
    row per calendar day, however often it is shown.
    """
    daily = item_day_counts(log).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("item").orderBy("_d").rangeBetween(-6, 0)
    return daily.select("item", "day", "day_count", F.sum("day_count").over(w).alias("rolling_7d"))


def item_first_last_seen(log: DataFrame) -> DataFrame:
    """(item, first_voted_at, last_voted_at, active_days) per non-NULL id."""
    sides = item_sides(log, "voted_at").where(F.col("item").isNotNull())
    per_day = sides.groupBy("item", utc_day("voted_at").alias("day")).agg(
        F.min("voted_at").alias("first"), F.max("voted_at").alias("last")
    )
    return per_day.groupBy("item").agg(
        F.min("first").alias("first_voted_at"),
        F.max("last").alias("last_voted_at"),
        F.count(F.lit(1)).alias("active_days"),
    )


def new_items_by_day(log: DataFrame) -> DataFrame:
    """(day, new_items, cumulative_items): ids whose first vote fell on each day.

    The running total is a window over days, whose number the calendar bounds.
    """
    sides = item_sides(log, "voted_at").where(F.col("item").isNotNull())
    first = sides.groupBy("item").agg(F.min("voted_at").alias("first"))
    per_day = first.groupBy(utc_day("first").alias("day")).agg(F.count(F.lit(1)).alias("new_items"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "new_items", F.sum("new_items").over(w).alias("cumulative_items"))


def latest_vote_per_pair(log: DataFrame) -> DataFrame:
    """(lid, rid, vote_id, voted, voted_at): the newest vote of each ordered pair, ties to the greater vote_id."""
    rows = log.where(F.col("lid").isNotNull() & F.col("rid").isNotNull())
    latest = rows.groupBy("lid", "rid").agg(F.max(F.struct("voted_at", "vote_id", "voted")).alias("v"))
    return latest.select("lid", "rid", "v.vote_id", "v.voted", "v.voted_at")


def vote_bursts(log: DataFrame, minutes: int = 60) -> DataFrame:
    """(item, wins, peak_wins, peak_start): the ``minutes`` in which each item won most decided votes, wherever they start.

    Copies of a vote_id count once, and of equally busy spans the earliest is given. Wins are first
    counted per instant. A span that starts in one slot of the clock ends in the next at the
    latest, so each slot is searched by itself, together with a copy of the one after it; an item
    that wins all the time is spread over its slots.
    """
    span = minutes * 60_000_000
    decided = one_per_vote(decided_votes(log).select("vote_id", "lid", "rid", "voted", "voted_at"))
    instants = decided.groupBy(winner().alias("item"), F.unix_micros("voted_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    slot = F.floor(F.col("at") / F.lit(span))
    seen = instants.select("item", "at", "n", slot.alias("own"), F.explode(F.array(slot, slot - 1)).alias("slot"))
    ahead = Window.partitionBy("item", "slot").orderBy("at").rangeBetween(0, span - 1)
    starts = seen.withColumn("within", F.sum("n").over(ahead)).where(F.col("own") == F.col("slot"))
    peak = F.max(F.struct("within", (-F.col("at")).alias("sooner")))
    return starts.groupBy("item").agg(F.sum("n").alias("wins"), peak.alias("peak")).select(
        "item", "wins", F.col("peak.within").alias("peak_wins"), F.timestamp_micros(-F.col("peak.sooner")).alias("peak_start")
    )
