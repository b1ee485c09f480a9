"""Statistics over decided votes: side bias, upsets against prior form, random samples.

Decided votes compare two different items and name ``left`` or ``right`` exactly; copies
of a vote id count once where a report says so.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairvote.functions.votes import decided_votes, loser, utc_day, winner
from pairvote.operators.quality import one_per_vote
from pairvote.session import materialize

# A vote is an upset only when both items already had this many decided votes.
UPSET_MIN_PRIOR = 20


def _normal_test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        n = pdf["n"].astype("float64")
        left = pdf["left_wins"].astype("float64")
        share = left / n.where(n > 0)
        z = (left - n / 2) / (n.where(n > 0) / 4) ** 0.5
        p = z.abs().map(lambda v: math.erfc(v / math.sqrt(2)) if pd.notna(v) else None)
        yield pd.DataFrame({"n": pdf["n"], "left_wins": pdf["left_wins"], "left_share": share, "z": z,
                            "p_value": p.astype("float64")})


def side_bias_test(log: DataFrame) -> DataFrame:
    """(n, left_wins, left_share, z, p_value): is the left side winning more than half the time?

    A two-sided normal test on one row of counts; the tail probability is ``erfc``,
    applied to the single aggregated row.
    """
    decided = one_per_vote(decided_votes(log).select("vote_id", "voted"))
    counts = decided.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.count_if(F.col("voted") == "left"), F.lit(0)).alias("left_wins")
    )
    return counts.mapInPandas(_normal_test, "n long, left_wins long, left_share double, z double, p_value double")


def upset_votes(log: DataFrame, min_prior: int = UPSET_MIN_PRIOR) -> DataFrame:
    """(vote_id, winner, loser, winner_rate, loser_rate) for decided votes won by the item
    with the lower win rate over strictly earlier decided votes (by voted_at, then vote_id).

    Votes are dealt out in ranges of time and written, one row each. Each range is counted by itself, and
    starts from the items' totals in the ranges before it, so a heavily shown item is spread over as many
    tasks as the votes fill, however short the time they fell in. Copies of a vote share its time, and both
    items of a vote its range, so neither has to be brought together by another shuffle.
    """
    # A fixed number, as merged ranges would fill a task's memory: it sorts two rows for each vote sent to it.
    ranges = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    votes = decided_votes(log).select("vote_id", "lid", "rid", "voted", "voted_at")
    ranged = materialize(
        one_per_vote(votes.repartitionByRange(ranges, "voted_at", "vote_id")).select(
            "vote_id", "voted_at", winner().alias("winner"), loser().alias("loser"), F.spark_partition_id().alias("range"),
        ),
        "vote-ranges",
    )
    sides = F.inline(F.array(
        F.struct(F.col("winner").alias("item"), F.lit(1).alias("win")), F.struct(F.col("loser").alias("item"), F.lit(0).alias("win")),
    ))
    earlier = Window.partitionBy("item").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.select("range", sides).groupBy("range", "item").agg(F.sum("win").alias("wins"), F.count(F.lit(1)).alias("games")).select(
        "range", "item",
        F.coalesce(F.sum("wins").over(earlier), F.lit(0)).alias("b_wins"), F.coalesce(F.sum("games").over(earlier), F.lit(0)).alias("b_games"),
    )
    # The item leads the keys, as all rows of a task have the same range, and sorting is fastest by a first key that differs.
    within = Window.partitionBy("item", "range").orderBy("voted_at", "vote_id").rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.repartitionById(ranges, "range").select("range", "vote_id", "voted_at", sides).select(
        "range", "vote_id", "item", "win",
        F.coalesce(F.sum("win").over(within), F.lit(0)).alias("r_wins"), F.count(F.lit(1)).over(within).alias("r_games"),
    )
    prior = running.join(before.repartitionById(ranges, "range"), ["item", "range"]).select(
        "range", "vote_id", "item", "win", (F.col("b_wins") + F.col("r_wins")).alias("wins"), (F.col("b_games") + F.col("r_games")).alias("games"),
    )
    rated = prior.where(F.col("games") >= min_prior).withColumn("rate", F.col("wins") / F.col("games"))

    def side(win, c):
        return F.max(F.when(F.col("win") == win, F.col(c)))

    both = rated.groupBy("vote_id", "range").agg(
        side(1, "item").alias("winner"),
        side(0, "item").alias("loser"),
        side(1, "rate").alias("winner_rate"),
        side(0, "rate").alias("loser_rate"),
    )
    return both.where(F.col("winner_rate") < F.col("loser_rate")).drop("range")


def sample_votes(log: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed and input give the same rows.

    A row is chosen by a hash of its place in its Parquet file, so the sample doesn't depend
    on how the files are split over tasks. ``log`` must come straight from Parquet files.
    """
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed))
    buckets = 1 << 30
    return log.where(F.pmod(place, F.lit(buckets)) < F.lit(round(fraction * buckets)))


def sample_votes_per_day(log: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """(day, vote_id, lid, rid, voted, voted_at): up to ``k`` votes per UTC day, chosen uniformly.

    Each vote gets a seeded hash as its random key and each day keeps its ``k`` smallest
    keys; Spark applies the per-day limit before the shuffle, so a busy day moves at most
    ``k`` rows per task.
    """
    votes = one_per_vote(log.select("vote_id", "lid", "rid", "voted", "voted_at"))
    keyed = votes.select(
        utc_day("voted_at").alias("day"), "*", F.xxhash64(F.col("vote_id"), F.lit(seed)).alias("_key")
    )
    w = Window.partitionBy("day").orderBy("_key", "vote_id")
    return (
        keyed.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= k)
        .select("day", "vote_id", "lid", "rid", "voted", "voted_at")
    )
