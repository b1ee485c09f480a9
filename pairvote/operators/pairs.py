"""Pairwise statistics: matchups, majorities, contested and reversed pairs, Copeland scores,
the head-to-head matrix of the most shown items and majority cycles.

Unordered pairs are keyed as (least id, greatest id), so both orientations of a pair meet
in one aggregate with one shuffle instead of a self-join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairvote.functions.votes import decided_votes, is_decided, winner
from pairvote.operators.items import item_appearances
from pairvote.session import materialize

# Majority edges searched for cycles in one task, and pairs of them tried at a time.
GROUP_EDGES = 2_000_000
PAIRS_AT_A_TIME = 1 << 22
# Up to so many item ids are sent to every task.
SENT_ITEMS = 2_000_000


def pair_matchups(votes: DataFrame) -> DataFrame:
    """(item_a, item_b, votes, wins_a, wins_b) per unordered pair of different items with a decided vote."""
    decided = decided_votes(votes).select(
        F.least("lid", "rid").alias("item_a"), F.greatest("lid", "rid").alias("item_b"), winner().alias("winner")
    )
    agg = decided.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("winner") == F.col("item_a")).alias("wins_a")
    )
    return agg.select("item_a", "item_b", "votes", "wins_a", (F.col("votes") - F.col("wins_a")).alias("wins_b"))


def majority_winner_per_pair(votes: DataFrame) -> DataFrame:
    """(item_a, item_b, winner, margin): who won most decided votes of each pair; NULL winner on a tie."""
    m = pair_matchups(votes)
    return m.select(
        "item_a",
        "item_b",
        F.when(F.col("wins_a") > F.col("wins_b"), F.col("item_a"))
        .when(F.col("wins_b") > F.col("wins_a"), F.col("item_b"))
        .alias("winner"),
        F.abs(F.col("wins_a") - F.col("wins_b")).alias("margin"),
    )


def majority_edges(votes: DataFrame) -> DataFrame:
    """(src, dst): src beat dst by majority of their decided votes; ties give no edge."""
    m = majority_winner_per_pair(votes).where(F.col("winner").isNotNull())
    return m.select(
        F.col("winner").alias("src"),
        F.when(F.col("winner") == F.col("item_a"), F.col("item_b")).otherwise(F.col("item_a")).alias("dst"),
    )


def contested_pairs(votes: DataFrame) -> DataFrame:
    """(lid, rid, left_wins, right_wins) for ordered pairs with both outcomes among decided votes."""
    rows = votes.where(F.col("lid").isNotNull() & F.col("rid").isNotNull() & is_decided())
    agg = rows.groupBy("lid", "rid").agg(
        F.count_if(F.col("voted") == "left").alias("left_wins"),
        F.count_if(F.col("voted") == "right").alias("right_wins"),
    )
    return agg.where((F.col("left_wins") > 0) & (F.col("right_wins") > 0))


def reversed_pairs(votes: DataFrame) -> DataFrame:
    """(lid, rid, votes, reverse_votes) for ordered pairs also shown the other way round."""
    rows = votes.where(F.col("lid").isNotNull() & F.col("rid").isNotNull() & (F.col("lid") != F.col("rid")))
    a, b = F.least("lid", "rid"), F.greatest("lid", "rid")
    agg = rows.groupBy(a.alias("a"), b.alias("b")).agg(
        F.count_if(F.col("lid") == a).alias("forward"), F.count(F.lit(1)).alias("n")
    )
    both = agg.where((F.col("forward") > 0) & (F.col("forward") < F.col("n")))
    orientations = F.array(
        F.struct(F.col("a").alias("lid"), F.col("b").alias("rid"), F.col("forward").alias("votes"),
                 (F.col("n") - F.col("forward")).alias("reverse_votes")),
        F.struct(F.col("b").alias("lid"), F.col("a").alias("rid"), (F.col("n") - F.col("forward")).alias("votes"),
                 F.col("forward").alias("reverse_votes")),
    )
    return both.select(F.inline(orientations))


def beaten_opponents_count(votes: DataFrame) -> DataFrame:
    """(item, beaten, beaten_by): distinct opponents beaten at least once and lost to at least once."""
    decided = decided_votes(votes, distinct_pairs=False).select(
        winner().alias("w"), F.when(F.col("voted") == "left", F.col("rid")).otherwise(F.col("lid")).alias("l")
    )
    both_views = F.array(
        F.struct(F.col("w").alias("item"), F.col("l").alias("opponent"), F.lit(True).alias("won")),
        F.struct(F.col("l").alias("item"), F.col("w").alias("opponent"), F.lit(False).alias("won")),
    )
    per_opponent = (
        decided.select(F.inline(both_views))
        .groupBy("item", "opponent")
        .agg(F.max("won").alias("beat"), F.min("won").alias("never_lost"))
    )
    return per_opponent.groupBy("item").agg(
        F.count_if(F.col("beat")).alias("beaten"), F.count_if(~F.col("never_lost")).alias("beaten_by")
    )


def rank_by_value(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + number of rows with a greater ``value`` (ties share a rank).

    The window runs over the histogram of distinct values, not over the rows, and the
    histogram is joined back; the number of distinct values bounds the single-task part.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    greater = F.sum("_n").over(Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(value, (F.coalesce(greater, F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, value)


def total_before(rows: DataFrame, order: list, amount, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``amount`` over all rows that come earlier in ``order``.

    The rows are dealt out in ranges of the order and written; each range is summed by
    itself and starts from the total of the ranges before it. Only those totals, one row
    per range, meet in one task. Rows that tie in ``order`` must be in no particular order.
    """
    ranged = rows.withColumn("_amount", amount).repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "ordered-ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum("_amount").alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")
    )
    within = F.sum("_amount").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    summed = ranged.withColumn("_within", F.coalesce(within, F.lit(0))).join(starts, "_range")
    return summed.withColumn(name, F.col("_start") + F.col("_within")).drop("_amount", "_range", "_start", "_within")


def copeland_scores(votes: DataFrame) -> DataFrame:
    """(item, majority_wins, majority_losses, draws, score, rank) from pairwise majorities."""
    m = pair_matchups(votes)
    outcome_a = F.signum(F.col("wins_a") - F.col("wins_b")).cast("int")
    views = F.array(
        F.struct(F.col("item_a").alias("item"), outcome_a.alias("o")),
        F.struct(F.col("item_b").alias("item"), (-outcome_a).alias("o")),
    )
    per_item = m.select(F.inline(views)).groupBy("item").agg(
        F.count_if(F.col("o") > 0).alias("majority_wins"),
        F.count_if(F.col("o") < 0).alias("majority_losses"),
        F.count_if(F.col("o") == 0).alias("draws"),
    )
    scored = per_item.withColumn("score", F.col("majority_wins") - F.col("majority_losses"))
    return rank_by_value(scored, "score").select(
        "item", "majority_wins", "majority_losses", "draws", "score", "rank"
    )


def most_shown_items(votes: DataFrame, k: int = 10) -> DataFrame:
    """(item, total): the ``k`` ids with most appearances on either side, ties to the smaller id."""
    totals = item_appearances(votes).select("item", "total")
    return totals.orderBy(F.col("total").desc(), F.col("item").asc()).limit(k)


def head_to_head_matrix(votes: DataFrame, k: int = 10) -> DataFrame:
    """(winner, loser, wins) for every ordered pair of different items among the ``k`` most shown.

    The grid is built from one ``k``-element array, so its size is bounded by k*(k-1)
    whatever the data; wins come from decided votes between grid items, 0 if they never met.
    """
    top = most_shown_items(votes, k).select("item")
    grid = (
        top.agg(F.collect_list("item").alias("ids"))
        .select(F.explode("ids").alias("winner"), "ids")
        .select("winner", F.explode("ids").alias("loser"))
        .where(F.col("winner") != F.col("loser"))
    )
    ids = F.broadcast(top)
    decided = (
        decided_votes(votes)
        .join(ids.withColumnRenamed("item", "lid"), "lid", "left_semi")
        .join(ids.withColumnRenamed("item", "rid"), "rid", "left_semi")
        .select(
            winner().alias("winner"),
            F.when(F.col("voted") == "left", F.col("rid")).otherwise(F.col("lid")).alias("loser"),
        )
        .groupBy("winner", "loser")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    return grid.join(decided, ["winner", "loser"], "left").select(
        "winner", "loser", F.coalesce("wins", F.lit(0).cast("long")).alias("wins")
    )


def _cycles(w: np.ndarray, l: np.ndarray) -> np.ndarray:
    """Cycles of three among edges from ``w`` to ``l``, one row each, the smallest number first.

    Edges point from the end with fewer edges to the one with more, so that a hub doesn't pair
    up all of its neighbours. Two edges from one end make a cycle if a third closes them and the
    directions run in a circle; so many such pairs are tried at a time.
    """
    nodes, ends = np.unique(np.concatenate([w, l]), return_inverse=True)
    order = np.argsort(np.bincount(ends), kind="stable")
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    winner_rank, loser_rank = rank[ends[: len(w)]], rank[ends[len(w) :]]
    low, high = np.minimum(winner_rank, loser_rank), np.maximum(winner_rank, loser_rank)
    key = low * len(nodes) + high
    by_key = np.argsort(key)
    key, low, high, forward = key[by_key], low[by_key], high[by_key], (winner_rank < loser_rank)[by_key]
    later = np.searchsorted(low, low, "right") - np.arange(len(low)) - 1
    total = np.cumsum(later)
    found, start = [np.empty((0, 3), np.int64)], 0
    while start < len(key):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + PAIRS_AT_A_TIME, "right")))
        first = np.repeat(np.arange(start, stop), later[start:stop])
        second = first + 1 + np.arange(len(first)) - (total[first] - later[first] - done)
        turning = forward[first] != forward[second]
        first, second = first[turning], second[turning]
        closing = high[first] * len(nodes) + high[second]
        third = np.minimum(np.searchsorted(key, closing), len(key) - 1)
        circle = (key[third] == closing) & (forward[third] == forward[first])
        first, second = first[circle], second[circle]
        out = forward[first]
        found.append(np.stack([low[first], np.where(out, high[first], high[second]), np.where(out, high[second], high[first])], axis=1))
        start = stop
    cycles = nodes[order[np.concatenate(found)]]
    turn = (cycles.argmin(axis=1)[:, None] + np.arange(3)) % 3
    return np.take_along_axis(cycles, turn, axis=1)


def win_cycles(votes: DataFrame, group_edges: int = GROUP_EDGES) -> DataFrame:
    """(a, b, c): majority cycles a beats b, b beats c, c beats a, with a the smallest id.

    Items are numbered in the order of their ids and dealt into classes. Each choice of three
    classes is searched by itself, with the edges between them, so an edge is copied once per
    class and no table holds pairs of edges. There are as many classes as keep a search to
    about ``group_edges`` edges.
    """
    edges = materialize(majority_edges(votes), "majority-edges")
    items = edges.select(F.explode(F.array("src", "dst")).alias("item")).distinct()
    numbers = total_before(items, [F.col("item")], F.lit(1), "number").select("item", F.col("number").cast("long").alias("number"))
    numbers = materialize(numbers, "item-numbers")
    classes = max(1, math.ceil(math.sqrt(6 * edges.count() / group_edges)))
    numbered = edges.join(numbers.select(F.col("item").alias("src"), F.col("number").alias("w")), "src").join(
        numbers.select(F.col("item").alias("dst"), F.col("number").alias("l")), "dst"
    )
    third = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(classes - 1).cast("long")))
    chosen = F.array_sort(F.array(F.col("w") % classes, F.col("l") % classes, F.col("third")))
    copies = numbered.select("w", "l", third.alias("third")).select(
        "w", "l", ((chosen[0] * classes + chosen[1]) * classes + chosen[2]).alias("classes")
    )

    def search(edges: pd.DataFrame) -> pd.DataFrame:
        cycles = _cycles(edges["w"].to_numpy(), edges["l"].to_numpy())
        low, middle, high = np.sort(cycles % classes, axis=1).T
        # Cycles within fewer classes are in other choices too, but belong to one.
        own = (low * classes + middle) * classes + high == edges["classes"].iloc[0]
        return pd.DataFrame(cycles[own], columns=["a", "b", "c"])

    cycles = copies.groupBy("classes").applyInPandas(search, "a long, b long, c long")
    # The ids are sent to every task, if they aren't too many, rather than the cycles shuffled.
    names = F.broadcast(numbers) if numbers.count() <= SENT_ITEMS else numbers
    for column in ("a", "b", "c"):
        cycles = cycles.withColumnRenamed(column, "number").join(names, "number").drop("number").withColumnRenamed("item", column)
    return cycles.select("a", "b", "c")
