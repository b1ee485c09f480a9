"""Per-item statistics: appearances, wins and losses, side win rates, list totals.

Every statistic unpivots a vote into its two sides (``item_sides``) from one scan and
aggregates by item. Aggregates are partial before the shuffle, so an item that fills
a large share of the log collapses to one row per task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairvote.functions.votes import decided_votes, fold_ascii_case, is_decided, item_sides
from pairvote.operators.relational import top_k

# Largest id list joined with a broadcast hint.
BROADCAST_LIMIT = 100_000


def _as_long(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(None).cast("double"))


def item_appearances(votes: DataFrame) -> DataFrame:
    """(item, left_count, right_count, total) for every non-NULL id; a self-pair counts on both sides."""
    sides = item_sides(votes).where(F.col("item").isNotNull())
    return (
        sides.groupBy("item")
        .agg(F.count_if(F.col("is_left")).alias("left_count"), F.count(F.lit(1)).alias("total"))
        .select("item", "left_count", (F.col("total") - F.col("left_count")).alias("right_count"), "total")
    )


def win_loss_sides(votes: DataFrame) -> DataFrame:
    """(item, win, loss) per side of each vote with both ids present; undecided votes give 0, 0."""
    both = votes.where(F.col("lid").isNotNull() & F.col("rid").isNotNull())
    sides = item_sides(both, "voted")
    side_won = F.when(F.col("is_left"), F.col("voted") == "left").otherwise(F.col("voted") == "right")
    decided = is_decided("voted")
    return sides.select(
        "item",
        _as_long(decided & side_won).alias("win"),
        _as_long(decided & ~side_won).alias("loss"),
    )


def item_win_record(votes: DataFrame) -> DataFrame:
    """(item, wins, losses, win_rate) over decided votes; a decided self-pair is one win and one loss."""
    return (
        win_loss_sides(votes)
        .groupBy("item")
        .agg(F.sum("win").alias("wins"), F.sum("loss").alias("losses"))
        .withColumn("decided", F.col("wins") + F.col("losses"))
        .select("item", "wins", "losses", _ratio("wins", "decided").alias("win_rate"))
    )


def top_winners(votes: DataFrame, k: int = 10) -> DataFrame:
    """(item, wins, losses): the ``k`` items with most wins, ties to the smaller id."""
    record = item_win_record(votes).select("item", "wins", "losses")
    return top_k(record, [F.col("wins").desc(), F.col("item").asc()], k)


def item_side_win_rates(votes: DataFrame) -> DataFrame:
    """Win rate of each item when shown on the left and when shown on the right.

    Decided votes between two different items; every row counts.
    """
    sides = item_sides(decided_votes(votes), "voted")
    won = F.when(F.col("is_left"), F.col("voted") == "left").otherwise(F.col("voted") == "right")
    agg = sides.groupBy("item").agg(
        F.count_if(F.col("is_left")).alias("left_votes"),
        F.count_if(F.col("is_left") & won).alias("left_wins"),
        F.count_if(~F.col("is_left")).alias("right_votes"),
        F.count_if(~F.col("is_left") & won).alias("right_wins"),
    )
    return agg.select(
        "item",
        "left_votes",
        "left_wins",
        "right_votes",
        "right_wins",
        _ratio("left_wins", "left_votes").alias("left_rate"),
        _ratio("right_wins", "right_votes").alias("right_rate"),
    )


def item_appearance_histogram(votes: DataFrame) -> DataFrame:
    """(appearances, items): how many ids were shown exactly that many times."""
    totals = item_appearances(votes)
    return totals.groupBy(F.col("total").alias("appearances")).agg(F.count(F.lit(1)).alias("items"))


def distinct_items(votes: DataFrame) -> DataFrame:
    """(left_items, right_items, items): exact distinct non-NULL ids per side and overall."""
    per_item = (
        item_sides(votes)
        .where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.max(F.col("is_left")).alias("on_left"), F.min(F.col("is_left")).alias("only_left"))
    )
    return per_item.agg(
        F.count_if(F.col("on_left")).alias("left_items"),
        F.count_if(~F.col("only_left")).alias("right_items"),
        F.count(F.lit(1)).alias("items"),
    ).select(
        F.coalesce("left_items", F.lit(0).cast("long")).alias("left_items"),
        F.coalesce("right_items", F.lit(0).cast("long")).alias("right_items"),
        "items",
    )


def list_item_totals(votes: DataFrame, ids: DataFrame) -> DataFrame:
    """(item, appearances, wins) for the ids in ``ids(item)``.

    appearances counts each row once even when the item is on both sides; wins adds
    rows won from the left and rows won from the right.

    The ids are counted first. Within ``BROADCAST_LIMIT`` they are broadcast and the
    votes are narrowed to them before aggregating (no shuffle of the votes, so a heavily
    shown id stays spread over its tasks); beyond it, all items are aggregated first and
    then joined, so a heavily shown id reaches the join as one row.
    """
    sides = item_sides(votes, "lid", "rid", "voted").where(F.col("item").isNotNull())
    counted_once = F.col("is_left") | F.col("lid").isNull() | (F.col("lid") != F.col("rid"))
    won = F.when(F.col("is_left"), F.col("voted") == "left").otherwise(F.col("voted") == "right")

    def totals(df):
        return df.groupBy("item").agg(
            F.count_if(counted_once).alias("appearances"),
            F.count_if(F.coalesce(won, F.lit(False))).alias("wins"),
        )

    if ids.count() <= BROADCAST_LIMIT:
        return totals(sides.join(F.broadcast(ids), "item", "left_semi"))
    return totals(sides).join(ids, "item", "left_semi")


def item_votes_by_list(votes: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list entry: appearances and wins of its item (exactly as stored); 0 when it never got a vote."""
    ids = lists.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("item")).distinct()
    totals = list_item_totals(votes, ids)
    joined = lists.join(totals, lists.item_id == totals.item, "left")
    return joined.select(
        "list_name",
        "side",
        "position",
        "item_id",
        F.coalesce("appearances", F.lit(0).cast("long")).alias("appearances"),
        F.coalesce("wins", F.lit(0).cast("long")).alias("wins"),
    )


def _near_key(c) -> F.Column:
    return fold_ascii_case(F.trim(c))


def pick_list_check(votes: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list entry: exact vote count for its id and the distinct ids that differ only by blanks or case."""
    ids = lists.where(F.col("item_id").isNotNull()).select(F.col("item_id").alias("item")).distinct()
    totals = list_item_totals(votes, ids).select("item", F.col("appearances").alias("exact_votes"))
    keys = ids.select(_near_key(F.col("item")).alias("key")).distinct()
    shown = item_sides(votes).where(F.col("item").isNotNull()).select(
        F.col("item").alias("near_id"), _near_key(F.col("item")).alias("key")
    )
    # As for the totals: narrow to the few list keys through a broadcast when the count
    # allows, otherwise deduplicate the ids before the join.
    if keys.count() <= BROADCAST_LIMIT:
        seen = shown.join(F.broadcast(keys), "key", "left_semi").distinct()
    else:
        seen = shown.distinct().join(keys, "key", "left_semi")
    entries = lists.withColumn("key", _near_key(F.col("item_id")))
    near = (
        entries.join(seen, "key")
        .where(F.col("near_id") != F.col("item_id"))
        .groupBy("list_name", "side", "position")
        .agg(F.array_sort(F.collect_set("near_id")).alias("near_ids"))
    )
    out = (
        entries.join(totals, entries.item_id == totals.item, "left")
        .join(near, ["list_name", "side", "position"], "left")
    )
    return out.select(
        "list_name",
        "side",
        "position",
        "item_id",
        F.coalesce("exact_votes", F.lit(0).cast("long")).alias("exact_votes"),
        F.coalesce("near_ids", F.array().cast("array<string>")).alias("near_ids"),
    )
