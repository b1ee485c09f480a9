"""Runnable report jobs over a folder of vote tables.

Each job takes a session and the folder holding ``pair_votes.parquet`` (and, where
named, ``pick_lists.parquet``), applies the operators with the standard parameters
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.operators import reports as R
from pairvote.sources import tables as T

# The list and places the beaten-opponent reports take their item from.
SHOWDOWN_LIST = "weekly_showdown"
BEATEN_LEFT_PICK = (SHOWDOWN_LIST, "left", 2)
BEATEN_RIGHT_PICK = (SHOWDOWN_LIST, "right", 1)


def pick_list_item(lists: DataFrame, list_name: str, side: str, position: int):
    """The item id stored at (list_name, side, position), or None when absent or NULL.

    (list_name, side, position) identifies a row, so at most one value is fetched.
    """
    rows = (
        lists.where(
            (F.col("list_name") == list_name) & (F.col("side") == side) & (F.col("position") == position)
        )
        .select("item_id")
        .limit(1)
        .collect()
    )
    return rows[0][0] if rows else None


def total_votes(spark: SparkSession, folder: str) -> DataFrame:
    return R.total_votes(T.votes(spark, folder))


def votes_by_side(spark: SparkSession, folder: str) -> DataFrame:
    return R.votes_by_side(T.votes(spark, folder))


def distinct_votes(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_votes(T.votes(spark, folder))


def top_left_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_left_items(T.votes(spark, folder), k)


def top_right_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.top_right_items(T.votes(spark, folder), k)


def beaten_from_left(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    item = pick_list_item(T.pick_lists(spark, folder), *BEATEN_LEFT_PICK)
    return R.beaten_from_left(T.votes(spark, folder), item, k)


def beaten_from_right(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    item = pick_list_item(T.pick_lists(spark, folder), *BEATEN_RIGHT_PICK)
    return R.beaten_from_right(T.votes(spark, folder), item, k)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return R.head_to_head_by_list(T.votes(spark, folder), T.pick_lists(spark, folder))


def head_to_head_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.head_to_head_top_k(T.votes(spark, folder), k)


def beaten_by_leader(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.beaten_by_leaders(T.votes(spark, folder), (("left", 2), ("right", 1)), k)


# Reference SQL (DuckDB dialect) over views pair_votes and pick_lists, stating what each job returns.
TOTAL_VOTES_SQL = "SELECT count(*) AS count FROM pair_votes"

VOTES_BY_SIDE_SQL = "SELECT voted, count(*) AS count FROM pair_votes GROUP BY voted"

DISTINCT_VOTES_SQL = "SELECT lid, rid, voted, count(*) AS count FROM pair_votes GROUP BY lid, rid, voted"

TOP_LEFT_ITEMS_SQL = """
SELECT lid, count(*) AS count FROM pair_votes GROUP BY lid
ORDER BY count DESC, lid ASC NULLS FIRST LIMIT 10
"""

TOP_RIGHT_ITEMS_SQL = """
SELECT rid, count(*) AS count FROM pair_votes GROUP BY rid
ORDER BY count DESC, rid ASC NULLS FIRST LIMIT 10
"""

BEATEN_FROM_LEFT_SQL = """
SELECT DISTINCT lid, rid, voted FROM pair_votes
WHERE voted = 'left' AND lid = (SELECT item_id FROM pick_lists
                                WHERE list_name = 'weekly_showdown' AND side = 'left' AND position = 2)
ORDER BY rid DESC NULLS LAST LIMIT 10
"""

BEATEN_FROM_RIGHT_SQL = """
SELECT DISTINCT lid, rid, voted FROM pair_votes
WHERE voted = 'right' AND rid = (SELECT item_id FROM pick_lists
                                 WHERE list_name = 'weekly_showdown' AND side = 'right' AND position = 1)
ORDER BY lid DESC NULLS LAST LIMIT 10
"""

HEAD_TO_HEAD_SQL = """
SELECT DISTINCT l.list_name, v.lid, v.rid, v.voted
FROM pair_votes v
JOIN pick_lists l ON l.side = 'left' AND v.lid = l.item_id
JOIN pick_lists r ON r.side = 'right' AND r.list_name = l.list_name AND v.rid = r.item_id
"""

HEAD_TO_HEAD_TOP_K_SQL = """
SELECT DISTINCT lid, rid, voted FROM pair_votes
WHERE lid IN (SELECT lid FROM pair_votes GROUP BY lid ORDER BY count(*) DESC, lid ASC NULLS FIRST LIMIT 10)
  AND rid IN (SELECT rid FROM pair_votes GROUP BY rid ORDER BY count(*) DESC, rid ASC NULLS FIRST LIMIT 10)
"""

BEATEN_BY_LEADER_SQL = """
(SELECT DISTINCT 'left' AS side, lid, rid, voted FROM pair_votes
 WHERE voted = 'left' AND lid = (SELECT lid FROM pair_votes GROUP BY lid
                                 ORDER BY count(*) DESC, lid ASC NULLS FIRST LIMIT 1 OFFSET 1)
 ORDER BY rid DESC NULLS LAST LIMIT 10)
UNION ALL
(SELECT DISTINCT 'right' AS side, lid, rid, voted FROM pair_votes
 WHERE voted = 'right' AND rid = (SELECT rid FROM pair_votes GROUP BY rid
                                  ORDER BY count(*) DESC, rid ASC NULLS FIRST LIMIT 1)
 ORDER BY lid DESC NULLS LAST LIMIT 10)
"""
