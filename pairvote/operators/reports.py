"""The classic vote reports: counts, most-shown items, beaten opponents, head-to-head.

``votes`` is a DataFrame with (at least) string columns ``lid``, ``rid`` and ``voted``,
read as a bag: repeated rows count, values compare byte for byte and NULL never equals
anything. Ids and lists are passed as values or DataFrames, never spliced into SQL.

Mirrored reports (left and right) share one implementation with the side as a
parameter. Lists that come from the data (top-k ids, ranked leaders) are joined back as
broadcast semi joins whose size is bounded by ``k``; past ``BROADCAST_LIMIT`` ids the
hint is dropped and adaptive execution chooses the join from the measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairvote.operators.relational import count_by, count_rows, distinct_rows, top_k

VOTE_COLUMNS = ["lid", "rid", "voted"]
# Largest id list joined with a broadcast hint; longer lists let the planner decide.
BROADCAST_LIMIT = 100_000

_SIDE_COLUMN = {"left": "lid", "right": "rid"}
_OTHER_COLUMN = {"left": "rid", "right": "lid"}


def _side_column(side: str) -> str:
    if side not in _SIDE_COLUMN:
        raise ValueError(f"side must be 'left' or 'right', not {side!r}")
    return _SIDE_COLUMN[side]


def _bounded_broadcast(df: DataFrame, bound: int) -> DataFrame:
    return F.broadcast(df) if bound <= BROADCAST_LIMIT else df


def outcome_order(lid: str = "lid", rid: str = "rid", voted: str = "voted"):
    """Head-to-head order: lid descending, rid descending, then voted ascending (NULL first)."""
    return [F.col(lid).desc_nulls_last(), F.col(rid).desc_nulls_last(), F.col(voted).asc_nulls_first()]


def total_votes(votes: DataFrame) -> DataFrame:
    """(count): every row, copies and odd values included."""
    return count_rows(votes)


def votes_by_side(votes: DataFrame) -> DataFrame:
    """(voted, count) per stored value of the winning side; NULL is its own group."""
    return count_by(votes, "voted")


def distinct_votes(votes: DataFrame) -> DataFrame:
    """(lid, rid, voted, count): each distinct outcome triple and how often it occurs."""
    return count_by(votes, *VOTE_COLUMNS)


def ranked_items(votes: DataFrame, side: str) -> DataFrame:
    """(<side id>, count) of appearances on one side, unordered."""
    return count_by(votes, _side_column(side))


def _appearance_order(side: str):
    col = _side_column(side)
    return [F.col("count").desc(), F.col(col).asc_nulls_first()]


def top_items(votes: DataFrame, side: str, k: int = 10) -> DataFrame:
    """The ``k`` ids shown most often on ``side``, whoever won; ties go to the smaller id."""
    return top_k(ranked_items(votes, side), _appearance_order(side), k)


def top_left_items(votes: DataFrame, k: int = 10) -> DataFrame:
    """(lid, count): the ``k`` items most often on the left, count desc, lid asc (NULL first)."""
    return top_items(votes, "left", k)


def top_right_items(votes: DataFrame, k: int = 10) -> DataFrame:
    """(rid, count): the ``k`` items most often on the right, count desc, rid asc (NULL first)."""
    return top_items(votes, "right", k)


def _beaten(votes: DataFrame, side: str, k: int) -> DataFrame:
    other = _OTHER_COLUMN[side]
    won = distinct_rows(votes.where(F.col("voted") == F.lit(side)), *VOTE_COLUMNS)
    return top_k(won, F.col(other).desc_nulls_last(), k)


def beaten_from(votes: DataFrame, side: str, item, k: int = 10) -> DataFrame:
    """Distinct (lid, rid, voted) where ``item`` won from ``side``; the ``k`` greatest opponent ids."""
    col = _side_column(side)
    return _beaten(votes.where(F.col(col) == F.lit(item).cast("string")), side, k)


def beaten_from_left(votes: DataFrame, item, k: int = 10) -> DataFrame:
    """Opponents ``item`` beat from the left at least once, ``rid`` descending, first ``k``."""
    return beaten_from(votes, "left", item, k)


def beaten_from_right(votes: DataFrame, item, k: int = 10) -> DataFrame:
    """Opponents ``item`` beat from the right at least once, ``lid`` descending, first ``k``."""
    return beaten_from(votes, "right", item, k)


def head_to_head(votes: DataFrame, left_ids, right_ids) -> DataFrame:
    """Every distinct outcome with lid in ``left_ids`` and rid in ``right_ids``; no counts, no limit."""
    left_ids = [i for i in left_ids if i is not None]
    right_ids = [i for i in right_ids if i is not None]
    if not left_ids or not right_ids:
        return votes.select(*VOTE_COLUMNS).where(F.lit(False))
    chosen = votes.where(F.col("lid").isin(left_ids) & F.col("rid").isin(right_ids))
    return distinct_rows(chosen, *VOTE_COLUMNS).orderBy(*outcome_order())


def head_to_head_among(votes: DataFrame, left: DataFrame, right: DataFrame, bound: int | None = None) -> DataFrame:
    """Head-to-head with the id lists given as one-column DataFrames ``left(lid)`` and ``right(rid)``.

    ``bound`` is a known upper bound on each list's size; it allows broadcasting them.
    """
    if bound is not None:
        left, right = _bounded_broadcast(left, bound), _bounded_broadcast(right, bound)
    chosen = votes.select(*VOTE_COLUMNS).join(left, "lid", "left_semi").join(right, "rid", "left_semi")
    return distinct_rows(chosen, *VOTE_COLUMNS).orderBy(*outcome_order())


def head_to_head_top_k(votes: DataFrame, k: int = 10) -> DataFrame:
    """Head-to-head among the ``k`` most frequent left ids and the ``k`` most frequent right ids."""
    left = top_left_items(votes, k).select("lid")
    right = top_right_items(votes, k).select("rid")
    return head_to_head_among(votes, left, right, bound=k)


def item_at_rank(votes: DataFrame, side: str, rank: int) -> DataFrame:
    """One-column DataFrame holding the id at 1-based ``rank`` of a side's appearance ranking."""
    col = _side_column(side)
    if rank < 1:
        return ranked_items(votes, side).select(col).where(F.lit(False))
    return top_k(ranked_items(votes, side), _appearance_order(side), rank).offset(rank - 1).select(col)


def beaten_by_leader(votes: DataFrame, side: str, rank: int = 1, k: int = 10) -> DataFrame:
    """Opponents beaten from ``side`` by the item at ``rank`` of that side's ranking.

    The item comes from the data as a one-row broadcast semi join, never a literal.
    """
    col = _side_column(side)
    leader = F.broadcast(item_at_rank(votes, side, rank))
    chosen = votes.select(*VOTE_COLUMNS).join(leader, col, "left_semi")
    return _beaten(chosen, side, k)


def beaten_by_leaders(votes: DataFrame, picks=(("left", 2), ("right", 1)), k: int = 10) -> DataFrame:
    """``beaten_by_leader`` for several (side, rank) picks, tagged with ``side``, in one result."""
    parts = [
        beaten_by_leader(votes, side, rank, k).select(F.lit(side).alias("side"), *VOTE_COLUMNS)
        for side, rank in picks
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def head_to_head_by_list(votes: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list of ``lists(list_name, side, item_id)``: distinct outcomes between its left and right ids.

    Ids are used exactly as stored; NULL entries match nothing and a list with an empty
    side gives no rows. Rows are ordered by list, then lid and rid descending, voted ascending.
    """
    entries = lists.where(F.col("item_id").isNotNull()).select("list_name", "side", "item_id").distinct()
    # Lists name popular items, so a shuffle join would pile their votes into a few tasks:
    # the lists are counted and broadcast when that count allows.
    bound = entries.count()
    entries = _bounded_broadcast(entries, bound)
    left = entries.where(F.col("side") == "left").select("list_name", F.col("item_id").alias("lid"))
    right = entries.where(F.col("side") == "right").select("list_name", F.col("item_id").alias("rid"))
    candidates = votes.select(*VOTE_COLUMNS).join(_bounded_broadcast(left.select("lid").distinct(), bound), "lid",
                                                   "left_semi")
    matched = (
        candidates.join(left, "lid")
        .join(right, ["list_name", "rid"])
        .select("list_name", *VOTE_COLUMNS)
        .distinct()
    )
    return matched.orderBy(F.col("list_name").asc_nulls_first(), *outcome_order())
