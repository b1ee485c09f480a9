"""Physical plan shapes: pushdown, pruning, top-k, broadcast semi joins, no Python in the hot path."""

import pytest

from pairvote.operators import items, pairs, reports, timeline
from pairvote.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def votes(spark, sf_small):
    return T.votes(spark, sf_small)


def test_top_items_use_top_k_and_one_column(votes):
    plan = _plan(reports.top_left_items(votes))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<lid:string>" in plan
    assert "partial_count" in plan


def test_beaten_filter_reaches_the_scan(votes):
    plan = _plan(reports.beaten_from_left(votes, "someItemId1"))
    assert "EqualTo(lid,someItemId1)" in plan and "EqualTo(voted,left)" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_k_lists_join_as_broadcast_semi_joins(votes):
    for df in (reports.head_to_head_top_k(votes), reports.beaten_by_leader(votes, "left", 2)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
        assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "build",
    [
        reports.total_votes,
        reports.votes_by_side,
        reports.distinct_votes,
        reports.head_to_head_top_k,
        items.item_appearances,
        items.item_win_record,
        pairs.pair_matchups,
        pairs.copeland_scores,
    ],
)
def test_no_python_evaluation(votes, build):
    plan = _plan(build(votes))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_per_item_reports_aggregate_before_the_shuffle(votes):
    plan = _plan(items.item_win_record(votes))
    assert plan.index("partial_sum") > plan.index("Exchange")


def test_list_reports_agree_on_both_join_paths(spark, sf_small, votes, monkeypatch):
    lists = T.pick_lists(spark, sf_small)

    def collect():
        by_list = sorted(map(tuple, items.item_votes_by_list(votes, lists).collect()), key=str)
        check = sorted(map(tuple, items.pick_list_check(votes, lists).collect()), key=str)
        return by_list, check

    broadcast = collect()
    plan = _plan(items.item_votes_by_list(votes, lists))
    assert "BroadcastHashJoin" in plan
    monkeypatch.setattr(items, "BROADCAST_LIMIT", 0)
    assert collect() == broadcast


def test_daily_leader_needs_no_window(spark, sf_small):
    log = T.vote_log(spark, sf_small, ("lid", "voted_at"))
    plan = _plan(timeline.daily_leader(log))
    assert "Window" not in plan
