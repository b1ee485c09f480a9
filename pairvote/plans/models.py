"""Jobs for rankings, graphs, statistics, sketches and samples, each of (session, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairvote.operators import agreement, approx, graph, stats, strength
from pairvote.plans.reports import pick_list_item
from pairvote.session import work_dir
from pairvote.sources import tables as T

# The list entry whose item starts the reachability walk.
REACH_START_PICK = ("weekly_showdown", "left", 1)


def bradley_terry_strengths(spark: SparkSession, folder: str) -> DataFrame:
    return strength.bradley_terry_strengths(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted")))


def kemeny_consensus_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return strength.kemeny_consensus_ranking(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted")))


def predict_vote_winner(spark: SparkSession, folder: str) -> DataFrame:
    log = T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted", "voted_at"))
    return strength.predict_vote_winner(log, work_dir(spark, "winner-model"))


def elo_weekly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return strength.elo_period_ratings(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted", "voted_at")), "week")


def pagerank_on_wins(spark: SparkSession, folder: str) -> DataFrame:
    return graph.pagerank_on_wins(T.votes(spark, folder))


def comparison_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.comparison_components(T.votes(spark, folder))


def beat_reachability(spark: SparkSession, folder: str) -> DataFrame:
    start = pick_list_item(T.pick_lists(spark, folder), *REACH_START_PICK)
    return graph.beat_reachability(T.votes(spark, folder), start)


def ranking_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the most shown items are also those that win."""
    return agreement.ranking_agreement(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted")))


def side_bias_test(spark: SparkSession, folder: str) -> DataFrame:
    return stats.side_bias_test(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted")))


def upset_votes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.upset_votes(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted", "voted_at")))


def sample_votes(spark: SparkSession, folder: str) -> DataFrame:
    return stats.sample_votes(T.vote_log(spark, folder))


def sample_votes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return stats.sample_votes_per_day(T.vote_log(spark, folder))


def approx_distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_items(T.votes(spark, folder))


def approx_distinct_opponents(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_opponents(T.votes(spark, folder))


def approx_heavy_left_items(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_left_items(T.votes(spark, folder))


def approx_appearance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_appearance_quantiles(T.votes(spark, folder))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_delay_percentiles(T.vote_log(spark, folder, ("vote_id", "voted_at", "received_at")))


# Reference SQL (DuckDB dialect) where the result is exact.

_DECIDED_ONCE = """
SELECT DISTINCT vote_id, lid, rid, voted, voted_at FROM pair_votes
WHERE lid IS NOT NULL AND rid IS NOT NULL AND lid <> rid AND voted IN ('left', 'right')
"""

UPSET_VOTES_SQL = f"""
WITH d AS ({_DECIDED_ONCE}),
s AS (SELECT vote_id, voted_at, CASE WHEN voted = 'left' THEN lid ELSE rid END AS item, 1 AS win, true AS is_w FROM d
      UNION ALL
      SELECT vote_id, voted_at, CASE WHEN voted = 'left' THEN rid ELSE lid END, 0, false FROM d),
r AS (SELECT *, coalesce(sum(win) OVER w, 0) AS wins, count(*) OVER w AS games FROM s
      WINDOW w AS (PARTITION BY item ORDER BY voted_at, vote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT a.vote_id, a.item AS winner, b.item AS loser, a.wins / a.games AS winner_rate, b.wins / b.games AS loser_rate
FROM r a JOIN r b ON a.vote_id = b.vote_id AND a.is_w AND NOT b.is_w
WHERE a.games >= 20 AND b.games >= 20 AND a.wins / a.games < b.wins / b.games
"""

BEAT_REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT CASE WHEN voted = 'left' THEN lid ELSE rid END AS s, CASE WHEN voted = 'left' THEN rid ELSE lid END AS d
  FROM pair_votes WHERE lid IS NOT NULL AND rid IS NOT NULL AND lid <> rid AND voted IN ('left', 'right')),
r(item, hops) AS (
  SELECT item_id, 0 FROM pick_lists WHERE list_name = 'weekly_showdown' AND side = 'left' AND position = 1
  UNION
  SELECT e.d, r.hops + 1 FROM r JOIN e ON e.s = r.item WHERE r.hops < 40)
SELECT item, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY item
"""

RANKING_AGREEMENT_SQL = f"""
WITH d AS ({_DECIDED_ONCE}),
s AS (SELECT lid AS item, voted = 'left' AS won FROM d UNION ALL SELECT rid, voted = 'right' FROM d),
i AS (SELECT count(*)::DOUBLE AS shown, count_if(won)::DOUBLE AS wins, count_if(won) / count(*) AS share FROM s GROUP BY item),
m AS (SELECT 'shown' AS measure_a, 'wins' AS measure_b, shown AS a, wins AS b FROM i
      UNION ALL SELECT 'shown', 'win_share', shown, share FROM i
      UNION ALL SELECT 'wins', 'win_share', wins, share FROM i),
v AS (SELECT measure_a, measure_b, a, b, count(*) AS n FROM m GROUP BY ALL),
p AS (SELECT x.measure_a, x.measure_b, sum(CASE WHEN x.b > y.b THEN x.n * y.n ELSE 0 END) AS c,
             sum(CASE WHEN x.b < y.b THEN x.n * y.n ELSE 0 END) AS d, sum(x.n * y.n) AS ca
      FROM v x JOIN v y ON x.measure_a = y.measure_a AND x.measure_b = y.measure_b AND x.a > y.a GROUP BY ALL),
b AS (SELECT measure_a, measure_b, (sum(n) * sum(n) - sum(n * n)) / 2 AS cb
      FROM (SELECT measure_a, measure_b, b, sum(n) AS n FROM v GROUP BY ALL) GROUP BY ALL)
SELECT measure_a, measure_b, CAST(c AS BIGINT) AS concordant, CAST(d AS BIGINT) AS discordant, (c - d) / sqrt(ca * cb) AS tau
FROM p JOIN b USING (measure_a, measure_b)
"""
