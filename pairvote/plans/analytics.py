"""Report jobs over items, pairs, time and data quality, each of (session, folder).

Reference SQL (DuckDB dialect, over views named after the tables) follows the jobs and
states what each one returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairvote.operators import items, pairs, quality, timeline
from pairvote.sources import tables as T


def item_appearances(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_appearances(T.votes(spark, folder))


def item_win_record(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_win_record(T.votes(spark, folder))


def top_winners(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return items.top_winners(T.votes(spark, folder), k)


def item_side_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_side_win_rates(T.votes(spark, folder))


def item_appearance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_appearance_histogram(T.votes(spark, folder))


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    return items.distinct_items(T.votes(spark, folder))


def item_votes_by_list(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_votes_by_list(T.votes(spark, folder), T.pick_lists(spark, folder))


def pick_list_check(spark: SparkSession, folder: str) -> DataFrame:
    return items.pick_list_check(T.votes(spark, folder), T.pick_lists(spark, folder))


def pair_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.pair_matchups(T.votes(spark, folder))


def majority_winner_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.majority_winner_per_pair(T.votes(spark, folder))


def contested_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.contested_pairs(T.votes(spark, folder))


def reversed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.reversed_pairs(T.votes(spark, folder))


def beaten_opponents_count(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.beaten_opponents_count(T.votes(spark, folder))


def copeland_scores(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.copeland_scores(T.votes(spark, folder))


def head_to_head_matrix(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return pairs.head_to_head_matrix(T.votes(spark, folder), k)


def win_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.win_cycles(T.votes(spark, folder))


def _log(spark, folder, *cols):
    return T.vote_log(spark, folder, cols)


def daily_votes_by_side(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.daily_votes_by_side(_log(spark, folder, "voted", "voted_at"))


def votes_per_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.votes_per_hour_of_day(_log(spark, folder, "voted", "voted_at"))


def daily_leader(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.daily_leader(_log(spark, folder, "lid", "voted_at"))


def weekly_top_left_items(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return timeline.weekly_top_left_items(_log(spark, folder, "lid", "voted_at"), k)


def rolling_7day_item_votes(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.rolling_7day_item_votes(_log(spark, folder, "lid", "rid", "voted_at"))


def item_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.item_first_last_seen(_log(spark, folder, "lid", "rid", "voted_at"))


def new_items_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.new_items_by_day(_log(spark, folder, "lid", "rid", "voted_at"))


def vote_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """The hour in which each item won most votes, so that vote stuffing shows."""
    return timeline.vote_bursts(T.vote_log(spark, folder, ("vote_id", "lid", "rid", "voted", "voted_at")))


def latest_vote_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.latest_vote_per_pair(_log(spark, folder, "vote_id", "lid", "rid", "voted", "voted_at"))


def vote_log_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vote_log_quality(T.vote_log(spark, folder))


def late_votes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_votes_by_day(_log(spark, folder, "vote_id", "voted_at", "received_at"))


def case_collision_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.case_collision_ids(_log(spark, folder, "lid", "rid"))


def malformed_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.malformed_ids(_log(spark, folder, "lid", "rid"))


def self_pair_votes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.self_pair_votes(_log(spark, folder, "vote_id", "lid", "rid", "voted"))


def validate_vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_vote_lines(T.vote_lines(spark, folder))


def compare_ingest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return quality.compare_ingest_paths(T.vote_lines(spark, folder))


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.file_load_audit(T.vote_files(spark, folder), T.vote_lines(spark, folder))


def votes_by_collector_day(spark: SparkSession, folder: str) -> DataFrame:
    return quality.votes_by_collector_day(T.vote_files(spark, folder), T.vote_lines(spark, folder))


# ---------------------------------------------------------------------------------------
# Reference SQL. Sides of a vote: lid wins on 'left', rid wins on 'right'; other values
# decide nothing. Days and hours are UTC.

_SIDES = "SELECT lid AS item, true AS is_left, * FROM pair_votes UNION ALL SELECT rid, false, * FROM pair_votes"

ITEM_APPEARANCES_SQL = f"""
SELECT item, count(*) FILTER (WHERE is_left) AS left_count, count(*) FILTER (WHERE NOT is_left) AS right_count,
       count(*) AS total
FROM ({_SIDES}) s WHERE item IS NOT NULL GROUP BY item
"""

_WIN_LOSS = f"""
SELECT item,
       count(*) FILTER (WHERE (is_left AND voted = 'left') OR (NOT is_left AND voted = 'right')) AS wins,
       count(*) FILTER (WHERE (is_left AND voted = 'right') OR (NOT is_left AND voted = 'left')) AS losses
FROM ({_SIDES}) s WHERE lid IS NOT NULL AND rid IS NOT NULL GROUP BY item
"""

ITEM_WIN_RECORD_SQL = f"""
SELECT item, wins, losses, CASE WHEN wins + losses > 0 THEN wins / (wins + losses) END AS win_rate
FROM ({_WIN_LOSS}) w
"""

TOP_WINNERS_SQL = f"SELECT item, wins, losses FROM ({_WIN_LOSS}) w ORDER BY wins DESC, item LIMIT 10"

_DECIDED = (
    "SELECT * FROM pair_votes WHERE lid IS NOT NULL AND rid IS NOT NULL AND lid <> rid "
    "AND voted IN ('left', 'right')"
)

ITEM_SIDE_WIN_RATES_SQL = f"""
WITH d AS ({_DECIDED}),
s AS (SELECT lid AS item, true AS is_left, voted = 'left' AS won FROM d
      UNION ALL SELECT rid, false, voted = 'right' FROM d)
SELECT item,
       count(*) FILTER (WHERE is_left) AS left_votes, count(*) FILTER (WHERE is_left AND won) AS left_wins,
       count(*) FILTER (WHERE NOT is_left) AS right_votes,
       count(*) FILTER (WHERE NOT is_left AND won) AS right_wins,
       CASE WHEN count(*) FILTER (WHERE is_left) > 0
            THEN count(*) FILTER (WHERE is_left AND won) / count(*) FILTER (WHERE is_left) END AS left_rate,
       CASE WHEN count(*) FILTER (WHERE NOT is_left) > 0
            THEN count(*) FILTER (WHERE NOT is_left AND won) / count(*) FILTER (WHERE NOT is_left) END AS right_rate
FROM s GROUP BY item
"""

ITEM_APPEARANCE_HISTOGRAM_SQL = f"""
SELECT total AS appearances, count(*) AS items FROM ({ITEM_APPEARANCES_SQL}) a GROUP BY total
"""

DISTINCT_ITEMS_SQL = """
SELECT (SELECT count(DISTINCT lid) FROM pair_votes) AS left_items,
       (SELECT count(DISTINCT rid) FROM pair_votes) AS right_items,
       (SELECT count(DISTINCT x) FROM (SELECT lid AS x FROM pair_votes UNION ALL SELECT rid FROM pair_votes)) AS items
"""

ITEM_VOTES_BY_LIST_SQL = """
SELECT l.list_name, l.side, l.position, l.item_id,
       (SELECT count(*) FROM pair_votes v WHERE v.lid = l.item_id OR v.rid = l.item_id) AS appearances,
       (SELECT count(*) FROM pair_votes v WHERE v.lid = l.item_id AND v.voted = 'left')
     + (SELECT count(*) FROM pair_votes v WHERE v.rid = l.item_id AND v.voted = 'right') AS wins
FROM pick_lists l
"""

PICK_LIST_CHECK_SQL = """
WITH ids AS (SELECT DISTINCT x FROM (SELECT lid AS x FROM pair_votes UNION ALL SELECT rid FROM pair_votes)
             WHERE x IS NOT NULL)
SELECT l.list_name, l.side, l.position, l.item_id,
       (SELECT count(*) FROM pair_votes v WHERE v.lid = l.item_id OR v.rid = l.item_id) AS exact_votes,
       coalesce((SELECT list_sort(list(x)) FROM ids
                 WHERE x <> l.item_id
                   AND translate(trim(x, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                       = translate(trim(l.item_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), []) AS near_ids
FROM pick_lists l
"""

PAIR_MATCHUPS_SQL = f"""
WITH d AS (SELECT least(lid, rid) AS a, greatest(lid, rid) AS b,
                  CASE WHEN voted = 'left' THEN lid ELSE rid END AS w FROM ({_DECIDED}))
SELECT a AS item_a, b AS item_b, count(*) AS votes, count(*) FILTER (WHERE w = a) AS wins_a,
       count(*) FILTER (WHERE w = b) AS wins_b
FROM d GROUP BY a, b
"""

MAJORITY_WINNER_PER_PAIR_SQL = f"""
SELECT item_a, item_b,
       CASE WHEN wins_a > wins_b THEN item_a WHEN wins_b > wins_a THEN item_b END AS winner,
       abs(wins_a - wins_b) AS margin
FROM ({PAIR_MATCHUPS_SQL}) m
"""

CONTESTED_PAIRS_SQL = """
SELECT lid, rid, count(*) FILTER (WHERE voted = 'left') AS left_wins, count(*) FILTER (WHERE voted = 'right') AS right_wins
FROM pair_votes WHERE lid IS NOT NULL AND rid IS NOT NULL AND voted IN ('left', 'right')
GROUP BY lid, rid HAVING left_wins > 0 AND right_wins > 0
"""

REVERSED_PAIRS_SQL = """
WITH c AS (SELECT lid, rid, count(*) AS n FROM pair_votes
           WHERE lid IS NOT NULL AND rid IS NOT NULL AND lid <> rid GROUP BY lid, rid)
SELECT a.lid, a.rid, a.n AS votes, b.n AS reverse_votes FROM c a JOIN c b ON a.lid = b.rid AND a.rid = b.lid
"""

BEATEN_OPPONENTS_COUNT_SQL = """
WITH d AS (SELECT CASE WHEN voted = 'left' THEN lid ELSE rid END AS w,
                  CASE WHEN voted = 'left' THEN rid ELSE lid END AS l
           FROM pair_votes WHERE lid IS NOT NULL AND rid IS NOT NULL AND voted IN ('left', 'right')),
items AS (SELECT w AS item FROM d UNION SELECT l FROM d)
SELECT item,
       (SELECT count(DISTINCT l) FROM d WHERE d.w = items.item) AS beaten,
       (SELECT count(DISTINCT w) FROM d WHERE d.l = items.item) AS beaten_by
FROM items
"""

COPELAND_SCORES_SQL = f"""
WITH m AS ({PAIR_MATCHUPS_SQL}),
o AS (SELECT item_a AS item, sign(wins_a - wins_b) AS o FROM m UNION ALL SELECT item_b, sign(wins_b - wins_a) FROM m),
s AS (SELECT item, count(*) FILTER (WHERE o > 0) AS majority_wins, count(*) FILTER (WHERE o < 0) AS majority_losses,
             count(*) FILTER (WHERE o = 0) AS draws FROM o GROUP BY item)
SELECT item, majority_wins, majority_losses, draws, majority_wins - majority_losses AS score,
       CAST(rank() OVER (ORDER BY majority_wins - majority_losses DESC) AS INTEGER) AS rank
FROM s
"""

HEAD_TO_HEAD_MATRIX_SQL = f"""
WITH t AS (SELECT item FROM ({ITEM_APPEARANCES_SQL}) a ORDER BY total DESC, item LIMIT 10),
d AS (SELECT CASE WHEN voted = 'left' THEN lid ELSE rid END AS w,
             CASE WHEN voted = 'left' THEN rid ELSE lid END AS l FROM ({_DECIDED}))
SELECT x.item AS winner, y.item AS loser, (SELECT count(*) FROM d WHERE d.w = x.item AND d.l = y.item) AS wins
FROM t x, t y WHERE x.item <> y.item
"""

WIN_CYCLES_SQL = f"""
WITH e AS (SELECT CASE WHEN wins_a > wins_b THEN item_a ELSE item_b END AS s,
                  CASE WHEN wins_a > wins_b THEN item_b ELSE item_a END AS d
           FROM ({PAIR_MATCHUPS_SQL}) m WHERE wins_a <> wins_b)
SELECT e1.s AS a, e1.d AS b, e2.d AS c
FROM e e1 JOIN e e2 ON e1.d = e2.s JOIN e e3 ON e2.d = e3.s AND e3.d = e1.s
WHERE e1.s < e1.d AND e1.s < e2.d
"""

_DAY = "CAST(voted_at AT TIME ZONE 'UTC' AS DATE)"

DAILY_VOTES_BY_SIDE_SQL = f"""
SELECT {_DAY} AS day, count(*) FILTER (WHERE voted = 'left') AS "left",
       count(*) FILTER (WHERE voted = 'right') AS "right",
       count(*) - count(*) FILTER (WHERE voted IN ('left', 'right')) AS other, count(*) AS total,
       CASE WHEN count(*) FILTER (WHERE voted IN ('left', 'right')) > 0
            THEN count(*) FILTER (WHERE voted = 'left') / count(*) FILTER (WHERE voted IN ('left', 'right')) END
         AS left_share
FROM pair_votes GROUP BY 1
"""

VOTES_PER_HOUR_OF_DAY_SQL = """
SELECT CAST(hour(voted_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS votes,
       count(*) FILTER (WHERE voted = 'left') AS "left", count(*) FILTER (WHERE voted = 'right') AS "right",
       CASE WHEN count(*) FILTER (WHERE voted IN ('left', 'right')) > 0
            THEN count(*) FILTER (WHERE voted = 'left') / count(*) FILTER (WHERE voted IN ('left', 'right')) END
         AS left_share
FROM pair_votes GROUP BY 1
"""

DAILY_LEADER_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, lid, count(*) AS count FROM pair_votes WHERE lid IS NOT NULL GROUP BY 1, 2)
SELECT day, lid, count, day_total FROM (
  SELECT day, lid, count, sum(count) OVER (PARTITION BY day)::BIGINT AS day_total,
         row_number() OVER (PARTITION BY day ORDER BY count DESC, lid) AS rn FROM c) WHERE rn = 1
"""

WEEKLY_TOP_LEFT_ITEMS_SQL = f"""
WITH c AS (SELECT date_trunc('week', {_DAY})::DATE AS week, lid, count(*) AS count
           FROM pair_votes WHERE lid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY count DESC, lid) AS INTEGER) AS rank, lid, count
      FROM c)
SELECT * FROM r WHERE rank <= 10
"""

_ITEM_DAY = f"""
SELECT item, {_DAY} AS day, count(*) AS day_count FROM
  (SELECT lid AS item, voted_at FROM pair_votes UNION ALL SELECT rid, voted_at FROM pair_votes)
WHERE item IS NOT NULL GROUP BY 1, 2
"""

ROLLING_7DAY_ITEM_VOTES_SQL = f"""
SELECT a.item, a.day, a.day_count, sum(b.day_count)::BIGINT AS rolling_7d
FROM ({_ITEM_DAY}) a JOIN ({_ITEM_DAY}) b ON a.item = b.item AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.item, a.day, a.day_count
"""

ITEM_FIRST_LAST_SEEN_SQL = f"""
SELECT item, min(voted_at) AS first_voted_at, max(voted_at) AS last_voted_at, count(DISTINCT {_DAY}) AS active_days
FROM (SELECT lid AS item, voted_at FROM pair_votes UNION ALL SELECT rid, voted_at FROM pair_votes)
WHERE item IS NOT NULL GROUP BY item
"""

NEW_ITEMS_BY_DAY_SQL = """
WITH f AS (SELECT item, CAST(min(voted_at) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM (SELECT lid AS item, voted_at FROM pair_votes UNION ALL SELECT rid, voted_at FROM pair_votes)
           WHERE item IS NOT NULL GROUP BY item),
n AS (SELECT day, count(*) AS new_items FROM f GROUP BY day)
SELECT day, new_items, sum(new_items) OVER (ORDER BY day)::BIGINT AS cumulative_items FROM n
"""

LATEST_VOTE_PER_PAIR_SQL = """
SELECT lid, rid, vote_id, voted, voted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lid, rid ORDER BY voted_at DESC, vote_id DESC) AS rn
  FROM pair_votes WHERE lid IS NOT NULL AND rid IS NOT NULL) WHERE rn = 1
"""

VOTE_LOG_QUALITY_SQL = """
SELECT count(*) AS rows, count(DISTINCT vote_id) AS distinct_votes, count(*) - count(DISTINCT vote_id) AS extra_copies,
       count(*) FILTER (WHERE lid IS NULL) AS null_lid, count(*) FILTER (WHERE rid IS NULL) AS null_rid,
       count(*) FILTER (WHERE voted IS NULL OR voted NOT IN ('left', 'right')) AS odd_side,
       count(*) FILTER (WHERE lid = rid) AS self_pairs,
       count(*) FILTER (WHERE received_at > voted_at + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (WHERE received_at < voted_at) AS early
FROM pair_votes
"""

LATE_VOTES_BY_DAY_SQL = f"""
WITH v AS (SELECT DISTINCT vote_id, voted_at, received_at FROM pair_votes)
SELECT {_DAY} AS day, count(*) AS votes,
       count(*) FILTER (WHERE received_at > voted_at + INTERVAL 1 HOUR) AS late,
       max(epoch_us(received_at) - epoch_us(voted_at)) / 1e6 AS max_delay_seconds
FROM v GROUP BY 1
"""

CASE_COLLISION_IDS_SQL = """
WITH ids AS (SELECT DISTINCT x FROM (SELECT lid AS x FROM pair_votes UNION ALL SELECT rid FROM pair_votes)
             WHERE x IS NOT NULL),
g AS (SELECT translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded, list_sort(list(x)) AS ids FROM ids GROUP BY 1 HAVING count(*) >= 2)
SELECT folded, ids, (SELECT count(*) FROM pair_votes v WHERE translate(v.lid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = g.folded
                                                      OR translate(v.rid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = g.folded) AS votes
FROM g
"""

MALFORMED_IDS_SQL = """
WITH s AS (SELECT lid AS id, true AS is_left FROM pair_votes UNION ALL SELECT rid, false FROM pair_votes)
SELECT id, count(*) FILTER (WHERE is_left) AS as_left, count(*) FILTER (WHERE NOT is_left) AS as_right
FROM s WHERE id IS NOT NULL AND NOT regexp_full_match(id, '[A-Za-z0-9_-]{11}') GROUP BY id
"""

SELF_PAIR_VOTES_SQL = """
SELECT lid AS item, voted, count(*) AS votes, count(DISTINCT vote_id) AS distinct_votes
FROM pair_votes WHERE lid = rid GROUP BY lid, voted
"""

_LINE = "(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END)"

VALIDATE_VOTE_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_LINE} AS t FROM vote_lines),
p AS (SELECT file_name, line_no, t, string_split(t, ',') AS f FROM l)
SELECT file_name, line_no,
       CASE WHEN t = '' THEN 'blank'
            WHEN len(f) <> 3 THEN 'fields'
            WHEN NOT regexp_full_match(f[1], '[A-Za-z0-9_-]{{11}}') OR NOT regexp_full_match(f[2], '[A-Za-z0-9_-]{{11}}')
              THEN 'id'
            WHEN f[3] NOT IN ('left', 'right') THEN 'side' END AS problem
FROM p WHERE problem IS NOT NULL
"""

COMPARE_INGEST_PATHS_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_LINE} AS t FROM vote_lines),
p AS (SELECT file_name, line_no, string_split(t, ',') AS f,
             len(string_split(rtrim(t, ','), ',')) AS kept, rtrim(t, ',') = '' AS all_commas FROM l),
q AS (SELECT file_name, line_no, all_commas OR kept < 3 AS strict_fails,
             f[1] AS r1, f[2] AS r2, f[3] AS r3,
             nullif(f[1], '\\N') AS lenient_lid, nullif(f[2], '\\N') AS lenient_rid, nullif(f[3], '\\N') AS lenient_voted
      FROM p)
SELECT file_name, line_no, strict_fails,
       CASE WHEN NOT strict_fails THEN r1 END AS strict_lid, CASE WHEN NOT strict_fails THEN r2 END AS strict_rid,
       CASE WHEN NOT strict_fails THEN r3 END AS strict_voted, lenient_lid, lenient_rid, lenient_voted
FROM q
WHERE strict_fails OR r1 IS DISTINCT FROM lenient_lid OR r2 IS DISTINCT FROM lenient_rid
   OR r3 IS DISTINCT FROM lenient_voted
"""

FILE_LOAD_AUDIT_SQL = """
SELECT f.file_name, f.vote_date, f.landed_at,
       (SELECT count(*) FROM vote_lines l WHERE l.file_name = f.file_name) AS lines,
       (epoch_us(f.landed_at) - (date_diff('day', DATE '1970-01-01', f.vote_date) + 1) * 86400000000) / 3.6e9
         AS hours_after_day,
       EXISTS (SELECT 1 FROM vote_files g WHERE g.vote_date > f.vote_date AND g.landed_at < f.landed_at) AS out_of_order
FROM vote_files f
"""

VOTES_BY_COLLECTOR_DAY_SQL = """
WITH c AS (SELECT file_name, count(*) AS n FROM vote_lines GROUP BY file_name)
SELECT f.collector, f.vote_date, count(*) AS files, count(*) FILTER (WHERE c.n IS NULL) AS empty_files,
       coalesce(sum(c.n), 0)::BIGINT AS lines, max(f.landed_at) AS last_landed_at
FROM vote_files f LEFT JOIN c ON c.file_name = f.file_name GROUP BY 1, 2
"""

VOTE_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT vote_id, lid, rid, voted, voted_at FROM pair_votes
           WHERE lid IS NOT NULL AND rid IS NOT NULL AND lid <> rid AND voted IN ('left', 'right')),
w AS (SELECT CASE WHEN voted = 'left' THEN lid ELSE rid END AS item, voted_at, epoch_us(voted_at) AS micros FROM d),
s AS (SELECT item, voted_at, count(*) OVER (PARTITION BY item ORDER BY micros RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS n FROM w),
r AS (SELECT *, count(*) OVER (PARTITION BY item) AS wins, row_number() OVER (PARTITION BY item ORDER BY n DESC, voted_at) AS place FROM s)
SELECT item, wins, n AS peak_wins, voted_at AS peak_start FROM r WHERE place = 1
"""
