"""Runnable write jobs over a folder of vote tables, each of (session, folder).

Outputs go to fresh folders under the session's shared folder; each job returns what
it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairvote.operators import reports as R
from pairvote.plans import log_jobs
from pairvote.sources import tables as T


def export_vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.export_vote_lines(spark, T.vote_log(spark, folder))


def dedup_vote_log(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.dedup_vote_log(spark, T.vote_log(spark, folder))


def merge_vote_batches(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.merge_vote_batches(spark, T.vote_log(spark, folder))


def write_votes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.write_votes_by_day(spark, T.vote_lines(spark, folder), T.vote_files(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.quarantine_bad_lines(spark, T.vote_lines(spark, folder), T.vote_files(spark, folder))


def write_report_lines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return log_jobs.write_outcome_lines(spark, R.head_to_head_top_k(T.votes(spark, folder), k))


def clean_vote_log(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.clean_vote_log(spark, T.vote_log(spark, folder))


def reconcile_vote_exports(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.reconcile_vote_exports(T.vote_log(spark, folder), T.vote_lines(spark, folder), T.vote_files(spark, folder))


def recover_missing_votes(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.recover_missing_votes(spark, T.vote_log(spark, folder), T.vote_lines(spark, folder), T.vote_files(spark, folder))


def vote_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return log_jobs.write_star_schema(spark, T.vote_log(spark, folder))


# Reference SQL (DuckDB dialect).

EXPORT_VOTE_LINES_SQL = r"""
SELECT vote_id, concat_ws(',', coalesce(lid, '\N'), coalesce(rid, '\N'), coalesce(voted, '\N')) AS line
FROM pair_votes
WHERE NOT regexp_matches(coalesce(lid, '') || coalesce(rid, '') || coalesce(voted, ''), '[,\n\r]')
"""

DEDUP_VOTE_LOG_SQL = "SELECT DISTINCT vote_id, lid, rid, voted, voted_at, received_at FROM pair_votes"

MERGE_VOTE_BATCHES_SQL = DEDUP_VOTE_LOG_SQL

WRITE_VOTES_BY_DAY_SQL = r"""
WITH l AS (SELECT file_name,
                  string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM vote_lines)
SELECT v.vote_date, l.file_name, nullif(f[1], '\N') AS lid, nullif(f[2], '\N') AS rid, nullif(f[3], '\N') AS voted
FROM l JOIN vote_files v ON v.file_name = l.file_name
"""

QUARANTINE_BAD_LINES_SQL = """
WITH l AS (SELECT file_name, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS t
           FROM vote_lines),
p AS (SELECT file_name, t, string_split(t, ',') AS f FROM l),
c AS (SELECT file_name,
             t <> '' AND len(f) = 3 AND regexp_full_match(f[1], '[A-Za-z0-9_-]{11}')
             AND regexp_full_match(f[2], '[A-Za-z0-9_-]{11}') AND f[3] IN ('left', 'right') AS ok FROM p)
SELECT v.file_name, count(c.file_name) AS lines, count(*) FILTER (WHERE c.ok) AS clean,
       count(*) FILTER (WHERE NOT c.ok) AS quarantined
FROM vote_files v LEFT JOIN c ON c.file_name = v.file_name GROUP BY v.file_name
"""

WRITE_REPORT_LINES_SQL = """
WITH h AS (SELECT DISTINCT lid, rid, voted FROM pair_votes
           WHERE lid IN (SELECT lid FROM pair_votes GROUP BY lid ORDER BY count(*) DESC, lid ASC NULLS FIRST LIMIT 10)
             AND rid IN (SELECT rid FROM pair_votes GROUP BY rid ORDER BY count(*) DESC, rid ASC NULLS FIRST LIMIT 10))
SELECT CAST(row_number() OVER (ORDER BY lid DESC NULLS LAST, rid DESC NULLS LAST, voted ASC NULLS FIRST) AS INTEGER) AS seq,
       'lid:' || coalesce(lid, 'null') || '    rid: ' || coalesce(rid, 'null') || '       voted:' || coalesce(voted, 'null')
         AS line
FROM h
"""

CLEAN_VOTE_LOG_SQL = """
SELECT * FROM (SELECT DISTINCT vote_id, trim(lid, ' ') AS lid, trim(rid, ' ') AS rid,
                      translate(trim(voted, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS voted, voted_at, received_at
               FROM pair_votes)
WHERE regexp_full_match(lid, '[A-Za-z0-9_-]{11}') AND regexp_full_match(rid, '[A-Za-z0-9_-]{11}') AND voted IN ('left', 'right')
"""

# Equal votes of a day are numbered on either side, and those with the same number match.
RECONCILE_VOTE_EXPORTS_SQL = r"""
WITH l AS (SELECT file_name,
                  string_split(CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END, ',') AS f
           FROM vote_lines),
x AS (SELECT vote_date AS day, nullif(f[1], '\N') AS lid, nullif(f[2], '\N') AS rid, nullif(f[3], '\N') AS voted
      FROM l JOIN vote_files USING (file_name)),
v AS (SELECT DISTINCT vote_id, lid, rid, voted, CAST(voted_at AS DATE) AS day FROM pair_votes),
nx AS (SELECT *, row_number() OVER (PARTITION BY day, lid, rid, voted) AS n FROM x),
nv AS (SELECT *, row_number() OVER (PARTITION BY day, lid, rid, voted) AS n FROM v),
m AS (SELECT nv.day, count(*) AS matched FROM nv JOIN nx ON nv.day = nx.day AND nv.n = nx.n AND nv.lid IS NOT DISTINCT FROM nx.lid
      AND nv.rid IS NOT DISTINCT FROM nx.rid AND nv.voted IS NOT DISTINCT FROM nx.voted GROUP BY nv.day),
d AS (SELECT day FROM v UNION SELECT vote_date FROM vote_files),
cv AS (SELECT day, count(*) AS logged FROM v GROUP BY day),
cx AS (SELECT day, count(*) AS exported FROM x GROUP BY day)
SELECT day, coalesce(logged, 0), coalesce(exported, 0), coalesce(matched, 0), coalesce(logged, 0) - coalesce(matched, 0),
       coalesce(exported, 0) - coalesce(matched, 0)
FROM d LEFT JOIN cv USING (day) LEFT JOIN cx USING (day) LEFT JOIN m USING (day)
"""

# Equal votes of a day are numbered on either side; those without the same number in the log are missing.
RECOVER_MISSING_VOTES_SQL = r"""
WITH l AS (SELECT file_name, CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS t FROM vote_lines),
p AS (SELECT file_name, string_split(CASE WHEN prefix(t, chr(65279)) THEN substr(t, 2) ELSE t END, ',') AS f FROM l),
x AS (SELECT vote_date AS day, f[1] AS lid, f[2] AS rid, f[3] AS voted, 'exported' AS origin FROM p JOIN vote_files USING (file_name)),
v AS (SELECT CAST(voted_at AS DATE) AS day, lid, rid, voted, 'logged' AS origin FROM (SELECT DISTINCT * FROM pair_votes)),
t AS (SELECT day, trim(lid, ' ') AS lid, trim(rid, ' ') AS rid, origin,
             translate(trim(voted, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS voted
      FROM (SELECT * FROM x UNION ALL SELECT * FROM v)),
n AS (SELECT *, row_number() OVER (PARTITION BY origin, day, lid, rid, voted) AS n FROM t
      WHERE regexp_full_match(lid, '[A-Za-z0-9_-]{11}') AND regexp_full_match(rid, '[A-Za-z0-9_-]{11}') AND voted IN ('left', 'right'))
SELECT day, lid, rid, voted FROM (SELECT day, lid, rid, voted, n FROM n WHERE origin = 'exported' EXCEPT SELECT day, lid, rid, voted, n FROM n WHERE origin = 'logged')
"""

VOTE_STAR_SCHEMA_SQL = """
WITH v AS (SELECT DISTINCT vote_id, lid, rid, voted, voted_at, received_at FROM pair_votes),
s AS (SELECT lid AS item, received_at, vote_id, 0 AS side FROM v UNION ALL SELECT rid, received_at, vote_id, 1 FROM v),
f AS (SELECT * FROM s WHERE item IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item ORDER BY received_at, vote_id, side) = 1),
i AS (SELECT item, row_number() OVER (ORDER BY received_at, vote_id, side) AS item_key FROM f)
SELECT vote_id, l.item_key AS left_key, r.item_key AS right_key, voted, voted_at, received_at
FROM v LEFT JOIN i l ON l.item = lid LEFT JOIN i r ON r.item = rid
"""
