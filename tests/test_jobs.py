"""Write jobs: reruns change nothing, resumes pick up where they stopped, no line lost or doubled."""

import datetime as dt

import pytest

from pairvote.plans import log_jobs
from pairvote.sources import tables as T

UTC = dt.timezone.utc


def _ts(day, hour=12):
    return dt.datetime(2017, 1, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def small_log(spark):
    # Made-up log: vote 2 redelivered within its day, votes spread over three receipt days.
    rows = [
        (1, "a", "b", "left", _ts(1), _ts(1)),
        (2, "b", "c", "right", _ts(1), _ts(2)),
        (2, "b", "c", "right", _ts(1), _ts(2)),
        (3, "a", "c", "left", _ts(2), _ts(2)),
        (4, "c", "a", None, _ts(3), _ts(3)),
    ]
    schema = "vote_id long, lid string, rid string, voted string, voted_at timestamp, received_at timestamp"
    return spark.createDataFrame(rows, schema)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_batches_rerun_and_resume(spark, small_log, tmp_path):
    target = str(tmp_path / "merged")
    log_jobs.merge_batch(spark, small_log.where("vote_id < 3"), target)
    log_jobs.merge_batch(spark, small_log.where("vote_id < 3"), target)
    final = log_jobs.merge_vote_batches(spark, small_log, target, days_per_run=1)
    want = _rows(small_log.distinct())
    assert _rows(final) == want
    assert _rows(log_jobs.merge_vote_batches(spark, small_log, target)) == want


def test_votes_that_arrive_after_their_day_was_merged(spark, small_log, tmp_path):
    target = str(tmp_path / "merged")
    log_jobs.merge_vote_batches(spark, small_log.where("vote_id <> 3"), target)
    assert _rows(log_jobs.merge_vote_batches(spark, small_log, target)) == _rows(small_log.distinct())


def test_merging_an_empty_log(spark, small_log, tmp_path):
    assert log_jobs.merge_vote_batches(spark, small_log.limit(0), str(tmp_path / "merged")).count() == 0


def test_merge_keeps_a_stored_vote(spark, small_log, tmp_path):
    target = str(tmp_path / "merged")
    log_jobs.merge_batch(spark, small_log, target)
    later = small_log.where("vote_id = 2").selectExpr(
        "vote_id", "'changed' AS lid", "rid", "voted", "voted_at", "received_at + INTERVAL 2 DAYS AS received_at"
    )
    log_jobs.merge_batch(spark, later, target)
    stored = spark.read.parquet(target).where("vote_id = 2").collect()
    assert len(stored) == 1 and stored[0].lid == "b"


def test_dedup_log(spark, small_log, tmp_path):
    out = log_jobs.dedup_vote_log(spark, small_log, str(tmp_path / "dedup"))
    assert out.count() == 4
    assert sorted(r.vote_id for r in out.collect()) == [1, 2, 3, 4]


def test_votes_by_day_loads(spark, sf_small, tmp_path):
    lines, files = T.vote_lines(spark, sf_small), T.vote_files(spark, sf_small)
    target = str(tmp_path / "by-day")
    first = _rows(log_jobs.write_votes_by_day(spark, lines, files, target))
    assert len(first) == lines.count()
    # Running the last load again changes nothing.
    staging = str(tmp_path / "staged")
    log_jobs.stage_landed_votes(lines, files, staging)
    last_day = log_jobs.landing_days(files)[-1]
    log_jobs.load_votes_for_day(spark.read.parquet(staging), last_day, target)
    again = spark.read.parquet(target).select("vote_date", "file_name", "lid", "rid", "voted")
    assert _rows(again) == first


def test_quarantine_splits_every_line_once(spark, sf_small, tmp_path):
    lines, files = T.vote_lines(spark, sf_small), T.vote_files(spark, sf_small)
    report = log_jobs.quarantine_bad_lines(spark, lines, files, str(tmp_path / "q")).collect()
    assert sum(r.lines for r in report) == lines.count()
    assert all(r.lines == r.clean + r.quarantined for r in report)
    assert len(report) == files.count()


def test_missing_votes_are_recovered_once(spark, tmp_path):
    # Made-up ids; one vote is logged once and exported three times, one file isn't listed.
    a, b = "a" * 11, "b" * 11
    log = spark.createDataFrame(
        [(1, a, b, "left", _ts(1), _ts(1)), (1, a, b, "left", _ts(1), _ts(1)), (2, a, b, "tie", _ts(1), _ts(1))],
        "vote_id long, lid string, rid string, voted string, voted_at timestamp, received_at timestamp",
    )
    lines = [f"\ufeff{a},{b},left\r", f" {a} ,{b},LEFT,9", f"{a},{b},left", f"{b},{a},right", f"{a},{b}", "", f"{a},{b},tie"]
    rows = [("one", k, line) for k, line in enumerate(lines)] + [("unlisted", 1, f"{b},{a},left")]
    landed = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    files = spark.createDataFrame([("one", dt.date(2017, 1, 1))], "file_name string, vote_date date")
    out = str(tmp_path / "completed")
    found = log_jobs.recover_missing_votes(spark, log, landed, files, out)
    day = dt.date(2017, 1, 1)
    assert _rows(found) == sorted([(day, a, b, "left")] * 2 + [(day, b, a, "right")], key=str)
    assert spark.read.parquet(out).count() == 4
    assert log_jobs.add_missing_votes(spark, log_jobs.exported_votes(landed, files), out).count() == 0
    assert spark.read.parquet(out).count() == 4


def test_item_keys_outlast_later_votes_and_lead_back_to_the_log(spark, small_log, tmp_path):
    votes = log_jobs.write_star_schema(spark, small_log, str(tmp_path / "star"))
    items = {r.item_key: r.item for r in spark.read.parquet(str(tmp_path / "star" / "items")).collect()}
    assert items == {1: "a", 2: "b", 3: "c"}
    back = [(r.vote_id, items.get(r.left_key), items.get(r.right_key), r.voted, r.voted_at, r.received_at) for r in votes.collect()]
    assert sorted(back, key=str) == _rows(small_log.distinct())
    # Made up: a later vote with a missing id and one that sorts before all others.
    later = spark.createDataFrame([(5, None, "A", "left", _ts(1), _ts(4))], small_log.schema)
    assert dict(map(tuple, log_jobs.number_items(small_log.union(later)).collect())) == items | {4: "A"}
