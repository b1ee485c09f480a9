"""Calendar reports use UTC days and hours whatever the session time zone is."""

import pytest

from pairvote.operators import quality, timeline
from pairvote.sources import tables as T


@pytest.fixture
def in_other_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


REPORTS = [
    (timeline.daily_votes_by_side, ("voted", "voted_at"), ("day", "left", "right", "other", "total")),
    (timeline.votes_per_hour_of_day, ("voted", "voted_at"), ("hour", "votes", "left", "right")),
    (timeline.weekly_top_left_items, ("lid", "voted_at"), ("week", "rank", "lid", "count")),
    (quality.late_votes_by_day, ("vote_id", "voted_at", "received_at"), ("day", "votes", "late")),
]


@pytest.mark.parametrize("build,reads,cols", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_same_days_in_any_zone(spark, sf_small, build, reads, cols, request):
    utc = _rows(build(T.vote_log(spark, sf_small, reads)), cols)
    request.getfixturevalue("in_other_zone")
    assert _rows(build(T.vote_log(spark, sf_small, reads)), cols) == utc


def test_file_audit_hours_in_any_zone(spark, sf_small, request):
    def audit():
        rows = quality.file_load_audit(T.vote_files(spark, sf_small), T.vote_lines(spark, sf_small)).collect()
        return sorted((r.file_name, r.vote_date, round(r.hours_after_day, 9), r.out_of_order) for r in rows)

    utc = audit()
    request.getfixturevalue("in_other_zone")
    assert audit() == utc
