import datetime as dt
import random

from pairvote.operators.timeline import vote_bursts


def test_bursts_match_brute_force(spark):
    start, hour = dt.datetime(2017, 1, 1), dt.timedelta(hours=1)
    draw = random.Random(6)
    # Invented votes on full minutes, so that many wins lie exactly an hour apart.
    rows = [(k, draw.choice("ab"), "c", draw.choice(["left", "right"]), start + dt.timedelta(minutes=draw.randrange(600))) for k in range(400)]
    rows += rows[:50] + [(900, "a", "a", "left", start), (901, "a", None, "left", start), (902, "d", "a", "left", start)]
    wins = {}
    for _, lid, rid, voted, at in {row for row in rows if row[2] not in (None, row[1])}:
        wins.setdefault(lid if voted == "left" else rid, []).append(at)
    wanted = {}
    for item, times in wins.items():
        peak, first = max((sum(at <= other < at + hour for other in times), start - at) for at in times)
        wanted[item] = (len(times), peak, start - first)
    votes = spark.createDataFrame(rows, "vote_id long, lid string, rid string, voted string, voted_at timestamp")
    assert {r.item: (r.wins, r.peak_wins, r.peak_start) for r in vote_bursts(votes).collect()} == wanted
