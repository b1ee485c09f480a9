import math
import random

from pairvote.operators import agreement as A


def brute_force(rows):
    concordant = discordant = untied_a = untied_b = 0
    for k, (a, b) in enumerate(rows):
        for c, d in rows[:k]:
            concordant += (a - c) * (b - d) > 0
            discordant += (a - c) * (b - d) < 0
            untied_a += a != c
            untied_b += b != d
    scale = math.sqrt(untied_a * untied_b)
    return concordant, discordant, (concordant - discordant) / scale if scale else None


def test_counts_match_all_pairs(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(12), draw.randrange(-3, 30), draw.random()) for _ in range(150)]
    pairs = [("x", "y"), ("y", "x"), ("x", "z"), ("z", "z")]
    found = A.rank_agreement(spark.createDataFrame(rows, "x int, y long, z double"), pairs).collect()
    assert len(found) == len(pairs)
    for row in found:
        columns = ["xyz".index(row.measure_a), "xyz".index(row.measure_b)]
        concordant, discordant, tau = brute_force([tuple(r[c] for c in columns) for r in rows])
        assert (row.concordant, row.discordant) == (concordant, discordant) and math.isclose(row.tau, tau)


def test_ties_nulls_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (1, None)], "x int, y int")
    assert [tuple(r) for r in A.rank_agreement(rows, [("x", "y")]).collect()] == [("x", "y", 0, 0, None)]
    assert [tuple(r) for r in A.rank_agreement(rows.limit(0), [("x", "y")]).collect()] == [("x", "y", 0, 0, None)]


def test_measures_count_each_vote_once(spark):
    rows = [(1, "a", "b", "left"), (1, "a", "b", "left"), (2, "b", "a", "left"), (3, "a", "c", "right"), (4, "a", "a", "left"), (5, "a", "b", "tie")]
    found = A.exposure_measures(spark.createDataFrame(rows, "vote_id long, lid string, rid string, voted string"))
    assert {r.item: (r.shown, r.wins) for r in found.collect()} == {"a": (3, 1), "b": (2, 1), "c": (1, 1)}
