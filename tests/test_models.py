"""Rankings, graphs, sketches and samples checked against brute-force computations."""

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pairvote.operators import approx, graph, pairs, stats, strength
from pairvote.sources import tables as T


@pytest.fixture(scope="module")
def log(spark, sf_mid):
    return T.vote_log(spark, sf_mid).cache()


@pytest.fixture(scope="module")
def log_pd(sf_mid):
    return pd.read_parquet(os.path.join(sf_mid, "pair_votes.parquet"))


def _decided(pdf, once=False):
    d = pdf[pdf.lid.notna() & pdf.rid.notna() & (pdf.lid != pdf.rid) & pdf.voted.isin(["left", "right"])]
    return d.drop_duplicates("vote_id") if once else d


def _winner_loser(d):
    left = d.voted == "left"
    return np.where(left, d.lid, d.rid), np.where(left, d.rid, d.lid)


def test_bradley_terry_matches_newton_solution(log, log_pd):
    d = _decided(log_pd, once=True)
    items = sorted(set(d.lid) | set(d.rid))
    idx = {s: i for i, s in enumerate(items)}
    li = d.lid.map(idx).to_numpy()
    ri = d.rid.map(idx).to_numpy()
    y = (d.voted == "left").to_numpy().astype(float)
    n = len(items)
    theta = np.zeros(n + 1)  # strengths, then the side term
    for _ in range(50):
        z = theta[li] - theta[ri] + theta[n]
        p = 1 / (1 + np.exp(-z))
        r = y - p
        g = np.zeros(n + 1)
        np.add.at(g, li, r)
        np.add.at(g, ri, -r)
        g[n] = r.sum()
        g[:n] -= theta[:n]
        w = p * (1 - p)
        h = np.zeros((n + 1, n + 1))
        for a, b, ww in ((li, li, w), (ri, ri, w), (li, ri, -w), (ri, li, -w)):
            np.add.at(h, (a, b), ww)
        np.add.at(h, (li, n), w)
        np.add.at(h, (n, li), w)
        np.add.at(h, (ri, n), -w)
        np.add.at(h, (n, ri), -w)
        h[n, n] = w.sum()
        h[:n, :n] += np.eye(n)
        step = np.linalg.solve(h, g)
        theta += step
        if np.abs(step).max() < 1e-12:
            break
    got = {r.item: r.strength for r in strength.bradley_terry_strengths(log).collect()}
    want = {s: theta[i] for s, i in idx.items()}
    want[None] = theta[n]
    assert set(got) == set(want)
    for key, value in want.items():
        tol = 1e-4 if abs(value) < 0.1 else 1e-3 * abs(value)
        assert abs(got[key] - value) <= tol, (key, got[key], value)


def test_pagerank_matches_dense_power_iteration(log, log_pd):
    d = _decided(log_pd)
    w, lo = _winner_loser(d)
    items = sorted(set(w) | set(lo))
    idx = {s: i for i, s in enumerate(items)}
    n = len(items)
    m = np.zeros((n, n))
    np.add.at(m, ([idx[x] for x in lo], [idx[x] for x in w]), 1.0)
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0) @ m
        nr = 0.15 / n + 0.85 * (spread + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            r = nr
            break
        r = nr
    got = {row.item: row for row in graph.pagerank_on_wins(log).collect()}
    assert len(got) == n
    order = sorted(items, key=lambda s: -r[idx[s]])
    for s in items:
        assert got[s].rank == pytest.approx(r[idx[s]], rel=1e-6, abs=1e-12)
    assert got[order[0]].position == 1
    assert sum(row.rank for row in got.values()) == pytest.approx(1.0, abs=1e-9)


def test_components_match_union_find(log, log_pd):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(log_pd.lid, log_pd.rid):
        for x in (a, b):
            if x is not None:
                find(x)
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.item: (r.component, r.component_size) for r in graph.comparison_components(log).collect()}
    assert got == want


def test_components_keep_isolated_items(spark):
    # Made-up votes: a self-pair, a missing partner and an undecided vote.
    votes = spark.createDataFrame(
        [("a", "b", "left"), ("c", "c", "right"), ("d", None, "left"), ("b", "e", "tie")],
        "lid string, rid string, voted string",
    )
    got = {r.item: (r.component, r.component_size) for r in graph.comparison_components(votes).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "e": ("a", 3), "c": ("c", 1), "d": ("d", 1)}


def test_components_on_a_long_chain(spark):
    # Made-up chain n40 - n39 - ... - n00 plus a separate pair, ids listed from the far end.
    names = [f"n{i:02d}" for i in range(40, -1, -1)]
    rows = [(a, b, "left") for a, b in zip(names, names[1:])] + [("x", "y", "right")]
    votes = spark.createDataFrame(rows, "lid string, rid string, voted string")
    got = {r.item: (r.component, r.component_size) for r in graph.comparison_components(votes).collect()}
    assert all(got[n] == ("n00", 41) for n in names)
    assert got["x"] == ("x", 2) and got["y"] == ("x", 2)


def test_reachability_breadth_first(spark):
    # Made-up votes forming a cycle a -> b -> c -> a plus an undecided vote.
    votes = spark.createDataFrame(
        [("a", "b", "left"), ("b", "c", "left"), ("c", "a", "left"), ("d", "a", "left"), ("a", "d", "tie")],
        "lid string, rid string, voted string",
    )
    got = {r.item: r.hops for r in graph.beat_reachability(votes, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2}
    assert {r.item: r.hops for r in graph.beat_reachability(votes, "zzz").collect()} == {"zzz": 0}


def test_predictor_beats_baselines(spark, log, log_pd, tmp_path):
    scored = strength.predict_vote_winner(log, str(tmp_path / "model")).toPandas()
    d = _decided(log_pd, once=True)
    split = pd.Timestamp("2017-01-01", tz="UTC")
    voted_at = pd.to_datetime(d.voted_at, utc=True)
    test, train = d[voted_at >= split], d[voted_at < split]
    assert set(scored.vote_id) == set(test.vote_id)
    truth = test.set_index("vote_id").voted.reindex(scored.vote_id).to_numpy()
    accuracy = (scored.predicted.to_numpy() == truth).mean()
    majority = max((truth == "left").mean(), (truth == "right").mean())
    assert accuracy >= majority + 0.05
    p = scored.p_left.clip(1e-6, 1 - 1e-6).to_numpy()
    y = truth == "left"
    loss = -np.mean(np.where(y, np.log(p), np.log(1 - p)))
    base = (train.voted == "left").mean()
    base_loss = -np.mean(np.where(y, math.log(base), math.log(1 - base)))
    assert loss < base_loss
    assert os.path.isdir(tmp_path / "model" / "regression")


def test_side_bias_matches_formula(log, log_pd):
    d = _decided(log_pd, once=True)
    n, left = len(d), int((d.voted == "left").sum())
    z = (left - n / 2) / math.sqrt(n / 4)
    row = stats.side_bias_test(log).first()
    assert (row.n, row.left_wins) == (n, left)
    assert row.z == pytest.approx(z, rel=1e-12)
    assert row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)


def test_side_bias_empty(spark):
    empty = spark.createDataFrame([], "vote_id long, lid string, rid string, voted string")
    row = stats.side_bias_test(empty).first()
    assert row.n == 0 and row.left_share is None and row.p_value is None


def test_approx_distinct_items(log, log_pd):
    row = approx.approx_distinct_items(log).first()
    left, right = set(log_pd.lid.dropna()), set(log_pd.rid.dropna())
    for got, want in ((row.left_items, len(left)), (row.right_items, len(right)), (row.items, len(left | right))):
        assert abs(got - want) <= 0.08 * want
        if want < 100:
            assert got == want


def test_approx_distinct_opponents(log, log_pd):
    both = log_pd[log_pd.lid.notna() & log_pd.rid.notna()]
    opp = defaultdict(set)
    for a, b in zip(both.lid, both.rid):
        opp[a].add(b)
        opp[b].add(a)
    got = {r.item: r.est_opponents for r in approx.approx_distinct_opponents(log).collect()}
    assert set(got) == set(opp)
    for item, s in opp.items():
        exact = len(s)
        assert got[item] == exact if exact < 100 else abs(got[item] - exact) <= 0.1 * exact


def test_heavy_hitters_bounds(log, log_pd):
    n = len(log_pd)
    true = Counter(log_pd.lid.dropna())
    got = {r.lid: r.est_count for r in approx.approx_heavy_left_items(log).collect()}
    for lid, c in true.items():
        if c >= 0.01 * n:
            assert lid in got
        if c < 0.009 * n:
            assert lid not in got
    for lid, est in got.items():
        assert abs(est - true[lid]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up skewed ids: two heavy keys in a long tail, summaries far smaller than the tail.
    rows = [("hot",)] * 400 + [("warm",)] * 150 + [(f"t{i}",) for i in range(450)]
    df = spark.createDataFrame(rows, "lid string").repartition(4)
    got = {r.lid: r.est_count for r in approx.approx_heavy_left_items(df, share=0.1, counters=20).collect()}
    assert set(got) == {"hot", "warm"}
    assert 400 <= got["hot"] <= 400 + 1000 // 21 + 1


def test_quantiles_rank_error(log, log_pd):
    counts = Counter(log_pd.lid.dropna()) + Counter(log_pd.rid.dropna())
    values = np.sort(np.array(list(counts.values())))
    m = len(values)
    for r in approx.approx_appearance_quantiles(log).collect():
        lo = np.searchsorted(values, r.value, "left")
        hi = np.searchsorted(values, r.value, "right")
        target = r.q * m
        assert lo - 0.005 * m - 1 <= target <= hi + 0.005 * m + 1


def test_delay_percentiles_rank_error(log, log_pd):
    d = log_pd.drop_duplicates("vote_id")
    delays = np.sort(((d.received_at - d.voted_at).dt.total_seconds()).to_numpy())
    m = len(delays)
    rows = approx.approx_delay_percentiles(log).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.95, 0.99, 0.999]
    for r in rows:
        lo = np.searchsorted(delays, r.delay_seconds - 1e-9, "left")
        hi = np.searchsorted(delays, r.delay_seconds + 1e-9, "right")
        assert lo - 0.001 * m - 1 <= r.q * m <= hi + 0.001 * m + 1


def test_sample_votes(log, log_pd):
    n = len(log_pd)
    a = stats.sample_votes(log).toPandas()
    b = stats.sample_votes(log).toPandas()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(a.vote_id) == sorted(b.vote_id)
    assert set(a.vote_id) <= set(log_pd.vote_id)


def test_sample_does_not_depend_on_file_splits(spark, sf_mid):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    found = []
    for split in ("128m", "100k"):
        spark.conf.set(size, split)
        found.append(sorted(r.vote_id for r in stats.sample_votes(spark.read.parquet(f"{sf_mid}/pair_votes.parquet")).collect()))
    spark.conf.set(size, before)
    assert found[0] == found[1] != []


def test_components_of_a_chain_with_far_apart_small_ids(spark):
    names = [f"i{k:03d}" for k in range(2, 300)]
    chain = ["i000", *names[::2], *names[1::2][::-1], "i001"]
    votes = spark.createDataFrame([(a, b, "left") for a, b in zip(chain, chain[1:])], "lid string, rid string, voted string")
    got = graph.comparison_components(votes).collect()
    assert len(got) == 300 and {(r.component, r.component_size) for r in got} == {("i000", 300)}


def test_sample_votes_per_day(log, log_pd):
    got = stats.sample_votes_per_day(log, k=100).toPandas()
    d = log_pd.drop_duplicates("vote_id")
    per_day = pd.to_datetime(d.voted_at, utc=True).dt.date.value_counts()
    counts = got.groupby("day").size()
    assert got.vote_id.is_unique
    for day, n in per_day.items():
        assert counts.get(day, 0) == min(100, n)


def _disagreements(order, d):
    pos = {item: i for i, item in enumerate(order)}
    w, lo = _winner_loser(d)
    return sum(1 for a, b in zip(w, lo) if a in pos and b in pos and pos[a] > pos[b])


def test_kemeny_is_a_local_optimum(log, log_pd):
    ranking = strength.kemeny_consensus_ranking(log)
    order = [r.item for r in ranking.orderBy("position").collect()]
    d = _decided(log_pd)
    assert sorted(order) == sorted(set(d.lid) | set(d.rid))
    assert [r.position for r in ranking.orderBy("position").collect()] == list(range(1, len(order) + 1))
    base = _disagreements(order, d)
    assert strength.disagreements(log, ranking).first()[0] == base
    w, lo = _winner_loser(d)
    beats = Counter(zip(w, lo))
    for a, b in zip(order, order[1:]):
        assert beats[(b, a)] <= beats[(a, b)]


def test_kemeny_small_matches_brute_force(spark):
    import itertools

    # Made-up votes with a cycle among three items and a clear bottom item.
    rows = [(i, a, b, "left") for i, (a, b) in enumerate(
        [("a", "b")] * 3 + [("b", "c")] * 3 + [("c", "a")] * 2 + [("a", "d"), ("b", "d"), ("c", "d")] * 2
    )]
    votes = spark.createDataFrame(rows, "vote_id long, lid string, rid string, voted string")
    d = pd.DataFrame(rows, columns=["vote_id", "lid", "rid", "voted"])
    best = min(_disagreements(p, d) for p in itertools.permutations("abcd"))
    got = [r.item for r in strength.kemeny_consensus_ranking(votes).orderBy("position").collect()]
    assert _disagreements(got, d) == best


def test_elo_periods_match_a_replay(spark, sf_small):
    log = T.vote_log(spark, sf_small)
    got = {r.item: (r.rating, r.games) for r in strength.elo_period_ratings(log, "week").collect()}
    d = _decided(pd.read_parquet(os.path.join(sf_small, "pair_votes.parquet")), once=True).copy()
    w, lo = _winner_loser(d)
    d["w"], d["l"] = w, lo
    day = pd.to_datetime(d.voted_at, utc=True).dt.floor("D")
    d["week"] = day - pd.to_timedelta(day.dt.weekday, unit="D")
    rating, games = defaultdict(lambda: 1500.0), Counter()
    for _, week in sorted(d.groupby("week"), key=lambda t: t[0]):
        change = Counter()
        for a, b in zip(week.w, week.l):
            e = 1 / (1 + 10 ** ((rating[b] - rating[a]) / 400))
            change[a] += 32 * (1 - e)
            change[b] -= 32 * (1 - e)
            games[a] += 1
            games[b] += 1
        for item in set(week.w) | set(week.l):
            rating[item] += change[item]
    assert set(got) == set(games)
    for item, (r, g) in got.items():
        assert g == games[item]
        assert r == pytest.approx(rating[item], abs=1e-6)


def test_kemeny_on_transitive_votes_has_no_disagreement(spark):
    votes = spark.createDataFrame(
        [(1, "a", "b", "left"), (2, "b", "c", "left"), (3, "a", "c", "left"), (4, "c", "d", "left"),
         (5, "d", "a", "right"), (6, "b", "d", "left")],
        "vote_id long, lid string, rid string, voted string",
    )
    ranking = strength.kemeny_consensus_ranking(votes)
    assert [r.item for r in ranking.orderBy("position").collect()] == ["a", "b", "c", "d"]
    assert strength.disagreements(votes, ranking).first()[0] == 0


def test_a_period_reads_only_its_own_games(spark, sf_small):
    games = strength.games_by_period(spark.read.parquet(f"{sf_small}/pair_votes.parquet"), "week")
    week = games.agg({"period": "min"}).first()[0]
    one = games.where(F.col("period") == F.lit(week))
    assert "PartitionFilters: [isnotnull(period" in one._jdf.queryExecution().executedPlan().toString()
    assert 0 < one.count() < games.count()


def test_a_busy_instant_of_one_item_is_counted_in_several_ranges(spark):
    # Invented votes: one item plays all its games within two seconds, and loses the last one.
    rows = [(k, "star" if k % 2 else f"x{k % 3}", f"x{k % 3}" if k % 2 else "star", "left" if k % 2 else "right", f"2017-01-01 00:00:0{k // 300}") for k in range(600)]
    rows.append((600, "star", "x1", "right", "2017-01-01 00:00:05"))
    votes = spark.createDataFrame(rows, "vote_id long, lid string, rid string, voted string, at string").withColumn("voted_at", F.to_timestamp("at"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = stats.upset_votes(votes).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [tuple(r) for r in found] == [(600, "x1", "star", 0.0, 1.0)]


def test_upsets_send_each_vote_once_and_bring_its_items_together_without_a_shuffle(log, log_pd, monkeypatch):
    stored = []
    monkeypatch.setattr(stats, "materialize", lambda df, name, write=stats.materialize: stored.append(write(df, name)) or stored[-1])
    plan = stats.upset_votes(log)._jdf.queryExecution().executedPlan().toString()
    assert stored[0].count() == len(_decided(log_pd, once=True))
    assert "hashpartitioning(vote_id" not in plan


def test_upsets_over_copies_ties_and_odd_rows(spark):
    # Invented votes: many fall in the same second, some come again, some lack an item, name one twice or name no side.
    rng = np.random.default_rng(5)
    items = [*"abcdef", None]
    rows = [(k, items[rng.integers(7)], items[rng.integers(7)], rng.choice(["left", "right", "left", "right", "LEFT", None]),
             f"2017-01-01 00:00:{rng.integers(10):02d}") for k in range(400)]
    rows += rows[::5] + rows[::10]
    votes = spark.createDataFrame(rows, "vote_id long, lid string, rid string, voted string, at string").withColumn("voted_at", F.to_timestamp("at"))
    wins, games, want = Counter(), Counter(), []
    for k, lid, rid, voted, _ in sorted(set(rows), key=lambda r: (r[4], r[0])):
        if lid is None or rid is None or lid == rid or voted not in ("left", "right"):
            continue
        w, lo = (lid, rid) if voted == "left" else (rid, lid)
        if games[w] >= 3 and games[lo] >= 3 and wins[w] / games[w] < wins[lo] / games[lo]:
            want.append((k, w, lo, wins[w] / games[w], wins[lo] / games[lo]))
        wins[w] += 1
        games.update((w, lo))
    assert len(want) > 50
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for ranges in ("1", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            assert sorted(map(tuple, stats.upset_votes(votes, 3).collect())) == sorted(want)
            assert stats.upset_votes(votes.where("vote_id < 0"), 3).collect() == []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_pagerank_passes_no_ranks_through_the_driver(log, monkeypatch):
    plans = []

    def noted(df, round_no, keep=graph._checkpointed):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, round_no)

    monkeypatch.setattr(graph, "_checkpointed", noted)
    graph.pagerank_on_wins(log, tol=1e-3)
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_only_items_with_many_rows_get_a_sketch(log, log_pd, monkeypatch):
    sizes = {}

    def counted(frame, name, write=approx.materialize):
        written = write(frame, name)
        sizes[name] = written.count()
        return written

    monkeypatch.setattr(approx, "materialize", counted)
    approx.approx_distinct_opponents(log).collect()
    both = log_pd[log_pd.lid.notna() & log_pd.rid.notna()]
    rows = Counter(both.lid) + Counter(both.rid)
    assert sizes["opponent-estimates"] == sum(n >= 100 for n in rows.values()) < len(rows)


@pytest.mark.parametrize("group_edges", [40, 1_000_000])
def test_win_cycles_match_brute_force_however_edges_are_grouped(spark, monkeypatch, group_edges):
    monkeypatch.setattr(pairs, "PAIRS_AT_A_TIME", 7)
    rng = np.random.default_rng(3)
    items = [f"i{k}" for k in range(25)] + ["Z", "é"]  # made-up ids
    beats = {(a, b) if rng.random() < 0.5 else (b, a) for a, b in itertools.combinations(items, 2) if rng.random() < 0.7}
    votes = spark.createDataFrame([(a, b, "left") for a, b in sorted(beats)], "lid string, rid string, voted string")
    expected = sorted(t for t in itertools.permutations(items, 3) if t[0] == min(t) and {(t[0], t[1]), (t[1], t[2]), (t[2], t[0])} <= beats)
    assert sorted(map(tuple, pairs.win_cycles(votes, group_edges).collect())) == expected != []


def test_pair_vectors_mark_the_left_and_the_right_item(spark):
    rows = spark.createDataFrame([(2, 0, 1.0, 3.0), (1, 4, 0.0, 5.0)], "li int, ri int, label double, weight double")
    got = sorted(strength.pair_vectors(rows, 6).collect(), key=lambda r: r.weight)
    assert [(r.features.toArray().tolist(), r.label, r.weight) for r in got] == [
        ([-1.0, 0.0, 1.0, 0.0, 0.0, 0.0], 1.0, 3.0),
        ([0.0, 1.0, 0.0, 0.0, -1.0, 0.0], 0.0, 5.0),
    ]


def test_a_reversed_ranking_settles_in_few_passes(spark):
    """Made-up majorities, every later item over every earlier one, against a ranking in the wrong order."""
    names = [f"i{k:02d}" for k in range(60)]
    votes = spark.createDataFrame([(b, a, "left") for a, b in itertools.combinations(names, 2)], "lid string, rid string, voted string")
    order = list(names)
    for passes in itertools.count(1):
        ranking = spark.createDataFrame([(item, p) for p, item in enumerate(order, 1)], "item string, position int")
        moves = strength.settle_neighbours(votes, ranking, len(order), size=16, rounds=8).collect()
        # The same rounds, one after the other over the whole ranking.
        want = list(order)
        for round_no in range(8):
            for p in range(1, len(want)):
                if p % 2 == round_no % 2 and want[p] > want[p - 1]:
                    want[p - 1], want[p] = want[p], want[p - 1]
        got = list(order)
        for m in moves:
            got[m.new - 1] = order[m.position - 1]
        assert got == want
        order = got
        if not any(m.moving for m in moves):
            break
    assert order == names[::-1] and passes <= 9
