"""Item strengths: Bradley-Terry with a left-side term, a win predictor built on it and a
consensus ranking.

The Bradley-Terry objective with a Gaussian prior,

    sum over votes of log sigmoid(s_winner - s_loser +/- b) - 0.5 * sum s^2,

is the log-likelihood of an L2-regularised logistic regression whose features are +1 for
the left item and -1 for the right one, whose label says the left item won and whose
intercept is b. It is fitted with Spark ML's ``LogisticRegression`` (L-BFGS, gradients
aggregated across the cluster), on one weighted row per (left, right, outcome) instead
of one row per vote.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairvote.functions.votes import decided_votes, loser, utc_day, week_monday, winner
from pairvote.operators.pairs import SENT_ITEMS, majority_edges, total_before
from pairvote.operators.quality import one_per_vote
from pairvote.session import materialize, work_dir

# Solver settings: tight enough that strengths settle well inside 1e-3 relative.
SOLVER_TOL = 1e-12
SOLVER_MAX_ITER = 2000
# The solver adds up one dense gradient, a number per item, for every block of training rows.
# Large blocks keep that work from growing with rows times items.
SOLVER_BLOCK_MB = 128.0
# Positions of a ranking that one task settles, and rounds of swaps it makes before ranges meet again.
RANGE_POSITIONS = 1024
ROUNDS_AT_ONCE = 512


def outcome_weights(votes: DataFrame) -> DataFrame:
    """(lid, rid, label, weight): decided votes (one per vote_id) counted per pair and outcome."""
    left_won = (F.col("voted") == "left").cast("double").alias("label")
    decided = one_per_vote(decided_votes(votes).select("vote_id", "lid", "rid", left_won))
    return decided.groupBy("lid", "rid", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def with_both_sides(votes: DataFrame, items: DataFrame, value: str, n: int, how: str = "inner") -> DataFrame:
    """Add ``_l`` and ``_r``: the ``value`` that ``items``, of ``n`` rows, has for the left and the right item.

    Up to ``SENT_ITEMS`` rows are sent to every task, so that the votes need not be shuffled.
    """
    for side, name in (("lid", "_l"), ("rid", "_r")):
        values = items.select(F.col("item").alias(side), F.col(value).alias(name))
        votes = votes.join(F.broadcast(values) if n <= SENT_ITEMS else values, side, how)
    return votes


class StrengthModel:
    """A fitted Bradley-Terry model: the item index, the regression and the strengths table."""

    def __init__(self, indexer, regression, strengths: DataFrame, side: float):
        self.indexer = indexer
        self.regression = regression
        self.strengths = strengths
        self.side = side

    def save(self, path: str) -> None:
        """Save the item index, the regression and the strengths under ``path`` (which must be new)."""
        self.indexer.write().save(f"{path}/item_index")
        self.regression.write().save(f"{path}/regression")
        self.strengths.write.mode("errorifexists").parquet(f"{path}/strengths")

    def p_left(self, votes: DataFrame) -> DataFrame:
        """Add ``p_left`` = sigmoid(s_lid - s_rid + b); unseen items have strength 0."""
        scored = with_both_sides(votes, self.strengths, "strength", len(self.indexer.labels), "left")
        logit = F.coalesce("_l", F.lit(0.0)) - F.coalesce("_r", F.lit(0.0)) + F.lit(self.side)
        return scored.withColumn("p_left", F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).drop("_l", "_r")


def pair_vectors(rows: DataFrame, n: int) -> DataFrame:
    """(features, label, weight): per row a sparse vector of size ``n`` with +1 at ``li``, the left item, and -1 at ``ri``.

    The vectors are written as their stored form, a struct, and read back as vectors.
    """
    left_first = F.col("li") < F.col("ri")
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(n).alias("size"),
        F.array(F.least("li", "ri"), F.greatest("li", "ri")).alias("indices"),
        F.when(left_first, F.array(F.lit(1.0), F.lit(-1.0))).otherwise(F.array(F.lit(-1.0), F.lit(1.0))).alias("values"),
    )
    path = work_dir(rows.sparkSession, "pair-vectors")
    rows.select(vector.alias("features"), "label", "weight").write.parquet(path)
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType())])
    return rows.sparkSession.read.schema(schema).parquet(path)


def fit_strengths(votes: DataFrame, prior_precision: float = 1.0) -> StrengthModel:
    """Fit strengths s and side term b on decided votes (different items, one per vote_id)."""
    sides = F.explode(F.array("lid", "rid")).alias("item")
    items = materialize(decided_votes(votes).select(sides).distinct(), "items")
    indexer = StringIndexer(inputCol="item", outputCol="idx", stringOrderType="alphabetAsc").fit(items)
    labels = indexer.labels
    n = len(labels)
    index = indexer.transform(items).select("item", F.col("idx").cast("int").alias("idx"))
    # Votes get the numbers of their items before they are counted: numbers are shuffled, not ids.
    numbered = with_both_sides(decided_votes(votes), index, "idx", n)
    weights = outcome_weights(numbered.select("vote_id", F.col("_l").alias("lid"), F.col("_r").alias("rid"), "voted"))
    rows = weights.select(F.col("lid").alias("li"), F.col("rid").alias("ri"), "label", "weight")

    # Each solver iteration is one job over every partition of the training rows; one
    # partition per task slot keeps that fixed cost down without limiting parallelism.
    data = pair_vectors(rows, n).coalesce(votes.sparkSession.sparkContext.defaultParallelism)
    total = data.agg(F.sum("weight")).first()[0] or 0.0
    regression = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        fitIntercept=True,
        standardization=False,
        elasticNetParam=0.0,
        regParam=prior_precision / total if total else 0.0,
        tol=SOLVER_TOL,
        maxIter=SOLVER_MAX_ITER,
        maxBlockSizeInMB=SOLVER_BLOCK_MB,
    ).fit(data)
    if regression.summary.totalIterations >= SOLVER_MAX_ITER:
        raise RuntimeError(f"the strengths have not settled after {SOLVER_MAX_ITER} iterations")
    coef = regression.coefficients.toArray().tolist()
    spark = votes.sparkSession
    table = spark.createDataFrame(list(zip(labels, [float(c) for c in coef])), "item string, strength double")
    return StrengthModel(indexer, regression, table, float(regression.intercept))


def bradley_terry_strengths(votes: DataFrame) -> DataFrame:
    """(item, strength) per item in a decided vote, plus one row with item NULL holding the side term b."""
    model = fit_strengths(votes)
    side = votes.sparkSession.createDataFrame([(None, model.side)], "item string, strength double")
    return model.strengths.unionByName(side)


def disagreements(votes: DataFrame, ranking: DataFrame) -> DataFrame:
    """One row: decided votes won by the item placed lower in ``ranking(item, position)``."""
    decided = decided_votes(votes)
    pos_l = ranking.select(F.col("item").alias("lid"), F.col("position").alias("pl"))
    pos_r = ranking.select(F.col("item").alias("rid"), F.col("position").alias("pr"))
    placed = decided.join(pos_l, "lid").join(pos_r, "rid")
    lower_won = F.when(F.col("voted") == "left", F.col("pl") > F.col("pr")).otherwise(F.col("pr") > F.col("pl"))
    return placed.agg(F.sum(F.when(lower_won, 1).otherwise(0)).cast("long").alias("disagreements"))


def _range_settler(size: int, rounds: int):
    """The function that makes ``rounds`` odd-even rounds of swaps in one range of ``size`` positions.

    It gets the majorities (``src`` over ``dst``, as positions) within the range and a margin on both sides.
    What lies beyond the margin cannot reach the range in these rounds.
    """
    margin = rounds + 1
    width = size + 2 * margin

    def settle(key: tuple, majorities: pd.DataFrame) -> pd.DataFrame:
        first = key[0] * size - margin
        beats = np.zeros((width, width), dtype=bool)
        beats[majorities["src"] - first, majorities["dst"] - first] = True
        places = np.arange(width)
        order, still = places.copy(), 0
        for round_no in range(rounds):
            upper = np.arange((round_no - first) % 2, width - 1, 2)
            upper = upper[beats[order[upper + 1], order[upper]]]
            order[upper], order[upper + 1] = order[upper + 1], order[upper]
            still = 0 if len(upper) else still + 1
            if still == 2:
                break
        moved = places[(order != places) & (places >= margin) & (places < margin + size)]
        return pd.DataFrame({"position": order[moved] + first, "new": moved + first, "moving": still < 2})

    return settle


def settle_neighbours(votes: DataFrame, ranking: DataFrame, n: int, size: int = RANGE_POSITIONS,
                      rounds: int = ROUNDS_AT_ONCE) -> DataFrame:
    """(position, new, moving): the moves that an even number of odd-even rounds make in ``ranking(item, position)``.

    In a round, neighbours at positions (p, p+1), p odd or even in turn, swap when more decided votes have the
    lower-placed item winning than the reverse. An item moves one position a round at most, so ranges of positions
    are settled apart, each with a margin of its surroundings, and only votes between items that close are counted.
    ``moving`` says that the last rounds still swapped items near there.
    """
    margin = F.lit(rounds + 1)
    placed = with_both_sides(decided_votes(votes), ranking, "position", n).select(F.col("_l").alias("lid"), F.col("_r").alias("rid"), "voted")

    def ranges(a: str, b: str):
        """The first and the last range that has both positions within its margins."""
        first = F.floor((F.greatest(a, b) - margin) / F.lit(size))
        return F.greatest(first, F.lit(0)).cast("int"), F.floor((F.least(a, b) + margin) / F.lit(size)).cast("int")

    first, last = ranges("lid", "rid")
    edges = majority_edges(placed.where(first <= last))
    shared = edges.select("src", "dst", F.explode(F.sequence(*ranges("src", "dst"))).alias("range"))
    # A range takes about the same time however few its rows: they are dealt to all task slots.
    dealt = shared.repartition(votes.sparkSession.sparkContext.defaultParallelism, "range")
    return dealt.groupBy("range").applyInPandas(_range_settler(size, rounds), "position int, new int, moving boolean")


def kemeny_consensus_ranking(votes: DataFrame) -> DataFrame:
    """(item, position, strength): one ranking of all items in decided votes that no swap of
    two neighbours can improve.

    An exact Kemeny ranking is NP-hard. The ranking starts from Bradley-Terry strength
    (ties to the smaller id), then odd-even rounds swap neighbours whenever more decided
    votes disagree with their order than agree; each swap lowers the total disagreement,
    so the rounds stop at a local optimum (local Kemenization). ``disagreements`` scores
    any ranking.
    """
    strengths = fit_strengths(votes).strengths
    placed = total_before(strengths, [F.col("strength").desc(), F.col("item").asc()], F.lit(1), "higher")
    ranking = placed.select("item", (F.col("higher") + 1).cast("int").alias("position"), "strength")
    ranking = materialize(ranking, "ranking")
    n = ranking.count()
    moving = True
    while moving:
        moves = materialize(settle_neighbours(votes, ranking, n), "moves")
        ranking = materialize(ranking.join(moves, "position", "left").select(
            "item", F.coalesce("new", "position").alias("position"), "strength"
        ), "ranking")
        moving = not moves.where("moving").isEmpty()
    return ranking


# Elo constants: starting rating, update factor and the rating difference that means 10:1 odds.
ELO_START = 1500.0
ELO_K = 32.0
ELO_SCALE = 400.0
# Files into which one period's games are written.
FILES_PER_PERIOD = 16


def games_by_period(log: DataFrame, period: str = "week") -> DataFrame:
    """(w, l, n, period): decided votes, one per vote_id, counted per winner, loser and UTC ``day`` or ``week``.

    They are stored in a folder per period, so that what reads one period opens its files only.
    """
    decided = one_per_vote(decided_votes(log).select("vote_id", "lid", "rid", "voted", "voted_at"))
    day = utc_day("voted_at")
    start = week_monday(day) if period == "week" else day
    games = decided.groupBy(start.alias("period"), winner().alias("w"), loser().alias("l")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    path = work_dir(log.sparkSession, "games")
    # A period is written by several tasks, but not by all.
    games.repartition("period", F.pmod(F.xxhash64("w", "l"), F.lit(FILES_PER_PERIOD))).write.partitionBy("period").parquet(path)
    return log.sparkSession.read.schema("w string, l string, n double, period date").parquet(path)


def elo_period_ratings(log: DataFrame, period: str = "week") -> DataFrame:
    """(item, rating, games): Elo ratings applied one rating period (UTC ``day`` or ``week``) at a time.

    Decided votes between different items count once per vote_id. Within a period every
    vote uses the ratings at the start of the period, and each item's changes are summed:
    a win adds K * (1 - e) and a loss subtracts the same amount, with
    e = 1 / (1 + 10^((r_loser - r_winner) / 400)). Votes are first counted per
    (period, winner, loser), so each period is one join and one aggregate over item
    pairs, spread over all items instead of replayed one vote at a time.
    """
    games = games_by_period(log, period)
    items = games.select(F.col("w").alias("item")).union(games.select(F.col("l").alias("item"))).distinct()
    ratings = items.select("item", F.lit(ELO_START).alias("rating"), F.lit(0).cast("long").alias("games"))
    ratings = materialize(ratings, "elo-ratings")
    periods = [r.period for r in games.select("period").distinct().orderBy("period").collect()]
    for p in periods:
        batch = games.where(F.col("period") == F.lit(p))
        rw = ratings.select(F.col("item").alias("w"), F.col("rating").alias("rw"))
        rl = ratings.select(F.col("item").alias("l"), F.col("rating").alias("rl"))
        scored = batch.join(rw, "w").join(rl, "l")
        expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (F.col("rl") - F.col("rw")) / F.lit(ELO_SCALE)))
        change = F.col("n") * F.lit(ELO_K) * (F.lit(1.0) - expected)
        moves = scored.select(
            F.inline(
                F.array(
                    F.struct(F.col("w").alias("item"), change.alias("d"), F.col("n").alias("g")),
                    F.struct(F.col("l").alias("item"), (-change).alias("d"), F.col("n").alias("g")),
                )
            )
        ).groupBy("item").agg(F.sum("d").alias("d"), F.sum("g").cast("long").alias("g"))
        ratings = ratings.join(moves, "item", "left").select(
            "item",
            (F.col("rating") + F.coalesce("d", F.lit(0.0))).alias("rating"),
            (F.col("games") + F.coalesce("g", F.lit(0).cast("long"))).alias("games"),
        )
        # Each period reads the previous ratings three times: writing them out keeps the
        # plan and its size estimates from compounding period after period.
        ratings = materialize(ratings, "elo-ratings")
    return ratings


# Votes cast before this instant (UTC) train the predictor; later ones are scored.
PREDICT_SPLIT_MICROS = 1_483_228_800_000_000  # 2017-01-01T00:00:00Z


def predict_vote_winner(log: DataFrame, model_path: str, split_micros: int = PREDICT_SPLIT_MICROS) -> DataFrame:
    """(vote_id, p_left, predicted) for decided votes from the split on, using strengths
    fitted on decided votes before it only; the fitted model is saved to ``model_path``."""
    decided = decided_votes(log).select("vote_id", "lid", "rid", "voted", "voted_at")
    before = F.unix_micros("voted_at") < F.lit(split_micros)
    model = fit_strengths(decided.where(before))
    model.save(model_path)
    scored = model.p_left(one_per_vote(decided.where(~before)).select("vote_id", "lid", "rid"))
    return scored.select(
        "vote_id",
        "p_left",
        F.when(F.col("p_left") >= 0.5, F.lit("left")).otherwise(F.lit("right")).alias("predicted"),
    )
