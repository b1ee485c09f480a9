"""Agreement of rankings: Kendall's tau-b between measures of items, without listing pairs of items.

Two values compare by the first binary digit in which their ranks differ. So for each digit, the
rows whose higher digits agree form a group, and within it every row with a 1 is greater than
every row with a 0. Going through a group in the order of the other measure, a running count of
the zeros tells how many pairs agree. All groups of all digits are counted in one pass over
sorted ranges, which grows with the number of distinct values times the digits of their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairvote.functions.votes import decided_votes, winner
from pairvote.operators.pairs import total_before
from pairvote.operators.quality import one_per_vote
from pairvote.session import materialize


def exposure_measures(votes: DataFrame) -> DataFrame:
    """(item, shown, wins, win_share) per item of a decided vote between different items; copies of a vote_id count once."""
    decided = one_per_vote(decided_votes(votes).select("vote_id", "lid", "rid", "voted"))
    outcomes = decided.groupBy("lid", "rid", winner().alias("winner")).agg(F.count(F.lit(1)).alias("n"))
    views = F.array(*(F.struct(F.col(side).alias("item"), F.when(F.col("winner") == F.col(side), F.col("n")).otherwise(0).alias("won")) for side in ("lid", "rid")))
    items = outcomes.select("n", F.inline(views)).groupBy("item").agg(F.sum("n").alias("shown"), F.sum("won").alias("wins"))
    return items.withColumn("win_share", F.col("wins") / F.col("shown"))


def _pairs_among(n):
    return n * (n - 1) / 2


def rank_agreement(items: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """(measure_a, measure_b, concordant, discordant, tau) for each pair of numeric columns of ``items``.

    Over all unordered pairs of rows, ``concordant`` counts those where one is greater in both
    columns, ``discordant`` those where one is greater in the first and smaller in the second.
    tau is their difference over the geometric mean of the pairs not tied in either column, NULL
    if all are tied in one. Rows with a NULL in either column don't count for that pair.
    """
    both = F.array(*(F.struct(F.lit(k).alias("pair"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")) for k, (a, b) in enumerate(pairs)))
    points = items.select(F.inline(both)).where("a IS NOT NULL AND b IS NOT NULL").groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    points = materialize(points, "measure-pairs")
    values = points.select("pair", "b").distinct()
    ranked = total_before(values, [F.col("pair"), F.col("b")], F.lit(1), "rank").select("pair", "b", F.col("rank").cast("long").alias("rank"))
    ranked = materialize(ranked, "measure-ranks")
    digits = max(ranked.count() - 1, 1).bit_length()

    shifted = lambda by: F.call_function("shiftright", F.col("rank"), by)
    above = shifted(F.col("digit") + 1)
    is_one = shifted(F.col("digit")).bitwiseAND(F.lit(1)) == 1
    count = lambda wanted: F.sum(F.when(wanted, F.col("n")).otherwise(0))
    steps = (
        points.join(ranked, ["pair", "b"]).select("*", F.explode(F.sequence(F.lit(0), F.lit(digits - 1))).alias("digit"))
        .groupBy("pair", "digit", above.alias("above"), "a").agg(count(~is_one).alias("zeros"), count(is_one).alias("ones"))
    )
    order = [F.col(name) for name in ("pair", "digit", "above", "a")]
    exact = lambda column: column.cast("decimal(38,0)")  # sums of pairs outgrow 64 bits before their results do
    counted = total_before(steps, order, F.col("zeros"), "before").groupBy("pair", "digit", "above").agg(
        (F.sum(exact(F.col("ones")) * F.col("before").cast("decimal(19,0)")) - exact(F.min("before")) * F.sum("ones").cast("decimal(19,0)")).alias("agreeing")
    )
    concordant = counted.groupBy("pair").agg(F.sum("agreeing").cast("long").alias("concordant"))

    tied = lambda *columns: points.groupBy("pair", *columns).agg(F.sum("n").alias("n")).groupBy("pair").agg(F.sum(_pairs_among(F.col("n"))).cast("long").alias("_".join(("all", *columns))))
    totals = tied().join(tied("a"), "pair").join(tied("b"), "pair").join(tied("a", "b"), "pair").join(concordant, "pair")
    names = items.sparkSession.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "pair int, measure_a string, measure_b string")
    untied = lambda column: (F.col("all") - F.col(column)).cast("double")
    discordant = F.col("all") - F.col("all_a") - F.col("all_b") + F.col("all_a_b") - F.col("concordant")
    found = totals.select("pair", "concordant", discordant.alias("discordant"), F.sqrt(untied("all_a") * untied("all_b")).alias("scale"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    tau = F.try_divide((F.col("concordant") - F.col("discordant")).cast("double"), "scale")
    return names.join(found, "pair", "left").select("measure_a", "measure_b", zero("concordant"), zero("discordant"), tau.alias("tau"))


def ranking_agreement(votes: DataFrame) -> DataFrame:
    """How far the rankings of items by votes shown, votes won and share of votes won agree; see ``rank_agreement``."""
    return rank_agreement(exposure_measures(votes), [("shown", "wins"), ("shown", "win_share"), ("wins", "win_share")])
