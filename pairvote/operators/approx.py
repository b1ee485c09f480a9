"""Approximate counts, heavy hitters and quantiles in bounded memory.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``); where the estimate is
  small, the exact count is taken instead, which is cheap because few values exist.
* Heavy left items use a Misra-Gries summary per partition (``mapInPandas``) whose
  summaries merge by addition; the estimate is an upper bound off by at most N/(m+1).
* Quantiles use ``percentile_approx`` (Greenwald-Khanna), never a full sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairvote.functions.votes import item_sides, seconds_between
from pairvote.operators.items import item_appearances
from pairvote.operators.quality import one_per_vote
from pairvote.session import materialize

# Relative standard error asked of HyperLogLog++.
DISTINCT_RSD = 0.02
# Below this estimate a distinct count is recomputed exactly: up to a hundred values always are.
EXACT_BELOW = 150
# An item with fewer rows has too few opponents for its estimate to be kept, so it gets no sketch.
SKETCH_FROM = 100
# Largest set of ids joined with a broadcast hint.
BROADCAST_LIMIT = 100_000
# Quantile levels of the appearance and delay summaries.
APPEARANCE_LEVELS = (0.5, 0.9, 0.99, 0.999)
DELAY_LEVELS = (0.5, 0.9, 0.95, 0.99, 0.999)
# Rank accuracy of percentile_approx: error at most 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000


def approx_distinct_items(votes: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """(left_items, right_items, items): HyperLogLog++ estimates of distinct non-NULL ids.

    The estimates come first, in one pass; any estimate under ``exact_below`` is then
    replaced by the exact count, whose distinct values are few by then.
    """
    sides = item_sides(votes).where(F.col("item").isNotNull())
    spark = votes.sparkSession
    columns = {
        "left_items": F.when(F.col("is_left"), F.col("item")),
        "right_items": F.when(~F.col("is_left"), F.col("item")),
        "items": F.col("item"),
    }
    est = sides.agg(*[F.approx_count_distinct(c, rsd).alias(n) for n, c in columns.items()]).first()
    small = [n for n in columns if est[n] < exact_below]
    values = {n: int(est[n]) for n in columns}
    if small:
        exact = sides.agg(*[F.count_distinct(columns[n]).alias(n) for n in small]).first()
        values.update({n: int(exact[n]) for n in small})
    return spark.range(1).select(*[F.lit(values[n]).cast("long").alias(n) for n in columns])


def approx_distinct_opponents(votes: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW,
                              sketch_from: int = SKETCH_FROM) -> DataFrame:
    """(item, est_opponents): HyperLogLog++ for items with many opponents, exact for all others.

    An item's opponents are the distinct ids it met from either side (a self-pair makes
    it its own opponent). Items with fewer than ``sketch_from`` rows, and those whose
    estimate is under ``exact_below``, get an exact distinct count over their (item,
    opponent) pairs only.
    """
    both = votes.where(F.col("lid").isNotNull() & F.col("rid").isNotNull())
    met = both.select(
        F.inline(
            F.array(
                F.struct(F.col("lid").alias("item"), F.col("rid").alias("opponent")),
                F.struct(F.col("rid").alias("item"), F.col("lid").alias("opponent")),
            )
        )
    )
    # A sketch takes a few KB, so only items with many rows get one; they are few.
    shown = materialize(met.groupBy("item").agg(F.count(F.lit(1)).alias("rows")), "item-rows")
    sketched = _sent_if_few(shown.where(F.col("rows") >= sketch_from).select("item"))
    estimates = met.join(sketched, "item", "left_semi").groupBy("item").agg(F.approx_count_distinct("opponent", rsd).alias("est"))
    estimates = materialize(estimates, "opponent-estimates").where(F.col("est") >= exact_below)
    # Removing the items that keep their estimate leaves their many rows out of the exact
    # pass, where the pairs are deduplicated before anything is counted.
    rest = met.join(_sent_if_few(estimates.select("item")), "item", "left_anti").distinct()
    exact = rest.groupBy("item").agg(F.count(F.lit(1)).alias("est"))
    return exact.union(estimates).select("item", F.col("est").cast("long").alias("est_opponents"))


def _sent_if_few(items: DataFrame) -> DataFrame:
    """``items``, to be broadcast if their count allows, so that a hot item's rows aren't shuffled to one task."""
    return F.broadcast(items) if items.count() <= BROADCAST_LIMIT else items


# ---------------------------------------------------------------------------------------
# Misra-Gries heavy hitters.

HEAVY_SHARE = 0.01
# Counters per summary; the undercount is at most N / (counters + 1).
MG_COUNTERS = 2000


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf["key"].dropna().value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        entries = pd.DataFrame({"key": summary.index.astype(object), "est": summary.values.astype("int64"), "rows": 0})
        # One extra entry without a key carries the partition's row count.
        total = pd.DataFrame({"key": [None], "est": [0], "rows": [rows]})
        yield pd.concat([entries, total], ignore_index=True)

    return summarize


def approx_heavy_left_items(votes: DataFrame, share: float = HEAVY_SHARE, counters: int = MG_COUNTERS) -> DataFrame:
    """(lid, est_count) for left ids filling at least ``share`` of all rows.

    One pass over the votes: each partition keeps a Misra-Gries summary of ``counters``
    entries plus its row count. The summaries, at most ``counters`` rows per partition,
    are written once; the row total N and the per-id sums both come from them. The summed
    count undercounts by at most N/(counters+1), so that bound is added back: the
    estimate is never below the true count and at most N/(counters+1) above it.
    """
    summaries = materialize(
        votes.select(F.col("lid").alias("key")).mapInPandas(_misra_gries(counters), "key string, est long, rows long"),
        "heavy-left-summaries",
    )
    n = summaries.select(F.sum("rows")).scalar()
    merged = summaries.where(F.col("key").isNotNull()).groupBy("key").agg(F.sum("est").alias("est"))
    est = (F.col("est") + F.floor(n / F.lit(counters + 1))).cast("long")
    return merged.select(F.col("key").alias("lid"), est.alias("est_count")).where(
        F.col("est_count") >= F.lit(share) * n
    )


def approx_appearance_quantiles(votes: DataFrame, levels=APPEARANCE_LEVELS) -> DataFrame:
    """(q, value): approximate quantiles of per-item appearance counts."""
    totals = item_appearances(votes).select("total")
    q = totals.agg(F.percentile_approx("total", list(levels), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("q"), F.col("v").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("value").cast("long"))


def approx_delay_percentiles(log: DataFrame, levels=DELAY_LEVELS) -> DataFrame:
    """(q, delay_seconds): approximate percentiles of receipt delay, one delay per vote id."""
    delays = one_per_vote(log.select("vote_id", "voted_at", "received_at")).select(
        seconds_between("voted_at", "received_at").alias("d")
    )
    q = delays.agg(F.percentile_approx("d", list(levels), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in levels]).alias("q"), F.col("v").alias("delay_seconds"))
    return q.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("delay_seconds").cast("double"))
