"""Graph reports over items: PageRank on wins, connected components, reachability by wins.

Each is an iterative DataFrame job: one join and one aggregate per round, and a
reliable ``checkpoint()`` into the session's checkpoint folder every few rounds so the
plan stays short and a lost executor recomputes from the last checkpoint, not from the
log. Edges are aggregated first (one row per item pair), so the iterations never touch
individual votes.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairvote.functions.votes import decided_votes, loser, winner
from pairvote.operators.pairs import total_before
from pairvote.session import ensure_checkpoint_dir, materialize

DAMPING = 0.85
# PageRank stops when the L1 change of the rank vector falls below this.
PAGERANK_TOL = 1e-11
PAGERANK_MAX_ROUNDS = 300
CHECKPOINT_EVERY = 8


def _checkpointed(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.cache()


def win_edges(votes: DataFrame) -> DataFrame:
    """(src, dst, weight): src lost ``weight`` decided votes to dst (different items, every row counted)."""
    decided = decided_votes(votes)
    return decided.groupBy(loser().alias("src"), winner().alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def pagerank_on_wins(votes: DataFrame, damping: float = DAMPING, tol: float = PAGERANK_TOL,
                     max_rounds: int = PAGERANK_MAX_ROUNDS) -> DataFrame:
    """(item, rank, position): PageRank where each loss passes weight from loser to winner.

    Nodes that never lost spread their rank evenly over all nodes; teleport is uniform
    and ranks sum to 1. Power iteration runs until the L1 change is below ``tol``.
    """
    spark = votes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = win_edges(votes)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
        .repartition("src")
        .sortWithinPartitions("src")
        .checkpoint(eager=True)
    )
    nodes = links.select(F.col("src").alias("item")).union(links.select(F.col("dst").alias("item"))).distinct()
    nodes = nodes.join(out_weight.select(F.col("src").alias("item"), F.lit(False).alias("dangling")), "item", "left")
    nodes = nodes.select("item", F.coalesce("dangling", F.lit(True)).alias("dangling")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "item string, rank double, position int")
    ranks = nodes.select("item", "dangling", F.lit(1.0 / n).alias("rank"))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        # Merge joins: a broadcast would pass the ranks of all items through the driver in every round.
        contrib = (
            links.join(ranks.select(F.col("item").alias("src"), "rank").hint("merge"), "src")
            .groupBy(F.col("dst").alias("item"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = nodes.join(contrib.hint("merge"), "item", "left").select(
            "item", "dangling", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        new = _checkpointed(new, round_no)
        stats = new.join(ranks.select("item", F.col("rank").alias("old")).hint("merge"), "item").agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("mass"),
        ).first()
        ranks.unpersist()
        ranks, dangling_mass = new, stats["mass"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {stats['delta']} after {max_rounds} rounds")
    result = ranks.select("item", "rank").checkpoint(eager=True)
    values = result.groupBy("rank").agg(F.count(F.lit(1)).alias("items"))
    places = total_before(values, [F.col("rank").desc()], F.col("items"), "higher")
    return result.join(places, "rank").select("item", "rank", (F.col("higher") + 1).cast("int").alias("position"))


def comparison_links(votes: DataFrame) -> DataFrame:
    """(u, v): unordered pairs of different items that met in some row, whatever the outcome."""
    both = votes.where(F.col("lid").isNotNull() & F.col("rid").isNotNull() & (F.col("lid") != F.col("rid")))
    return both.select(F.least("lid", "rid").alias("u"), F.greatest("lid", "rid").alias("v")).distinct()


def _followed(ends: DataFrame, step: DataFrame) -> DataFrame:
    """``ends`` (node, end), with each end moved on by ``step``, which has the same columns, if it is a node there."""
    step = step.select(F.col("node").alias("end"), F.col("end").alias("next"))
    return ends.join(step, "end", "left").select("node", F.coalesce("next", "end").alias("end"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` (u, v), labelled by the smallest node it is connected to.

    In each round, every node follows the first of its neighbours and itself in a random order, up
    to four steps far, and the links then lead between the nodes that were reached. A constant
    share of the nodes goes in each round, whatever the shape of the graph, so long chains need few
    rounds. Links of a node with itself are ignored, as are those with NULL.
    """
    rest = materialize(links.select("u", "v").where("u <> v"), "component-links")
    rounds = []
    while not rest.isEmpty():
        place = lambda node: F.xxhash64(F.lit(len(rounds)), node)
        both = rest.union(rest.select("v", "u"))
        first = both.groupBy("u").agg(F.min_by("v", place("v")).alias("first"))
        first = first.select(F.col("u").alias("node"), F.when(place("first") < place("u"), F.col("first")).otherwise(F.col("u")).alias("end"))
        # Written, so that the planner knows when it is small enough to be sent to all tasks.
        step = materialize(first, "next-nodes")
        joined = step
        for _ in range(3):
            joined = _followed(joined, step)
        joined = materialize(joined, "joined-nodes")
        rounds.append(joined)
        of = lambda name: joined.select(F.col("node").alias(name), F.col("end").alias(f"new_{name}"))
        moved = rest.join(of("u"), "u").join(of("v"), "v").where("new_u <> new_v")
        rest = materialize(moved.select(F.col("new_u").alias("u"), F.col("new_v").alias("v")), "component-links")
    if not rounds:
        return rest.select(F.col("u").alias("node"), F.col("v").alias("component"))
    ends = functools.reduce(_followed, rounds)
    ends = materialize(ends, "component-ends")
    smallest = materialize(ends.groupBy("end").agg(F.min("node").alias("component")), "smallest-nodes")
    return ends.join(smallest, "end").select("node", "component")


def comparison_components(votes: DataFrame) -> DataFrame:
    """(item, component, component_size): connected components labelled by their smallest id.

    An item that never met another one is a component of its own.
    """
    nodes = votes.select(F.explode(F.array("lid", "rid")).alias("item")).where(F.col("item").isNotNull()).distinct()
    labels = connected_components(comparison_links(votes))
    labelled = nodes.join(labels.withColumnRenamed("node", "item"), "item", "left").select(
        "item", F.coalesce("component", "item").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("item", "component", "component_size")


def beat_edges(votes: DataFrame) -> DataFrame:
    """(src, dst): src won at least one decided vote against dst."""
    decided = decided_votes(votes)
    return decided.select(winner().alias("src"), loser().alias("dst")).distinct()


def beat_reachability(votes: DataFrame, start) -> DataFrame:
    """(item, hops): items reachable from ``start`` along 'beat at least once' edges, breadth first.

    It goes on until a round reaches no new item.
    """
    spark = votes.sparkSession
    ensure_checkpoint_dir(spark)
    schema = "item string, hops int"
    if start is None:
        return spark.createDataFrame([], schema)
    edges = beat_edges(votes).repartition("src").checkpoint(eager=True)
    reached = spark.createDataFrame([(start, 0)], schema)
    frontier = reached.select("item")
    for hops in itertools.count(1):
        step = (
            frontier.join(edges, frontier.item == edges.src)
            .select(F.col("dst").alias("item"))
            .distinct()
            .join(reached, "item", "left_anti")
            .checkpoint(eager=True)
        )
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step.select("item", F.lit(hops).alias("hops"))).checkpoint(eager=True)
        frontier = step
    return reached
