"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks.

Every source's documents are shuffled and laid end to end, then cut into blocks of equally
many words. The mix is a row of slots, one block each. Slot i stands at the fractional part of
i times the golden ratio; these points fill the unit interval evenly at every length, so
mapping them through the sources' cumulative weights keeps each stretch of the mix near the
target weights. The r-th slot of a source takes its r-th block, starting over after the last.
A source whose last block is short, or which few points meet, gets the slots that it lacks for
its target at evenly spread places.

Only built-in functions are used. Ranks and running totals are taken in two steps, within
small groups and then over the groups' totals, so a source that holds most rows is spread out.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from pairvote.llm.tables import numbered, text_or_empty, unused_name, words_pattern
from pairvote.session import materialize

GOLDEN = (5**0.5 - 1) / 2

#: Rows of a source, or slots, that are ranked together in one step.
GROUP_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows (source, size): the words that the mix takes of each source.

    Sources in code-point order, null last, get the ``weights`` in turn. Together they get
    ``share`` times all words; no source gets more than ``most`` times its own, and what it
    can't take goes to the others by weight. The windows see one row per source.
    """
    everything = W.partitionBy().rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "place", F.row_number().over(W.partitionBy().orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighed = totals.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double"),
        "top": F.col("source_size") * most,
        "all_words": share * F.sum("source_size").over(everything),
    })
    # From the source that fills up first: does an even level over those left reach its top?
    before = W.partitionBy().orderBy(F.col("top") / F.col("weight"), "place").rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("all_words") - F.coalesce(F.sum("top").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = weighed.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("top"))
    final = F.min(F.when(F.col("open"), F.struct(F.col("top") / F.col("weight"), F.col("place"), F.col("level")))).over(everything)["level"]
    return levelled.select("source", "place", "source_size", F.when(F.col("open"), final * F.col("weight")).otherwise(F.col("top")).alias("target"))


def _ranges(groups: DataFrame, amount: Column, name: str) -> DataFrame:
    """Adds the total of ``amount`` over a source's earlier groups."""
    before = W.partitionBy("place").orderBy("group").rowsBetween(W.unboundedPreceding, -1)
    return groups.withColumn(name, F.coalesce(F.sum(amount).over(before), F.lit(0)))


def _complete(slots: DataFrame, targets: DataFrame, block_words: int, length: int) -> DataFrame:
    """(slot, group, place): ``slots`` numbered anew, with those added that sources lack for their targets."""
    size, target = F.col("source_size"), F.col("target")
    passes = F.floor(target / size)
    needed = passes * F.ceil(size / block_words) + F.ceil((target - passes * size) / block_words - 1e-9)
    lacking = targets.where("target > 0").join(slots.groupBy("place").count(), "place", "left").select("place", (needed - F.coalesce("count", F.lit(0))).cast("long").alias("lacks")).where("lacks > 0")
    first = F.pmod((F.col("place") + 1) * GOLDEN, F.lit(1.0))  # so that the sources' added slots don't meet
    added = lacking.select("place", "lacks", first.alias("first"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("lacks") - 1)).alias("k")).select(
        "place", (length * (F.col("k") + F.col("first")) / F.col("lacks")).alias("at")
    )
    every = slots.select("place", F.col("slot").cast("double").alias("at")).unionByName(added).withColumn("stretch", F.floor(F.col("at") / GROUP_ROWS))
    before = W.partitionBy().orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)  # one row per stretch
    counts = every.groupBy("stretch").count().select("stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(W.partitionBy("stretch").orderBy("at", "place")) - 1
    numbers = every.withColumn("within", within).join(counts, "stretch").select((F.col("earlier") + F.col("within")).alias("slot"), "place")
    return numbers.withColumn("group", F.floor(F.col("slot") / GROUP_ROWS))


def schedule(targets: DataFrame, block_words: int = 128) -> DataFrame:
    """(slot, place, block, words): the block at each slot of the mix and how many of its words are taken.

    ``words`` is the block's length, but for a source's last slot, which stops at the target.
    """
    used = targets.where("target > 0").orderBy("place").select("place", "target").collect()  # one row per source
    total = sum(row.target for row in used)
    edges = [0.0]
    for row in used:
        edges.append(edges[-1] + row.target / total)
    length = int(-(-total // block_words))
    slots = targets.sparkSession.range(length).select(
        F.col("id").alias("slot"), F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point")
    )
    if not used:
        return slots.select("slot", F.lit(0).alias("place"), F.lit(0).cast("long").alias("block"), F.lit(0).cast("double").alias("words"))
    last = len(used) - 1
    mapped = Bucketizer(splits=[*edges[:-1], 2.0, 3.0], inputCol="point", outputCol="interval").transform(slots)
    places = F.array(*(F.lit(row.place) for row in used))
    mapped = mapped.withColumn("place", F.element_at(places, (F.least("interval", F.lit(last)) + 1).cast("int")))
    mapped = _complete(mapped, targets, block_words, length)
    counts = _ranges(mapped.groupBy("place", "group").count(), F.col("count"), "earlier").drop("count")
    within = F.row_number().over(W.partitionBy("place", "group").orderBy("slot")) - 1
    ranked = mapped.withColumn("within", within).join(counts, ["place", "group"]).withColumn("rank", F.col("earlier") + F.col("within"))
    blocks = F.ceil(F.col("source_size") / block_words)
    placed = ranked.join(F.broadcast(targets.select("place", "source_size", "target")), "place").withColumns({
        "block": F.col("rank") % blocks, "taken_before": F.floor(F.col("rank") / blocks) * F.col("source_size") + F.col("rank") % blocks * block_words,
    })
    words = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words, F.col("target") - F.col("taken_before"))
    return placed.select("slot", "place", "block", words.alias("words")).where("words > 0")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 128, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and targets, and the pieces of documents at each slot of the mix.

    The first frame has one row per document: (doc_id, row, size, source_size, target). The
    second has (slot, row, from_word, words): the document's words that the slot takes.
    ``row`` is the row's number by :func:`pairvote.llm.tables.numbered`. A null source is a
    source of its own; null and wordless texts have size 0 and are in no slot. Repeated rows
    are documents of their own. The order within a source comes from a hash of doc_id and
    ``seed``, so reruns agree. Other columns are ignored; an empty table gives empty frames.
    """
    sizes = materialize(
        numbered(docs.select("doc_id", "source", text_or_empty().alias("text")), "row").select(
            "doc_id", "row", "source", F.regexp_count("text", F.lit(words_pattern())).cast("long").alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("shuffle")
        ),
        "document-sizes",
    )
    targets = materialize(source_targets(sizes, weights, share, most), "source-targets")
    known = sizes.join(F.broadcast(targets.withColumnRenamed("source", "named")), F.col("source").eqNullSafe(F.col("named")))
    groups = max(1, sizes.count() // GROUP_ROWS)
    shuffled = known.where("size > 0").withColumn("group", F.pmod("shuffle", F.lit(groups)))
    totals = _ranges(shuffled.groupBy("place", "group").agg(F.sum("size").alias("words")), F.col("words"), "earlier").drop("words")
    within = F.sum("size").over(W.partitionBy("place", "group").orderBy("shuffle", "doc_id", "row").rowsBetween(W.unboundedPreceding, 0))
    laid = shuffled.withColumn("within", within).join(totals, ["place", "group"]).withColumn("begin", F.col("earlier") + F.col("within") - F.col("size"))
    end = F.col("begin") + F.col("size")
    cut = laid.select("place", "row", "begin", end.alias("end"), F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    first = F.greatest(F.col("begin"), F.col("block") * block_words)
    stop = F.least(F.col("end"), F.col("block") * block_words + F.col("words"))
    pieces = schedule(targets, block_words).join(cut, ["place", "block"]).select(
        "slot", "row", (first - F.col("begin")).alias("from_word"), F.round(stop - first).cast("long").alias("words")
    ).where("words > 0")
    return known.select("doc_id", "row", "size", "source_size", "target"), pieces


def words_taken(sizes: DataFrame, pieces: DataFrame) -> DataFrame:
    """The first frame of :func:`mix` with ``taken``: the words that the mix takes of each document, repeats counted."""
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def repeat_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as whole documents with all their columns: each comes as often as the mix takes it, rounded."""
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    other = materialize(words_taken(*mix(docs, **settings)).select("row", copies.alias("copies")).where("copies <> 1"), "document-copies")
    row, times = unused_name(docs, "row"), unused_name(docs, "times")
    counted = numbered(docs, row).join(other.select(F.col("row").alias(row), F.col("copies").alias(times)), row, "left")
    one_each = F.explode(F.array_repeat(F.lit(0), F.coalesce(times, F.lit(1))))
    return counted.select(*docs.columns, one_each.alias(unused_name(docs, "copy"))).select(*docs.columns)
