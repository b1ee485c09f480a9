"""Exact duplicates by merging sorted runs of text digests up a tree.

Each input partition gives one run: its digests, each with the best row that has it. In
every round, groups of ``fan_in`` neighbouring runs are merged into one, and only the best
row and the number of rows per digest go on. Spark merges the runs by sorting and aggregating
on (digest, merged run), so a round's work is spread over digests as well as runs, and a text
that fills a third of the table is one row per run from the first round on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pairvote.llm.tables import numbered, text_or_empty, without_rows
from pairvote.session import materialize

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without spaces and line breaks."""
    return F.translate(text, WHITE_SPACE, "")


def merge_runs(runs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Best row and row count per digest, from runs (digest, proof, run, best, group_size).

    Two digests are taken as equal only if the proof, an independent hash, agrees at every level.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    while True:
        last //= fan_in
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("digest", "proof", "run").agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size")
        )
        if last == 0:
            return runs.drop("run")


def duplicate_groups(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256, row): the group of every row by its whole text.

    Texts are equal when they differ only in white space. Of equal texts, the row with the
    longest original text stays, then the smallest doc_id (null ids last), then the smallest row
    number. A null text counts as empty, and all empty texts are one group. Repeated rows are
    members like any others: one of them stays. ``row`` is the row's number by
    :func:`pairvote.llm.tables.numbered`. Columns other than ``doc_id`` and ``text`` are
    ignored; an empty table gives no rows.
    """
    bare = normalised(F.col("text"))
    digests = materialize(
        numbered(docs.select("doc_id", text_or_empty().alias("text")), "row").select(
            "doc_id", "row", F.spark_partition_id().cast("long").alias("run"), F.length("text").cast("long").alias("n_chars"),
            F.unhex(F.sha2(bare, 256)).alias("digest"), F.xxhash64(bare).alias("proof"),
        ),
        "text-digests",
    )
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    runs = digests.select("digest", "proof", "run", best.alias("best"), F.lit(1).cast("long").alias("group_size"))
    # Written out, so that both sides of the join are plain scans and a text with very many copies can be split over tasks.
    groups = materialize(merge_runs(runs, fan_in).select("digest", "proof", "best.keep_id", "best.keep_row", "group_size"), "text-groups")
    return digests.join(groups, ["digest", "proof"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "row"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The row that stays of each group of equal texts, with all its columns."""
    dropped = materialize(duplicate_groups(docs).where("not kept").select("row"), "dropped-copies")
    return without_rows(docs, dropped)
