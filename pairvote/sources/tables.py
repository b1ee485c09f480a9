"""Readers for the vote tables stored as Parquet.

Readers select only the columns a report needs, so Parquet column pruning holds
even when a caller forgets to project, and filters applied later push into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOTE_COLUMNS = ("lid", "rid", "voted")
LOG_COLUMNS = ("vote_id", "lid", "rid", "voted", "voted_at", "received_at")


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, keeping only ``columns`` when given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def vote_log(spark: SparkSession, folder: str, columns=LOG_COLUMNS) -> DataFrame:
    """The collector log ``pair_votes``; every row is a vote, redelivered copies included."""
    return read_table(spark, folder, "pair_votes", columns)


def votes(spark: SparkSession, folder: str) -> DataFrame:
    """The collector log as the bag of (lid, rid, voted) the classic reports read."""
    return vote_log(spark, folder, VOTE_COLUMNS)


def vote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed lines: (file_name, line_no, value)."""
    return read_table(spark, folder, "vote_lines", ("file_name", "line_no", "value"))


def vote_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing manifest: (file_name, vote_date, landed_at, collector)."""
    return read_table(spark, folder, "vote_files", ("file_name", "vote_date", "landed_at", "collector"))


def pick_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-picked item lists: (list_name, side, position, item_id)."""
    return read_table(spark, folder, "pick_lists", ("list_name", "side", "position", "item_id"))
