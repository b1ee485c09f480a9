"""Tables kept current by a stream as committed snapshots, one per micro-batch.

``foreachBatch`` writes the batch's version of a table into ``<table>/epoch=<batch id>``
(overwriting that folder only, so a replayed batch writes the same files again), then
appends the batch id to ``<table>/_commits``. Readers take the newest committed epoch,
so they never see a half-written version. A batch whose id is already committed is
skipped, which makes each batch apply exactly once across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"


def committed_epochs(spark: SparkSession, table: str) -> list[int]:
    """Committed batch ids of a snapshot table, ascending (one small row per batch)."""
    try:
        rows = spark.read.schema("epoch long").json(f"{table}/{_COMMITS}").collect()
    except AnalysisException:
        return []
    return sorted({r.epoch for r in rows})


def last_epoch(spark: SparkSession, table: str) -> int | None:
    epochs = committed_epochs(spark, table)
    return epochs[-1] if epochs else None


def write_commit(spark: SparkSession, table: str, epoch: int) -> None:
    """Mark batch ``epoch`` as committed for ``table`` (one small JSON row)."""
    spark.createDataFrame([(epoch,)], "epoch long").coalesce(1).write.mode("append").json(f"{table}/{_COMMITS}")


def write_snapshot(df: DataFrame, table: str, epoch: int) -> None:
    """Write ``df`` as the table's version for batch ``epoch`` and commit it."""
    df.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")
    write_commit(df.sparkSession, table, epoch)


def latest_snapshot(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest committed version of the table, or an empty DataFrame of ``schema``."""
    epoch = last_epoch(spark, table)
    if epoch is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/epoch={epoch}")
