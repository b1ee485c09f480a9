"""Tables kept current by a stream as per-batch changes plus periodic compactions.

Each micro-batch writes only its own changes, under ``<table>/changes/epoch=<batch id>``
(overwriting that folder, so a replayed batch writes the same files again), then commits
the batch id. Readers combine the newest compaction with the committed changes after it,
using the table's reduction (a sum per key, a newest row per key, ...). Every
``compact_every`` batches the reduction is written as a new base, so reads stay bounded.
A batch therefore costs work in proportion to the batch, not to the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.streaming.snapshots import committed_epochs, write_commit


class MergedTable:
    """A keyed table merged from per-batch changes.

    ``reduce`` turns any union of stored rows and changes into one row per key; it must
    give the same result however the rows are grouped into batches.
    """

    def __init__(self, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame], compact_every: int = 10):
        self.path = path
        self.schema = schema
        self.reduce = reduce
        self.compact_every = compact_every

    def _changes(self) -> str:
        return f"{self.path}/changes"

    def _bases(self) -> str:
        return f"{self.path}/base"

    def apply(self, changes: DataFrame, epoch: int) -> None:
        """Record one batch's changes (already reduced per key or not) and commit it."""
        self.reduce(changes).write.mode("overwrite").parquet(f"{self._changes()}/epoch={epoch}")
        write_commit(changes.sparkSession, self._changes(), epoch)
        if (epoch + 1) % self.compact_every == 0:
            self.compact(changes.sparkSession, epoch)

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the table as of batch ``upto`` as a new base."""
        self._as_of(spark, upto).write.mode("overwrite").parquet(f"{self._bases()}/epoch={upto}")
        write_commit(spark, self._bases(), upto)

    def _as_of(self, spark: SparkSession, upto: int) -> DataFrame:
        bases = [e for e in committed_epochs(spark, self._bases()) if e <= upto]
        base_epoch = bases[-1] if bases else -1
        parts = []
        if bases:
            parts.append(spark.read.schema(self.schema).parquet(f"{self._bases()}/epoch={base_epoch}"))
        later = [e for e in committed_epochs(spark, self._changes()) if base_epoch < e <= upto]
        if later:
            changes = spark.read.parquet(self._changes()).where(F.col("epoch").isin(later))
            parts.append(changes.select(*[f.split()[0] for f in self.schema.split(",")]))
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.reduce(rows)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last committed batch."""
        epochs = committed_epochs(spark, self._changes())
        if not epochs:
            return spark.createDataFrame([], self.schema)
        return self._as_of(spark, epochs[-1])
