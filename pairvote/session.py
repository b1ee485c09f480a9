"""Shared folders for jobs that write tables, text folders or streaming checkpoints.

On a cluster every executor must see the same folder, so jobs write under the
checkpoint folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session: ``spark.checkpoint.dir`` when set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder every executor can reach"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="pairvote-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd-checkpoints"))
    return _LOCAL_ROOTS[app]


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared root (not created)."""
    return f"{shared_root(spark)}/pairvote/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: the cluster's folder, or a local one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared root and read it back.

    This cuts the lineage like ``checkpoint()``, and the planner then sizes the result
    from the written files instead of carrying estimates forward, which matters in loops
    that join a result with itself round after round.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
