"""Shared folders for written outputs."""

from pairvote import session


def test_work_dirs_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert session.shared_root(spark) == root.rstrip("/")
    a, b = session.work_dir(spark, "x"), session.work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/pairvote/x-")


def test_materialize_round_trip(spark):
    df = spark.range(5).selectExpr("id", "id * 2 AS twice")
    back = session.materialize(df, "round-trip")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert "FileScan parquet" in back._jdf.queryExecution().executedPlan().toString()


def test_checkpoint_dir_is_set(spark):
    session.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert spark.range(3).checkpoint(eager=True).count() == 3
