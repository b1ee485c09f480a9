import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pairvote-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pairvote-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def golden(spark):
    """A small vote table, made up for the tests, with a repeated vote, both outcomes for
    one pair, a reversed pair, ids differing only by case, a self-pair and tied counts."""
    rows = [
        ("a", "b", "left"),
        ("a", "b", "left"),
        ("a", "b", "right"),
        ("a", "B", "left"),
        ("a", "c", "left"),
        ("b", "a", "right"),
        ("b", "c", "left"),
        ("B", "a", "right"),
        ("c", "a", "left"),
        ("c", "c", "right"),
    ]
    return spark.createDataFrame(rows, "lid string, rid string, voted string")
