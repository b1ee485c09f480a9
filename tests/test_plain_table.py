import glob

import pytest

from pairvote.plans import ingest_jobs
from pairvote.session import unique_name
from pairvote.sources import plain_table as P

# Awkward values made up for the test: marks, quotes, blanks, escapes, control characters.
ROWS = [
    ("a", "b", "left"), ("﻿a", "x", None), ('"q"q"', '"b', 'c"'), ("", None, None), (" a ", "\tb ", " left"), ("#c", "\\", "'"),
    ("x\ry", "\\\\", "a\\"), (None, None, None), ("é", "", ""), ("\r", "b", "c\r"), ("", "", ""), ("\0", "b", "c"), ("a", "b", "left"),
]
SCHEMA = "lid string, rid string, voted string"


def test_files_and_table_hold_the_same_values(spark, tmp_path):
    table, rows = unique_name("plain"), spark.createDataFrame(ROWS, SCHEMA).coalesce(2)
    for _ in range(2):  # creating again keeps the rows, loading again replaces them
        P.create_plain_table(spark, table, location=str(tmp_path / "table"))
        P.load_plain_overwrite(rows, table)
    P.create_plain_table(spark, table)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted(ROWS, key=str)
    files = [open(path, "rb").read().decode() for path in glob.glob(str(tmp_path / "table" / "part-*"))]
    wanted = [",".join("\\N" if value is None else value for value in row) for row in ROWS]
    assert sorted("".join(files).split("\n")[:-1]) == sorted(wanted)
    assert sorted(r.line for r in P.stored_lines(spark, table).collect()) == sorted(wanted)


@pytest.mark.parametrize("value", ["a,b", "a\nb"])
def test_values_that_would_break_a_line_are_refused(spark, value):
    table = unique_name("plain")
    P.create_plain_table(spark, table)
    with pytest.raises(Exception, match="separator or a line break"):
        P.load_plain_overwrite(spark.createDataFrame([(value, None, "left")], SCHEMA), table)


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    table = unique_name("plain")
    P.create_plain_table(spark, table, location=str(tmp_path / "table"))
    P.load_plain_overwrite(spark.range(40_000).selectExpr("cast(id as string) lid", "'b' rid", "'left' voted").coalesce(1), table)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        votes = spark.table(table)
        assert votes.rdd.getNumPartitions() > 4 and votes.distinct().count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_landed_files_become_plain_lines(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "two").mkdir()
    (tmp_path / "one" / "a.csv").write_bytes('﻿a,b,left\r\n\n"a,x",b,left\r\r\n'.encode())
    (tmp_path / "two" / "b.csv").write_bytes(b"a,\\N,right,9\na,b\n")
    lines = ingest_jobs.load_plain_vote_table(spark, [str(tmp_path / "one"), str(tmp_path / "two")])
    assert sorted(r.line for r in lines.collect()) == sorted(["﻿a,b,left", ",\\N,\\N", '"a,x",b', "a,\\N,right", "a,b,\\N"])
