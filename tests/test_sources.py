"""Text parsing, landed-file reading, the delimited catalog table and text sinks."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pairvote.functions import format as fmt
from pairvote.plans import ingest_jobs
from pairvote.sources import catalog, sinks

# Malformed lines made up for the test, with the strict and lenient parse each should
# give (None in strict = the job fails).
MALFORMED = [
    ("a,b,left", ("a", "b", "left"), ("a", "b", "left")),
    ("a,b,left,extra", ("a", "b", "left"), ("a", "b", "left")),
    ("a,b", None, ("a", "b", None)),
    ("a,b,", None, ("a", "b", "")),
    ("a,b,,", None, ("a", "b", "")),
    ("a,b,,x", ("a", "b", ""), ("a", "b", "")),
    (",b,left", ("", "b", "left"), ("", "b", "left")),
    ("", None, ("", None, None)),
    ('"a,x",b,left', ('"a', 'x"', "b"), ('"a', 'x"', "b")),
    (" a ,b,LEFT", (" a ", "b", "LEFT"), (" a ", "b", "LEFT")),
    ("\\N,b,right", ("\\N", "b", "right"), (None, "b", "right")),
    ("c,d,right\r", ("c", "d", "right"), ("c", "d", "right")),
]


def _stripped(spark, values):
    from pairvote.functions.parsing import strip_cr

    return spark.createDataFrame([(v,) for v in values], "value string").select(strip_cr("value").alias("value"))


def _write_files(root, files):
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def test_text_report_writes_nothing_on_a_short_line(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_files(root, {"v/a.csv": b"a,b,left\na,b\n"})
    out = str(tmp_path / "out")
    with pytest.raises(PySparkException):
        ingest_jobs.text_vote_report(spark, root, out)
    assert not os.path.exists(os.path.join(out, "lines"))


def test_text_report_displays(spark, tmp_path):
    root = str(tmp_path / "landing")
    rows = ["a,b,left", "a,b,left", "a,b,right", "a,B,left", "a,c,left", "b,a,right", "b,c,left", "B,a,right",
            "c,a,left", "c,c,right"]
    _write_files(root, {"v/a.csv": ("\n".join(rows) + "\n").encode()})
    out = str(tmp_path / "out")
    report = ingest_jobs.text_vote_report(spark, root, out, k=2)
    lines = [(r.display, r.seq, r.line) for r in report.orderBy("display", "seq").collect()]
    assert lines[0] == (1, 1, "The total records in votes table: 10")
    assert (3, 1, "lid: a       Count:5") in lines
    assert (4, 2, "rid: b       Count:3") in lines
    written = [r.value for r in spark.read.text(os.path.join(out, "lines")).collect()]
    assert sorted(written) == sorted(line for _, _, line in lines)
    assert spark.catalog.tableExists(ingest_jobs.VIEW_NAME)


def test_table_report_displays(spark, tmp_path):
    root = str(tmp_path / "landing")
    rows = ["a,b,left", "a,b,left", "a,b,right", "a,B,left", "a,c,left", "b,a,right", "b,c,left", "B,a,right",
            "c,a,left", "c,c,right", "a,b"]
    _write_files(root, {"v/a.csv": ("\n".join(rows) + "\n").encode()})
    report = ingest_jobs.table_vote_report(spark, root, "table_report_votes", str(tmp_path / "t"), k=2)
    shown = {}
    for r in report.orderBy("display", "seq").collect():
        shown.setdefault(r.display, []).append((r.seq, r.lid, r.rid, r.voted, r["count"]))
    table = [tuple(r) for r in spark.table("table_report_votes").collect()]
    assert len(shown[1]) == 10 and all((lid, rid, voted) in table for _, lid, rid, voted, _ in shown[1])
    assert shown[2] == [(1, None, None, None, 11)]
    assert shown[3] == [(1, "a", None, None, 6), (2, "b", None, None, 2)]
    # The short line "a,b" loads with a NULL side and still counts.
    assert shown[4] == [(1, None, "b", None, 4), (2, None, "a", None, 3)]
    # Display 5 follows the second left id (b), display 6 the first right id (b).
    assert [(lid, rid, voted) for _, lid, rid, voted, _ in shown[5]] == [("b", "c", "left")]
    assert [(lid, rid, voted) for _, lid, rid, voted, _ in shown[6]] == [("a", "b", "right")]


def test_text_and_table_paths_agree_on_clean_input(spark, tmp_path):
    root = str(tmp_path / "landing")
    rows = ["a,b,left", "a,b,left", "a,b,right", "a,B,left", "a,c,left", "b,a,right", "b,c,left", "B,a,right",
            "c,a,left", "c,c,right"]
    _write_files(root, {"v/a.csv": ("\n".join(rows) + "\n").encode()})
    text_lines = {
        (r.display, r.seq): r.line for r in ingest_jobs.text_vote_report(spark, root, str(tmp_path / "o"), k=2).collect()
    }
    table = {(r.display, r.seq): r for r in ingest_jobs.table_vote_report(
        spark, root, "agreeing_votes", str(tmp_path / "t"), k=2).collect()}
    assert text_lines[(1, 1)].endswith(str(table[(2, 1)]["count"]))
    for text_display, table_display in ((3, 3), (4, 4), (5, 5), (6, 6)):
        seqs = sorted(s for d, s in table if d == table_display)
        assert seqs == sorted(s for d, s in text_lines if d == text_display)
        for s in seqs:
            r = table[(table_display, s)]
            values = [v for v in (r.lid, r.rid, r.voted) if v is not None]
            assert all(v in text_lines[(text_display, s)] for v in values)


def test_catalog_table_round_trip_and_overwrite(spark, tmp_path):
    # Made-up awkward values: a leading byte-order mark, quotes, a comma, line breaks, blanks, NULL.
    rows = [("﻿a", 'b"q', "left"), ("x,y", "line\nbreak", "cr\rhere"), ("", None, " right "), ("\\", "a", None)]
    df = spark.createDataFrame(rows, "lid string, rid string, voted string")
    table = "round_trip_votes"
    catalog.create_delimited_table(spark, table, location=str(tmp_path / "table"))
    catalog.load_overwrite(df, table)
    catalog.load_overwrite(df, table)
    catalog.create_delimited_table(spark, table)
    got = [tuple(r) for r in catalog.scan_delimited_table(spark, table).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_several_tasks_read_one_file_of_a_splittable_table(spark, tmp_path):
    # Made-up awkward values: a leading byte-order mark, quotes, a comma, a carriage return, blanks, NULL.
    odd = [("\ufeffa", 'b"q', "left"), ("x,y", "cr\rhere", ""), (None, "\\", " right ")]
    rows = odd + [(f"left item {k}", f"right item {k}", "left") for k in range(5000)]
    df = spark.createDataFrame(rows, "lid string, rid string, voted string")
    catalog.create_delimited_table(spark, "split_votes", location=str(tmp_path / "split"), splittable=True)
    catalog.load_overwrite(df.coalesce(1), "split_votes")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = catalog.scan_delimited_table(spark, "split_votes")
        assert back.select(F.spark_partition_id()).distinct().count() > 5
        assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    with pytest.raises(ValueError, match="line break"):
        catalog.load_overwrite(spark.createDataFrame([("a\nb", "c", "left")], df.schema), "split_votes")
    assert catalog.scan_delimited_table(spark, "split_votes").count() == len(rows)


def test_load_vote_table_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "landing")
    _write_files(root, {"v/a.csv": b"a,b,left\r\na,b\n\n\\N,x,,\n"})
    table = "idempotent_votes"
    first = sorted(map(tuple, ingest_jobs.load_vote_table(spark, root, table, str(tmp_path / "t")).collect()), key=str)
    second = sorted(map(tuple, ingest_jobs.load_vote_table(spark, root, table).collect()), key=str)
    assert first == second
    assert sorted(first, key=str) == sorted(
        [("a", "b", "left"), ("a", "b", None), ("", None, None), (None, "x", "")], key=str
    )


def test_format_prints_null(spark):
    df = spark.createDataFrame([("a", None, "left")], "lid string, rid string, voted string")
    assert fmt.format_rows(df, fmt.OUTCOME_TEMPLATE, "lid", "rid", "voted").first().line == (
        "lid:a    rid: null       voted:left"
    )


def test_report_lines_written_in_order(spark, tmp_path):
    df = spark.createDataFrame([("b", "a", "right"), ("a", "b", "left")], "lid string, rid string, voted string")
    out = str(tmp_path / "lines")
    lines = sinks.report_lines(df, fmt.OUTCOME_TEMPLATE, ["lid", "rid", "voted"], [F.col("lid").desc()])
    assert [tuple(r) for r in lines.collect()] == [(1, "lid:b    rid: a       voted:right"),
                                                  (2, "lid:a    rid: b       voted:left")]
    sinks.write_report_lines(lines, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == sorted(r.line for r in lines.collect())
    assert sinks.preview_rows(df, 1).count() == 1
