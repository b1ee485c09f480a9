"""The delimited vote table under a session with Hive support, in a process of its own.

A session's catalog cannot change once it exists, so the Hive-backed run happens in a
child Python process with an embedded metastore inside a temporary folder.
"""

import json
import os
import subprocess
import sys
import textwrap

import pytest

CHILD = textwrap.dedent(
    """
    import json, os, sys
    from pyspark.sql import SparkSession
    root = sys.argv[1]
    spark = (SparkSession.builder.master("local[2]")
             .config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", os.path.join(root, "warehouse"))
             .config("spark.hadoop.javax.jdo.option.ConnectionURL",
                     "jdbc:derby:;databaseName=" + os.path.join(root, "metastore") + ";create=true")
             .config("spark.driver.extraJavaOptions", "-Dderby.system.home=" + root)
             .enableHiveSupport().getOrCreate())
    from pairvote.sources import catalog
    # Awkward values made up for the test: a leading byte-order mark, NULL, quote, line break.
    rows = [("\\ufeffa", "b", "left"), ("x", None, ""), ("q\\"q", "line\\nbreak", "right")]
    df = spark.createDataFrame(rows, "lid string, rid string, voted string")
    catalog.create_delimited_table(spark, "hive_votes")
    catalog.load_overwrite(df, "hive_votes")
    catalog.load_overwrite(df, "hive_votes")
    catalog.create_delimited_table(spark, "hive_votes")
    got = [list(r) for r in catalog.scan_delimited_table(spark, "hive_votes").collect()]
    from pairvote.sources import plain_table
    # Made-up values again, now without line breaks.
    plain = spark.createDataFrame([("\\ufeffa", "b", "left"), ("x", None, ""), ('"q"q"', "#", "")], df.schema).coalesce(1)
    for _ in range(2):
        plain_table.create_plain_table(spark, "hive_plain_votes")
        plain_table.load_plain_overwrite(plain, "hive_plain_votes")
    plain_table.create_plain_table(spark, "hive_plain_votes")
    unquoted = [list(r) for r in spark.table("hive_plain_votes").collect()]
    lines = [r.line for r in plain_table.stored_lines(spark, "hive_plain_votes").collect()]
    print(json.dumps({"plain": unquoted, "lines": lines, "catalog": spark.conf.get("spark.sql.catalogImplementation"), "rows": got}))
    spark.stop()
    """
)


def test_table_round_trip_with_hive_support(tmp_path):
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")]))
    done = subprocess.run(
        [sys.executable, "-c", CHILD, str(tmp_path)], capture_output=True, text=True, timeout=600, env=env,
        cwd=str(tmp_path),
    )
    lines = [line for line in done.stdout.splitlines() if line.startswith("{")]
    if not lines and "HiveException" in done.stderr + done.stdout and "ClassNotFound" in done.stderr:
        pytest.skip("Hive classes are not available")
    assert lines, done.stderr[-2000:]
    result = json.loads(lines[-1])
    assert result["catalog"] == "hive"
    expected = [["﻿a", "b", "left"], ["x", None, ""], ['q"q', "line\nbreak", "right"]]
    assert sorted(result["rows"], key=str) == sorted(expected, key=str)
    assert sorted(result["plain"], key=str) == sorted([["\ufeffa", "b", "left"], ["x", None, ""], ['"q"q"', "#", ""]], key=str)
    assert sorted(result["lines"]) == sorted(["\ufeffa,b,left", "x,\\N,", '"q"q",#,'])
