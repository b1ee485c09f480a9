"""The two whole ingest jobs over landed vote files: the text path and the table path.

Text path: read every landed file with the fixed ``lid,rid,voted`` string schema, fail
the whole job on a short line, register the parsed votes as session view ``votes``, run
the seven displays and write their labelled lines as a text folder.

Table path: create the delimited catalog table if absent, overwrite-load every landed
file into it leniently, then show a row sample, the count, the most shown ids per side
and two beaten lists as bounded previews.

The parsed votes are written once as Parquet before any display runs, so the text is
parsed in one pass, a short line stops the job before any report line is written, and
every display reads only the columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.functions import format as fmt
from pairvote.operators import reports as R
from pairvote.session import unique_name, work_dir
from pairvote.sources import catalog, plain_table, sinks, text

VIEW_NAME = "votes"


def scan_vote_files(spark: SparkSession, landing: str) -> DataFrame:
    """(file_name, value): every line of every landed file, blank lines included."""
    return text.scan_landed_files(spark, landing).select("file_name", "value")


def _numbered(df: DataFrame, display: int, template: str, cols, order) -> DataFrame:
    lines = sinks.report_lines(df, template, cols, order)
    return lines.select(F.lit(display).alias("display"), "seq", "line")


class Leaders:
    """The ``k`` most shown ids of each side, computed once and fetched (k rows per side).

    The later displays reuse them as literals: the beaten lists and the head-to-head
    then filter the votes with predicates that reach the Parquet scan, instead of
    aggregating the whole log again for each display.
    """

    def __init__(self, votes: DataFrame, k: int):
        spark = votes.sparkSession
        left = R.top_left_items(votes, k).collect()
        right = R.top_right_items(votes, k).collect()
        self.left = spark.createDataFrame(left, "lid string, count long")
        self.right = spark.createDataFrame(right, "rid string, count long")
        self.left_ids = [r.lid for r in left]
        self.right_ids = [r.rid for r in right]

    def left_at(self, rank: int):
        return self.left_ids[rank - 1] if len(self.left_ids) >= rank else None

    def right_at(self, rank: int):
        return self.right_ids[rank - 1] if len(self.right_ids) >= rank else None


def text_displays(votes: DataFrame, k: int = 10) -> DataFrame:
    """(display, seq, line) for the seven displays over ``votes(lid, rid, voted)``.

    Displays 5 and 6 follow the second most shown left id and the most shown right id;
    display 7 is the head-to-head between the two top-``k`` lists.
    """
    top = Leaders(votes, k)
    outcome = R.outcome_order()
    parts = [
        _numbered(R.total_votes(votes), 1, fmt.TOTAL_TEMPLATE, ["count"], [F.col("count")]),
        _numbered(R.votes_by_side(votes), 2, fmt.SIDE_COUNT_TEMPLATE, ["voted", "count"],
                  [F.col("voted").asc_nulls_first()]),
        _numbered(top.left, 3, fmt.LEFT_COUNT_TEMPLATE, ["lid", "count"],
                  [F.col("count").desc(), F.col("lid").asc_nulls_first()]),
        _numbered(top.right, 4, fmt.RIGHT_COUNT_TEMPLATE, ["rid", "count"],
                  [F.col("count").desc(), F.col("rid").asc_nulls_first()]),
        _numbered(R.beaten_from_left(votes, top.left_at(2), k), 5, fmt.OUTCOME_TEMPLATE, R.VOTE_COLUMNS,
                  [F.col("rid").desc_nulls_last()]),
        _numbered(R.beaten_from_right(votes, top.right_at(1), k), 6, fmt.OUTCOME_TEMPLATE, R.VOTE_COLUMNS,
                  [F.col("lid").desc_nulls_last()]),
        _numbered(R.head_to_head(votes, top.left_ids, top.right_ids), 7, fmt.OUTCOME_TEMPLATE, R.VOTE_COLUMNS,
                  outcome),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def text_vote_report(spark: SparkSession, landing: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Run the whole text-path job over the files under ``landing``; returns (display, seq, line).

    Writes the parsed votes to ``<out>/votes`` and the report lines to ``<out>/lines``.
    Raises if any line has fewer than three fields, before any report line is written.
    """
    out = out or work_dir(spark, "text-report")
    text.read_vote_text(spark, landing, "strict").write.mode("errorifexists").parquet(f"{out}/votes")
    spark.read.parquet(f"{out}/votes").createOrReplaceTempView(VIEW_NAME)
    displays = text_displays(spark.table(VIEW_NAME), k)
    displays.orderBy("display", "seq").select("line").write.mode("errorifexists").text(f"{out}/lines")
    return displays


def load_vote_table(spark: SparkSession, landing: str, table: str | None = None,
                    location: str | None = None) -> DataFrame:
    """Create the vote table if absent, overwrite it with every landed line parsed leniently, read it back."""
    table = table or unique_name("votes")
    if location is None and not spark.catalog.tableExists(table):
        location = work_dir(spark, "vote-table")
    # A landed line has no line breaks, so the table's files can be read in splits.
    catalog.create_delimited_table(spark, table, ("lid", "rid", "voted"), ",", location, splittable=True)
    catalog.load_files_overwrite(spark, landing, table)
    return catalog.scan_delimited_table(spark, table)


def load_plain_vote_table(spark: SparkSession, landings: list[str], table: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Create the plain vote table if absent, overwrite it with every line landed in any of the folders, and return its files' lines.

    The table's files have no quotes or escapes, so tools that only split on commas can read them.
    Columns: line.
    """
    table = table or unique_name("plain_votes")
    if location is None and not spark.catalog.tableExists(plain_table.lines_table(table)):
        location = work_dir(spark, "plain-vote-table")
    plain_table.create_plain_table(spark, table, location=location)
    votes = reduce(DataFrame.unionByName, [text.read_vote_text(spark, folder, "lenient") for folder in landings])
    plain_table.load_plain_overwrite(votes, table)
    return plain_table.stored_lines(spark, table)


_TABLE_COLUMNS = ["display", "seq", "lid", "rid", "voted", "count"]


def _display(df: DataFrame, display: int, order=None) -> DataFrame:
    cols = {c: F.col(c) if c in df.columns else F.lit(None) for c in ("lid", "rid", "voted", "count")}
    numbered = sinks.number_rows(df, order) if order else df.withColumn("seq", F.lit(1))
    return numbered.select(
        F.lit(display).alias("display"),
        F.col("seq").cast("int").alias("seq"),
        cols["lid"].cast("string").alias("lid"),
        cols["rid"].cast("string").alias("rid"),
        cols["voted"].cast("string").alias("voted"),
        cols["count"].cast("long").alias("count"),
    )


def table_displays(votes: DataFrame, k: int = 10, sample: int = 10) -> DataFrame:
    """(display, seq, lid, rid, voted, count) for the six table-path displays."""
    sampled = sinks.preview_rows(votes.select(*R.VOTE_COLUMNS), sample)
    top = Leaders(votes, k)
    parts = [
        _display(sampled.withColumn("_pos", F.monotonically_increasing_id()), 1, [F.col("_pos")]),
        _display(R.total_votes(votes), 2),
        _display(top.left, 3, [F.col("count").desc(), F.col("lid").asc_nulls_first()]),
        _display(top.right, 4, [F.col("count").desc(), F.col("rid").asc_nulls_first()]),
        _display(R.beaten_from_left(votes, top.left_at(2), k), 5, [F.col("rid").desc_nulls_last()]),
        _display(R.beaten_from_right(votes, top.right_at(1), k), 6, [F.col("lid").desc_nulls_last()]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*_TABLE_COLUMNS)


def table_vote_report(spark: SparkSession, landing: str, table: str | None = None,
                      location: str | None = None, k: int = 10) -> DataFrame:
    """Run the whole table-path job; returns the displayed rows as (display, seq, lid, rid, voted, count)."""
    votes = load_vote_table(spark, landing, table, location)
    return table_displays(votes, k)


def show_table_report(spark: SparkSession, landing: str, table: str | None = None) -> None:
    """Print each display of the table-path job as a bounded preview."""
    report = table_vote_report(spark, landing, table)
    for display in range(1, 7):
        sinks.preview_rows(report.where(F.col("display") == display).orderBy("seq"), 20).show(truncate=False)


def main(argv=None) -> None:
    """Command line: ``python -m pairvote.plans.ingest_jobs text|table LANDING``; stops its session at the end."""
    import sys

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2 or args[0] not in ("text", "table"):
        raise SystemExit("usage: ingest_jobs text|table LANDING_FOLDER")
    spark = SparkSession.builder.appName(f"pairvote-{args[0]}-report").getOrCreate()
    try:
        if args[0] == "text":
            for row in text_vote_report(spark, args[1]).orderBy("display", "seq").collect():
                print(row.line)
        else:
            show_table_report(spark, args[1])
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
