"""Jobs that write the vote log and landed lines into tables and text folders.

* ``export_vote_lines``: the collector log as comma-delimited text the text path reads back.
* ``dedup_vote_log``: one row per vote id, written as a table.
* ``merge_vote_batches``: insert-if-absent upserts, one batch per UTC day of receipt.
* ``write_votes_by_day``: landed lines in a table partitioned by vote day, each load
  overwriting only the days whose files it loads.
* ``quarantine_bad_lines``: clean votes to one table, bad lines with their problem to another.
* ``write_report_lines``: any report's rows as labelled text lines.
* ``clean_vote_log``: repaired votes to one table, unusable ones to another.
* ``reconcile_vote_exports``: logged votes counted against those in the landed files.
* ``recover_missing_votes``: the log completed with votes that only reached the landed files.
* ``write_star_schema``: a table of numbered items, and the votes with numbers for items.

Every job writes with Spark's file committers, so a failed task or a lost executor
leaves no partial output, and every rerun of a step rewrites the same output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.functions import format as fmt
from pairvote.functions.parsing import (
    ITEM_ID_PATTERN,
    NULL_TOKEN,
    SIDES,
    field_at,
    lenient_field,
    line_problem,
    split_fields,
    strip_cr,
)
from pairvote.functions.votes import item_sides, utc_day
from pairvote.operators import reports as R
from pairvote.operators.pairs import total_before
from pairvote.operators.quality import one_per_vote
from pairvote.session import materialize, work_dir
from pairvote.sources import sinks
from pairvote.sources.text import BOM

# Largest landing manifest (files) joined with a broadcast hint.
MANIFEST_BROADCAST_LIMIT = 1_000_000
# Characters that cannot appear inside an exported field: the separator and line breaks.
UNSAFE_FIELD_PATTERN = "[,\\n\\r]"


def exportable() -> F.Column:
    """True when no field holds a comma or a line break, so the row's line reads back unchanged."""
    unsafe = F.lit(False)
    for c in ("lid", "rid", "voted"):
        unsafe = unsafe | F.coalesce(F.col(c).rlike(UNSAFE_FIELD_PATTERN), F.lit(False))
    return ~unsafe


def export_lines(log: DataFrame) -> DataFrame:
    """(vote_id, line, safe): each row as ``lid,rid,voted`` with NULL as ``\\N``, and whether
    the line can be read back unchanged."""
    fields = [F.coalesce(F.col(c), F.lit(NULL_TOKEN)) for c in ("lid", "rid", "voted")]
    return log.select("vote_id", F.concat_ws(",", *fields).alias("line"), exportable().alias("safe"))


def export_vote_lines(spark: SparkSession, log: DataFrame, out: str | None = None) -> DataFrame:
    """Write exportable rows as a text folder ``<out>/lines`` and the rest to ``<out>/quarantine``.

    Returns (vote_id, line) of the exported rows, read back from what was written.
    """
    out = out or work_dir(spark, "export")
    lines = export_lines(log)
    staged = f"{out}/staged"
    lines.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    written.where("safe").select("line").write.mode("errorifexists").text(f"{out}/lines")
    log.where(~exportable()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return written.where("safe").select("vote_id", "line")


def dedup_vote_log(spark: SparkSession, log: DataFrame, out: str | None = None) -> DataFrame:
    """Write one row per vote_id (copies are identical) as a Parquet table; returns it read back."""
    out = out or work_dir(spark, "dedup")
    one_per_vote(log).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------------------
# Batch merge keyed by vote_id.

_BATCH = "batch_day"


def _missing(spark: SparkSession, votes: DataFrame, target: str) -> DataFrame:
    """The rows of ``votes`` whose vote_id is not in the table at ``target`` yet."""
    try:
        stored = spark.read.parquet(target).select("vote_id")
    except AnalysisException:
        return votes
    return votes.join(stored, "vote_id", "left_anti")


def merge_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Insert the votes of ``batch`` whose vote_id is not stored yet; stored votes stay as they are.

    New rows are added to the partition of the UTC day on which they were received. A job
    that stops leaves either all of a batch or nothing, so running it again is safe. If a
    vote_id has several rows in the batch, the earliest day's is taken.
    """
    fields = F.struct(_BATCH, "lid", "rid", "voted", "voted_at", "received_at")
    keyed = batch.withColumn(_BATCH, utc_day("received_at").cast("string"))
    rows = keyed.groupBy("vote_id").agg(F.min(fields).alias("v")).select("vote_id", "v.*")
    _missing(spark, rows, target).write.mode("append").partitionBy(_BATCH).parquet(target)


def merge_vote_batches(spark: SparkSession, log: DataFrame, target: str | None = None,
                       days_per_run: int = 31) -> DataFrame:
    """Merge the day batches of ``log`` into the table at ``target``, in date order; returns the table.

    A batch is pending as long as it has a vote that is not stored, so votes that reach the
    log after their day was merged are added by the next run, and a run after a stop goes on
    where the last one ended. ``days_per_run`` pending days are merged in one Spark job.
    """
    target = target or work_dir(spark, "merged-votes")
    received = _missing(spark, log.select("vote_id", utc_day("received_at").alias("day")), target)
    pending = [r.day for r in received.select("day").distinct().orderBy("day").collect()]
    if not pending:
        merge_batch(spark, log.limit(0), target)
    for i in range(0, len(pending), days_per_run):
        first, last = pending[i], pending[min(i + days_per_run, len(pending)) - 1]
        midnight = dt.time(tzinfo=dt.timezone.utc)
        start, end = dt.datetime.combine(first, midnight), dt.datetime.combine(last + dt.timedelta(days=1), midnight)
        merge_batch(spark, log.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))), target)
    # An empty table has no files to take the columns from.
    columns = log.select("vote_id", "lid", "rid", "voted", "voted_at", "received_at")
    return spark.read.schema(columns.schema).parquet(target).select(columns.columns)


# ---------------------------------------------------------------------------------------
# Landed lines by vote day.

def parse_lenient_lines(lines: DataFrame) -> DataFrame:
    """(file_name, lid, rid, voted) from (file_name, value) with the lenient table parse."""
    pieces = split_fields(strip_cr("value"))
    return lines.select(
        "file_name", *[lenient_field(pieces, i).alias(n) for i, n in enumerate(("lid", "rid", "voted"))]
    )


def landing_days(files: DataFrame) -> list[dt.date]:
    """UTC dates on which files landed, in order (one load per date)."""
    rows = files.select(utc_day("landed_at").alias("d")).distinct().orderBy("d").collect()
    return [r.d for r in rows]


def stage_landed_votes(lines: DataFrame, files: DataFrame, path: str) -> None:
    """Parse every landed line once and store it by vote_date with its file's landing day."""
    tagged = files.select("file_name", "vote_date", utc_day("landed_at").alias("landed_day"))
    # One file may hold a large share of the lines: the manifest (one row per file) is
    # broadcast when its row count allows, so no file's lines are shuffled together.
    if tagged.count() <= MANIFEST_BROADCAST_LIMIT:
        tagged = F.broadcast(tagged)
    rows = parse_lenient_lines(lines).join(tagged, "file_name")
    rows.write.mode("errorifexists").partitionBy("vote_date").parquet(path)


def load_votes_for_day(staged: DataFrame, day: dt.date, target: str) -> None:
    """One load: rewrite the vote_date partitions touched by files landed on ``day``,
    each with every file of that date landed so far.

    ``staged`` is the output of ``stage_landed_votes``; the touched dates are few, so
    the load reads only their partitions.
    """
    touched = [r.vote_date for r in staged.where(F.col("landed_day") == F.lit(day)).select("vote_date").distinct().collect()]
    if not touched:
        return
    rows = staged.where(F.col("vote_date").isin(touched) & (F.col("landed_day") <= F.lit(day)))
    (
        rows.select("vote_date", "file_name", "lid", "rid", "voted")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("vote_date")
        .parquet(target)
    )


def write_votes_by_day(spark: SparkSession, lines: DataFrame, files: DataFrame, target: str | None = None) -> DataFrame:
    """Run the loads for every landing date in order; returns the final partitioned table.

    The lines are parsed once into a staging table partitioned by vote_date; each load
    then reads only the partitions it rewrites.
    """
    target = target or work_dir(spark, "votes-by-day")
    staging = work_dir(spark, "votes-by-day-staged")
    stage_landed_votes(lines, files, staging)
    staged = spark.read.parquet(staging)
    for day in landing_days(files):
        load_votes_for_day(staged, day, target)
    return spark.read.parquet(target).select("vote_date", "file_name", "lid", "rid", "voted")


# ---------------------------------------------------------------------------------------
# Quarantine of bad landed lines.

def classify_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value, problem, lid, rid, voted): problem NULL for clean lines."""
    pieces = split_fields(strip_cr("value"))
    return lines.select(
        "file_name",
        "line_no",
        "value",
        line_problem("value").alias("problem"),
        *[field_at(pieces, i).alias(n) for i, n in enumerate(("lid", "rid", "voted"))],
    )


def quarantine_bad_lines(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str | None = None) -> DataFrame:
    """Write clean votes to ``<out>/clean`` and bad lines to ``<out>/quarantine``.

    Lines are classified once into a staged table, so each line lands in exactly one of
    the two outputs. Returns (file_name, lines, clean, quarantined) per manifest file,
    counted from what was written.
    """
    out = out or work_dir(spark, "quarantine")
    classify_lines(lines).write.mode("errorifexists").parquet(f"{out}/classified")
    classified = spark.read.parquet(f"{out}/classified")
    clean = classified.where(F.col("problem").isNull()).select("file_name", "line_no", "lid", "rid", "voted")
    bad = classified.where(F.col("problem").isNotNull()).select("file_name", "line_no", "value", "problem")
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return split_report(spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/quarantine"), files)


def split_report(clean: DataFrame, bad: DataFrame, files: DataFrame) -> DataFrame:
    """(file_name, lines, clean, quarantined) per manifest file, empty files included."""
    tagged = clean.select("file_name", F.lit(1).alias("c"), F.lit(0).alias("q")).unionByName(
        bad.select("file_name", F.lit(0).alias("c"), F.lit(1).alias("q"))
    )
    counts = tagged.groupBy("file_name").agg(F.sum("c").cast("long").alias("clean"), F.sum("q").cast("long").alias("quarantined"))
    zero = F.lit(0).cast("long")
    joined = files.select("file_name").join(counts, "file_name", "left")
    return joined.select(
        "file_name",
        (F.coalesce("clean", zero) + F.coalesce("quarantined", zero)).alias("lines"),
        F.coalesce("clean", zero).alias("clean"),
        F.coalesce("quarantined", zero).alias("quarantined"),
    )


# ---------------------------------------------------------------------------------------
# Labelled report lines.

def write_outcome_lines(spark: SparkSession, outcomes: DataFrame, out: str | None = None) -> DataFrame:
    """Write (lid, rid, voted) report rows, in head-to-head order, as labelled text lines.

    Returns (seq, line). The rows are a report (bounded by its id lists), numbered in one task.
    """
    out = out or work_dir(spark, "report-lines")
    lines = sinks.report_lines(outcomes, fmt.OUTCOME_TEMPLATE, R.VOTE_COLUMNS, R.outcome_order())
    lines.write.mode("errorifexists").parquet(f"{out}/numbered")
    numbered = spark.read.parquet(f"{out}/numbered")
    sinks.write_report_lines(numbered, f"{out}/lines")
    return numbered.select("seq", "line")


# ---------------------------------------------------------------------------------------
# Cleaning the log and checking it against the exported files.

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def clean_vote_log(spark: SparkSession, log: DataFrame, out: str | None = None) -> DataFrame:
    """Write repaired votes to ``<out>/votes`` and unusable ones to ``<out>/quarantine``; returns the former.

    Ids and sides lose surrounding spaces, and sides their capitals. A vote stays unusable if
    an id isn't well-formed ('id') or the side isn't left or right ('side'); it is quarantined
    with its original values and that problem. Each vote_id is in one of the two, once.
    """
    out = out or work_dir(spark, "clean-votes")
    ids = [F.trim(c) for c in ("lid", "rid")]
    side = F.translate(F.trim("voted"), _CAPITALS, _CAPITALS.lower())
    bad_id = ~(ids[0].rlike(ITEM_ID_PATTERN) & ids[1].rlike(ITEM_ID_PATTERN))
    problem = F.when(F.coalesce(bad_id, F.lit(True)), "id").when(F.coalesce(~side.isin(*SIDES), F.lit(True)), "side")
    judged = materialize(one_per_vote(log).withColumn("problem", problem), "judged-votes")
    judged.where("problem is not null").write.mode("errorifexists").parquet(f"{out}/quarantine")
    clean = judged.where("problem is null").withColumns({"lid": ids[0], "rid": ids[1], "voted": side}).drop("problem")
    clean.write.mode("errorifexists").parquet(f"{out}/votes")
    return spark.read.parquet(f"{out}/votes").select(*log.columns)


def reconcile_vote_exports(log: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """(day, logged, exported, matched, missing, extra): logged votes beside those in the day's landed files.

    Votes of a day match one to one if lid, rid and voted are equal, NULL included. Equal votes
    are counted on either side first, so the smaller count is the number of matches and no
    votes are joined one by one.
    """
    logged = one_per_vote(log).select(utc_day("voted_at").alias("day"), "lid", "rid", "voted", F.lit(1).alias("logged"), F.lit(0).alias("exported"))
    days = files.select("file_name", F.col("vote_date").alias("day"))
    if files.count() <= MANIFEST_BROADCAST_LIMIT:
        days = F.broadcast(days)
    exported = parse_lenient_lines(lines).join(days, "file_name").select("day", "lid", "rid", "voted", F.lit(0).alias("logged"), F.lit(1).alias("exported"))
    no_votes = files.select(F.col("vote_date").alias("day"), *(F.lit(None).cast("string").alias(c) for c in ("lid", "rid", "voted")), F.lit(0).alias("logged"), F.lit(0).alias("exported"))
    equal = logged.union(exported).union(no_votes).groupBy("day", "lid", "rid", "voted").agg(F.sum("logged").alias("logged"), F.sum("exported").alias("exported"))
    by_day = equal.groupBy("day").agg(F.sum("logged").alias("logged"), F.sum("exported").alias("exported"), F.sum(F.least("logged", "exported")).alias("matched"))
    return by_day.select("*", (F.col("logged") - F.col("matched")).alias("missing"), (F.col("exported") - F.col("matched")).alias("extra"))


# ---------------------------------------------------------------------------------------
# Completing the log from the exported files.

_VOTE = ("day", "lid", "rid", "voted")


def usable_votes(votes: DataFrame) -> DataFrame:
    """``votes`` with blanks around ids and sides and the capitals of sides removed, without those that stay unusable."""
    tidy = votes.withColumns({"lid": F.trim("lid"), "rid": F.trim("rid"), "voted": F.translate(F.trim("voted"), _CAPITALS, _CAPITALS.lower())})
    return tidy.where(F.col("lid").rlike(ITEM_ID_PATTERN) & F.col("rid").rlike(ITEM_ID_PATTERN) & F.col("voted").isin(*SIDES))


def exported_votes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(day, lid, rid, voted) of the usable votes in listed files, on the day for which a file was exported."""
    days = files.select("file_name", F.col("vote_date").alias("day"))
    if files.count() <= MANIFEST_BROADCAST_LIMIT:
        days = F.broadcast(days)
    pieces = split_fields(F.regexp_replace(strip_cr("value"), f"^{BOM}", ""))
    votes = lines.select("file_name", *(field_at(pieces, i).alias(name) for i, name in enumerate(_VOTE[1:])))
    return usable_votes(votes).join(days, "file_name").select(*_VOTE)


def missing_votes(logged: DataFrame, exported: DataFrame) -> DataFrame:
    """(day, lid, rid, voted): exported votes that have no equal in ``logged``, each as often as it is missing.

    Equal votes are counted on either side, so no votes are joined one by one.
    """
    counted = logged.select(*_VOTE, F.lit(-1).alias("n")).unionByName(exported.select(*_VOTE, F.lit(1).alias("n")))
    missing = counted.groupBy(*_VOTE).agg(F.sum("n").alias("n")).where("n > 0")
    return missing.select(*_VOTE, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")).drop("copy")


def add_missing_votes(spark: SparkSession, exported: DataFrame, table: str) -> DataFrame:
    """Append to the votes stored at ``table`` the exported ones that they lack; returns those.

    A second call adds nothing. Appended votes have only a day, the items and the side.
    """
    found = materialize(missing_votes(spark.read.parquet(table), exported), "recovered-votes")
    found.write.mode("append").parquet(table)
    return found


def recover_missing_votes(spark: SparkSession, log: DataFrame, lines: DataFrame, files: DataFrame, out: str | None = None) -> DataFrame:
    """Write the usable votes of ``log``, completed from the landed files, to the new folder ``out``.

    Returns (day, lid, rid, voted) of the votes that were only in the files. Votes that are equal
    in all four are interchangeable, so none is counted twice.
    """
    out = out or work_dir(spark, "completed-votes")
    usable_votes(one_per_vote(log)).withColumn("day", utc_day("voted_at")).write.mode("errorifexists").parquet(out)
    return add_missing_votes(spark, exported_votes(lines, files), out)


# ---------------------------------------------------------------------------------------
# Numbered items.

def number_items(log: DataFrame) -> DataFrame:
    """(item_key, item): every id in the log, numbered from 1 without gaps in order of first arrival.

    Arrival is by received_at, then vote_id, then left before right, so votes that arrive later
    leave all numbers as they are. The order is numbered in ranges, not in one task.
    """
    arrivals = item_sides(log, "received_at", "vote_id").where(F.col("item").isNotNull())
    first = arrivals.groupBy("item").agg(F.min(F.struct("received_at", "vote_id", (~F.col("is_left")).alias("on_right"))).alias("first"))
    placed = total_before(first.select("item", "first.*"), ["received_at", "vote_id", "on_right"], F.lit(1), "earlier")
    return placed.select((F.col("earlier") + 1).cast("long").alias("item_key"), "item")


def write_star_schema(spark: SparkSession, log: DataFrame, out: str | None = None) -> DataFrame:
    """Write ``<out>/items`` (item_key, item) and ``<out>/votes``, one row per vote_id with keys for ids; returns the votes.

    A missing id has no key. Where the items are too many to be sent to every task, adaptive
    execution splits the rows of a frequent item in the joins.
    """
    out = out or work_dir(spark, "star-schema")
    number_items(log).write.mode("errorifexists").parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    left, right = (items.select(F.col("item").alias(side), F.col("item_key").alias(key)) for side, key in (("lid", "left_key"), ("rid", "right_key")))
    keyed = one_per_vote(log).join(left, "lid", "left").join(right, "rid", "left")
    keyed.select("vote_id", "left_key", "right_key", "voted", "voted_at", "received_at").write.mode("errorifexists").parquet(f"{out}/votes")
    return spark.read.parquet(f"{out}/votes")
