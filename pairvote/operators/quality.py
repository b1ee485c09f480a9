"""Data-quality reports over the collector log and the landed lines.

The collector delivers at least once, so copies of a vote share ``vote_id``; reports that
count votes rather than rows reduce to one row per ``vote_id`` first. Landed lines are
checked with the same parsing expressions the ingest paths use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairvote.functions.parsing import (
    field_at,
    lenient_field,
    line_problem,
    split_fields,
    strict_piece_count,
    strip_cr,
)
from pairvote.functions.votes import (
    fold_ascii_case,
    item_sides,
    seconds_between,
    utc_day,
    well_formed_id,
)

# A vote reaching the collector more than this many seconds after it was cast is late.
LATE_AFTER_SECONDS = 3600
# Largest number of case-collision groups joined with a broadcast hint.
GROUP_BROADCAST_LIMIT = 100_000


def one_per_vote(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: one row per vote_id.

    Copies of a vote are identical rows, so distinct rows are distinct votes; a hash
    aggregate on the row does this without the sort that a keep-first deduplication needs.
    """
    return log.distinct()


def vote_log_quality(log: DataFrame) -> DataFrame:
    """One-row health summary: rows, distinct votes, copies, missing ids, odd sides, self-pairs, late, early."""
    delay = seconds_between("voted_at", "received_at")
    per_vote = log.groupBy("vote_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lid").isNull()).alias("null_lid"),
        F.count_if(F.col("rid").isNull()).alias("null_rid"),
        F.count_if(~F.coalesce(F.col("voted").isin("left", "right"), F.lit(False))).alias("odd_side"),
        F.count_if(F.coalesce(F.col("lid") == F.col("rid"), F.lit(False))).alias("self_pairs"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late"),
        F.count_if(F.col("received_at") < F.col("voted_at")).alias("early"),
    )
    total = per_vote.agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_votes"),
        *[F.sum(c).alias(c) for c in ("null_lid", "null_rid", "odd_side", "self_pairs", "late", "early")],
    )
    zero = F.lit(0).cast("long")
    return total.select(
        F.coalesce("rows", zero).alias("rows"),
        "distinct_votes",
        (F.coalesce("rows", zero) - F.col("distinct_votes")).alias("extra_copies"),
        *[F.coalesce(c, zero).alias(c) for c in ("null_lid", "null_rid", "odd_side", "self_pairs", "late", "early")],
    )


def late_votes_by_day(log: DataFrame) -> DataFrame:
    """(day, votes, late, max_delay_seconds) per UTC day of voted_at, one row per vote_id."""
    votes = one_per_vote(log.select("vote_id", "voted_at", "received_at"))
    delay = seconds_between("voted_at", "received_at")
    return votes.groupBy(utc_day("voted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def case_collision_ids(votes: DataFrame) -> DataFrame:
    """(folded, ids, votes): groups of distinct ids equal after ASCII lower-casing, with rows touching them."""
    ids = item_sides(votes).where(F.col("item").isNotNull()).select("item").distinct()
    groups = (
        ids.groupBy(fold_ascii_case("item").alias("folded"))
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("item")).alias("ids"))
        .where(F.col("n") >= 2)
        .select("folded", "ids")
    )
    # Each row counts once per folded value it touches. Colliding groups are few: when their
    # count allows, rows are narrowed to them through a broadcast before counting; otherwise
    # rows are counted per folded value first, so a heavily shown id reaches the join as one row.
    row_keys = votes.select(
        F.explode(
            F.array_distinct(F.array_compact(F.array(fold_ascii_case("lid"), fold_ascii_case("rid"))))
        ).alias("folded")
    )
    keys = groups.select("folded")
    if keys.count() <= GROUP_BROADCAST_LIMIT:
        touched = row_keys.join(F.broadcast(keys), "folded", "left_semi").groupBy("folded").agg(
            F.count(F.lit(1)).alias("votes")
        )
    else:
        touched = row_keys.groupBy("folded").agg(F.count(F.lit(1)).alias("votes")).join(keys, "folded", "left_semi")
    return groups.join(touched, "folded", "left").select(
        "folded", "ids", F.coalesce("votes", F.lit(0).cast("long")).alias("votes")
    )


def malformed_ids(votes: DataFrame) -> DataFrame:
    """(id, as_left, as_right) for non-NULL id values that are not well-formed item ids."""
    sides = item_sides(votes).where(F.col("item").isNotNull() & ~well_formed_id("item"))
    return sides.groupBy(F.col("item").alias("id")).agg(
        F.count_if(F.col("is_left")).alias("as_left"),
        F.count_if(~F.col("is_left")).alias("as_right"),
    )


def self_pair_votes(log: DataFrame) -> DataFrame:
    """(item, voted, votes, distinct_votes) for votes comparing an item with itself."""
    selfs = log.where(F.col("lid").isNotNull() & (F.col("lid") == F.col("rid")))
    return selfs.groupBy(F.col("lid").alias("item"), "voted").agg(
        F.count(F.lit(1)).alias("votes"), F.countDistinct("vote_id").alias("distinct_votes")
    )


def validate_vote_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, problem) for every line that is not a clean three-field vote."""
    return lines.select("file_name", "line_no", line_problem("value").alias("problem")).where(
        F.col("problem").isNotNull()
    )


def compare_ingest_paths(lines: DataFrame) -> DataFrame:
    """Lines where the strict and lenient parses disagree, or where the strict parse fails."""
    text = strip_cr("value")
    pieces = split_fields(text)
    parsed = lines.select(
        "file_name",
        "line_no",
        (strict_piece_count(text) < 3).alias("strict_fails"),
        *[field_at(pieces, i).alias(f"raw{i}") for i in range(3)],
        *[lenient_field(pieces, i).alias(n) for i, n in enumerate(("lenient_lid", "lenient_rid", "lenient_voted"))],
    )
    strict = [
        F.when(~F.col("strict_fails"), F.col(f"raw{i}")).alias(n)
        for i, n in enumerate(("strict_lid", "strict_rid", "strict_voted"))
    ]
    differs = F.col("strict_fails")
    for i, n in enumerate(("lenient_lid", "lenient_rid", "lenient_voted")):
        differs = differs | ~F.col(f"raw{i}").eqNullSafe(F.col(n))
    return parsed.where(differs).select(
        "file_name", "line_no", "strict_fails", *strict, "lenient_lid", "lenient_rid", "lenient_voted"
    )


def lines_per_file(lines: DataFrame) -> DataFrame:
    """(file_name, lines): physical lines per landed file."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def file_load_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per manifest file: line count, hours between the end of its vote day and landing, out-of-order flag.

    A file is out of order when a file for a later vote day landed strictly earlier. The
    earliest landing per vote day is carried backwards with a window over vote days,
    whose number the calendar bounds.
    """
    counts = lines_per_file(lines)
    first_landing = files.groupBy("vote_date").agg(F.min("landed_at").alias("first_landed"))
    later = Window.orderBy(F.col("vote_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earliest_later = first_landing.select("vote_date", F.min("first_landed").over(later).alias("later_min"))
    day_end_micros = (F.unix_date("vote_date").cast("long") + 1) * F.lit(86_400_000_000)
    audited = files.join(counts, "file_name", "left").join(earliest_later, "vote_date", "left")
    return audited.select(
        "file_name",
        "vote_date",
        "landed_at",
        F.coalesce("lines", F.lit(0).cast("long")).alias("lines"),
        ((F.unix_micros("landed_at") - day_end_micros) / F.lit(3_600_000_000.0)).alias("hours_after_day"),
        F.coalesce(F.col("later_min") < F.col("landed_at"), F.lit(False)).alias("out_of_order"),
    )


def votes_by_collector_day(files: DataFrame, lines: DataFrame) -> DataFrame:
    """(collector, vote_date, files, empty_files, lines, last_landed_at) from the manifest and the lines."""
    counts = lines_per_file(lines)
    per_file = files.join(counts, "file_name", "left").select(
        "collector", "vote_date", "landed_at", F.coalesce("lines", F.lit(0).cast("long")).alias("lines")
    )
    return per_file.groupBy("collector", "vote_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("lines") == 0).alias("empty_files"),
        F.sum("lines").alias("lines"),
        F.max("landed_at").alias("last_landed_at"),
    )

