"""The relational building blocks run on their own over the vote tables, each of (session, folder).

These jobs exercise one operator each (projection, filter, count, distinct, sort, limit,
split, format, view, catalog table), with ids taken from the editors' pick lists
rather than typed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.functions import format as fmt
from pairvote.functions import parsing as P
from pairvote.operators import relational as rel
from pairvote.plans.reports import pick_list_item
from pairvote.session import unique_name, work_dir
from pairvote.sources import catalog, sinks, text
from pairvote.sources import tables as T

# The pick-list entry whose item the filter examples look for, and the list whose
# right-side ids the membership example uses.
FILTER_PICK = ("weekly_showdown", "left", 1)
IN_LIST = ("weekly_showdown", "right")


def _votes(spark, folder):
    return T.votes(spark, folder)


def _item(spark, folder):
    return pick_list_item(T.pick_lists(spark, folder), *FILTER_PICK)


def list_ids(lists: DataFrame, list_name: str, side: str) -> list[str]:
    """The non-NULL ids of one side of one pick list (a list is a handful of hand-typed entries)."""
    rows = (
        lists.where((F.col("list_name") == list_name) & (F.col("side") == side) & F.col("item_id").isNotNull())
        .select("item_id")
        .distinct()
        .collect()
    )
    return sorted(r.item_id for r in rows)


def select_all(spark: SparkSession, folder: str) -> DataFrame:
    return rel.select_all(_votes(spark, folder))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return rel.project_columns(_votes(spark, folder), "lid", side="voted")


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return rel.filter_equals(_votes(spark, folder), "lid", _item(spark, folder))


def filter_all_of(spark: SparkSession, folder: str) -> DataFrame:
    item = _item(spark, folder)
    return rel.filter_all_of(_votes(spark, folder), F.col("lid") == F.lit(item), F.col("voted") == "left")


def filter_any_of(spark: SparkSession, folder: str) -> DataFrame:
    item = _item(spark, folder)
    return rel.filter_any_of(_votes(spark, folder), F.col("lid") == F.lit(item), F.col("rid") == F.lit(item))


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    ids = list_ids(T.pick_lists(spark, folder), *IN_LIST)
    return rel.filter_in_list(_votes(spark, folder), "rid", ids)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rel.count_rows(_votes(spark, folder))


def count_by(spark: SparkSession, folder: str) -> DataFrame:
    return rel.count_by(_votes(spark, folder), "lid", "voted")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rel.distinct_rows(_votes(spark, folder))


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    return rel.sort_desc(rel.distinct_rows(_votes(spark, folder), "rid"), "rid")


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    pairs = rel.distinct_rows(_votes(spark, folder), "lid", "rid")
    return rel.sort_multi_key(pairs, F.col("lid").desc_nulls_last(), F.col("rid").desc_nulls_last())


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rel.count_rows(rel.limit_rows(_votes(spark, folder), 10))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    order = [F.col("lid").desc_nulls_last(), F.col("rid").desc_nulls_last(), F.col("voted").asc_nulls_first()]
    return rel.top_k(_votes(spark, folder), order, 10)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    ordered = _votes(spark, folder).orderBy(
        F.col("lid").asc_nulls_first(), F.col("rid").asc_nulls_first(), F.col("voted").asc_nulls_first()
    )
    return sinks.preview_rows(ordered, 20)


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    lines = T.vote_lines(spark, folder)
    line = P.strip_cr("value")
    return lines.where(P.strict_piece_count(line) > 0).select(F.explode(P.split_fields_strict(line)).alias("field"))


def field_at(spark: SparkSession, folder: str) -> DataFrame:
    lines = T.vote_lines(spark, folder)
    return lines.select(P.field_at(P.split_fields(P.strip_cr("value")), 1).alias("field"))


def format_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fmt.format_rows(_votes(spark, folder), fmt.OUTCOME_TEMPLATE, "lid", "rid", "voted")


def apply_string_schema(spark: SparkSession, folder: str) -> DataFrame:
    lines = T.vote_lines(spark, folder).select("line_no", "file_name", "value")
    return text.apply_string_schema(lines, "lid,rid,voted")


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    view = unique_name("votes_view")
    return catalog.temp_view_sql(
        spark, _votes(spark, folder), view, f"SELECT rid, count(*) AS count FROM {view} GROUP BY rid"
    )


def _fresh_table(spark: SparkSession) -> str:
    table = unique_name("votes")
    catalog.create_delimited_table(spark, table, ("lid", "rid", "voted"), ",", work_dir(spark, "vote-table"))
    return table


def create_delimited_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a table that was created, loaded with the votes and then created again, which changes nothing."""
    table = _fresh_table(spark)
    catalog.load_overwrite(_votes(spark, folder), table)
    catalog.create_delimited_table(spark, table)
    return rel.count_rows(catalog.scan_delimited_table(spark, table))


def load_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    table = _fresh_table(spark)
    catalog.load_overwrite(_votes(spark, folder), table)
    catalog.load_overwrite(_votes(spark, folder), table)
    return rel.count_by(catalog.scan_delimited_table(spark, table), "lid", "rid", "voted")


def scan_delimited_table(spark: SparkSession, folder: str) -> DataFrame:
    table = _fresh_table(spark)
    catalog.load_overwrite(_votes(spark, folder), table)
    return catalog.scan_delimited_table(spark, table)


# Reference SQL (DuckDB dialect); ids come from the pick lists as in the jobs above.

_PICK = "(SELECT item_id FROM pick_lists WHERE list_name = 'weekly_showdown' AND side = 'left' AND position = 1)"
_LINE = "CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END"

SELECT_ALL_SQL = "SELECT lid, rid, voted FROM pair_votes"
PROJECT_COLUMNS_SQL = "SELECT lid, voted AS side FROM pair_votes"
FILTER_EQUALS_SQL = f"SELECT lid, rid, voted FROM pair_votes WHERE lid = {_PICK}"
FILTER_ALL_OF_SQL = f"SELECT lid, rid, voted FROM pair_votes WHERE lid = {_PICK} AND voted = 'left'"
FILTER_ANY_OF_SQL = f"SELECT lid, rid, voted FROM pair_votes WHERE lid = {_PICK} OR rid = {_PICK}"
FILTER_IN_LIST_SQL = """
SELECT lid, rid, voted FROM pair_votes
WHERE rid IN (SELECT item_id FROM pick_lists WHERE list_name = 'weekly_showdown' AND side = 'right')
"""
COUNT_ROWS_SQL = "SELECT count(*) AS count FROM pair_votes"
COUNT_BY_SQL = "SELECT lid, voted, count(*) AS count FROM pair_votes GROUP BY lid, voted"
DISTINCT_ROWS_SQL = "SELECT DISTINCT lid, rid, voted FROM pair_votes"
SORT_DESC_SQL = "SELECT DISTINCT rid FROM pair_votes ORDER BY rid DESC NULLS LAST"
SORT_MULTI_KEY_SQL = "SELECT DISTINCT lid, rid FROM pair_votes ORDER BY lid DESC NULLS LAST, rid DESC NULLS LAST"
LIMIT_ROWS_SQL = "SELECT count(*) AS count FROM (SELECT * FROM pair_votes LIMIT 10) AS t"
TOP_K_SQL = """
SELECT lid, rid, voted FROM pair_votes ORDER BY lid DESC NULLS LAST, rid DESC NULLS LAST, voted ASC NULLS FIRST LIMIT 10
"""
PREVIEW_ROWS_SQL = """
SELECT lid, rid, voted FROM pair_votes ORDER BY lid ASC NULLS FIRST, rid ASC NULLS FIRST, voted ASC NULLS FIRST LIMIT 20
"""
SPLIT_FIELDS_SQL = f"""
SELECT unnest(string_split(rtrim({_LINE}, ','), ',')) AS field FROM vote_lines
WHERE rtrim({_LINE}, ',') <> '' OR {_LINE} = ''
"""
FIELD_AT_SQL = f"SELECT string_split({_LINE}, ',')[2] AS field FROM vote_lines"
FORMAT_ROWS_SQL = """
SELECT 'lid:' || coalesce(lid, 'null') || '    rid: ' || coalesce(rid, 'null') || '       voted:' || coalesce(voted, 'null')
  AS line
FROM pair_votes
"""
APPLY_STRING_SCHEMA_SQL = "SELECT CAST(line_no AS VARCHAR) AS lid, file_name AS rid, value AS voted FROM vote_lines"
TEMP_VIEW_SQL_SQL = "SELECT rid, count(*) AS count FROM pair_votes GROUP BY rid"
CREATE_DELIMITED_TABLE_SQL = "SELECT count(*) AS count FROM pair_votes"
LOAD_OVERWRITE_SQL = "SELECT lid, rid, voted, count(*) AS count FROM pair_votes GROUP BY lid, rid, voted"
SCAN_DELIMITED_TABLE_SQL = "SELECT lid, rid, voted FROM pair_votes"
