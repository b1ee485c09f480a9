"""Session views and delimited-text catalog tables for votes.

The catalog table is a ``USING csv`` data-source table, which works with or without
Hive support in the session. Every value is quoted on write, so a value that starts
with a byte-order mark or holds a quote survives the round trip, and ``\\N`` stands for
NULL. Loading parses lines leniently with Spark and overwrites the table's contents,
so reloading the same files never adds rows.

A table that may hold line breaks within values has to be read file by file. A splittable
table holds none, so several tasks share a large file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.sources.text import read_vote_text

# Storage options of the delimited vote table: comma-separated, every value quoted,
# quotes doubled inside values, \N for NULL, lines ending in \n, blanks kept.
TABLE_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
}


def temp_view_sql(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as session view ``name`` and run ``query`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(query)


def _quote_ident(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_delimited_table(spark: SparkSession, table: str, names=("lid", "rid", "voted"),
                           sep: str = ",", location: str | None = None, splittable: bool = False) -> None:
    """Create a delimited-text table of nullable string columns unless it exists already.

    Large files of a ``splittable`` table are read by several tasks; its values can't hold line breaks.
    """
    options = dict(TABLE_OPTIONS, sep=sep, multiLine=str(not splittable).lower())
    cols = ", ".join(f"{_quote_ident(n)} STRING" for n in names)
    opts = ", ".join(f"{_sql_string(k)} {_sql_string(v)}" for k, v in options.items())
    where = f" LOCATION {_sql_string(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote_ident(table)} ({cols}) USING csv OPTIONS ({opts}){where}")


def is_splittable(spark: SparkSession, table: str) -> bool:
    """Whether the table was created as a splittable one."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_ident(table)}").where("col_name = 'Storage Properties'")
    return any("multiLine=false" in row.data_type for row in described.collect())


def load_overwrite(rows: DataFrame, table: str) -> None:
    """Replace the table's contents with ``rows`` (string columns in the table's order).

    For a splittable table, the values are first searched for line breaks; if there are any, the
    load is refused and the table keeps its rows.
    """
    if is_splittable(rows.sparkSession, table):
        broken = F.exists(F.array(*rows.columns), lambda value: F.coalesce(value.contains("\n"), F.lit(False)))
        if rows.where(broken).limit(1).count():
            raise ValueError("a value holds a line break, which a splittable table can't store")
    rows.write.insertInto(table, overwrite=True)


def load_files_overwrite(spark: SparkSession, path: str, table: str) -> None:
    """Replace the table's contents with the lines of the files under ``path``, parsed leniently.

    The files stay where they are; loading the same files again leaves the same rows. Parts of a
    line hold no line breaks, so any table can store them.
    """
    read_vote_text(spark, path, "lenient").write.insertInto(table, overwrite=True)


def scan_delimited_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the catalog table back."""
    return spark.table(table)
