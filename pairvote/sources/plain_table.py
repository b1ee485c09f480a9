"""Catalog tables stored as plain delimited text, for tools that only split lines on the separator.

A table ``votes`` is a text table ``votes_lines``, whose files hold one unquoted line per row, and
a view ``votes`` that splits the lines into columns. Both work with or without Hive support.
Large files are read in splits. Spark's own CSV tables put quote characters around some values
even where quoting is turned off, and read empty values as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairvote.sources.text import BOM

NULL_TEXT = "\\N"


def _name(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lines_table(table: str) -> str:
    """Name of the text table behind a plain table."""
    return f"{table}_lines"


def create_plain_table(spark: SparkSession, table: str, names=("lid", "rid", "voted"), sep: str = ",", location: str | None = None) -> None:
    """Create a plain table of nullable string columns unless it exists already; an existing one keeps its rows."""
    where = f" LOCATION {_string(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_name(lines_table(table))} (line STRING) USING text OPTIONS (lineSep {_string(chr(10))}){where}")
    pieces = f"split(line, {_string(chr(92) + 'Q' + sep + chr(92) + 'E')}, -1)"
    columns = ", ".join(f"nullif(get({pieces}, {place}), {_string(NULL_TEXT)}) AS {_name(name)}" for place, name in enumerate(names))
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_name(table)} AS SELECT {columns} FROM {_name(lines_table(table))}")


def plain_line(columns: list[str], sep: str = ",") -> Column:
    """The values of a row joined by ``sep``, NULL as ``\\N``; the job fails on a value that would change the columns or rows."""
    broken = F.exists(F.array(*columns), lambda value: F.coalesce(value.contains(sep) | value.contains("\n"), F.lit(False)))
    line = F.concat_ws(sep, *(F.coalesce(F.col(name), F.lit(NULL_TEXT)) for name in columns))
    return F.when(broken, F.raise_error(F.lit("a value holds the separator or a line break"))).otherwise(line)


def load_plain_overwrite(rows: DataFrame, table: str, sep: str = ",") -> None:
    """Replace the contents of a plain table with ``rows`` (string columns in the table's order).

    A value that is exactly ``\\N`` reads back as NULL. Line readers drop a byte-order mark at the
    start of a file, so lines that begin with one are written after the others of their file; only
    a file of nothing but such lines loses one.
    """
    lines = rows.select(plain_line(rows.columns, sep).alias("line"))
    lines.sortWithinPartitions(F.startswith("line", F.lit(BOM))).write.insertInto(lines_table(table), overwrite=True)


def stored_lines(spark: SparkSession, table: str) -> DataFrame:
    """(line): the raw lines of the files that store a plain table."""
    return spark.table(lines_table(table))
