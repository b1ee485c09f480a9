"""Writing results out: labelled text lines and bounded previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairvote.functions.format import format_column


def number_rows(df: DataFrame, order, name: str = "seq") -> DataFrame:
    """Add a 1-based position in ``order``.

    Meant for reports, whose size a limit or the id lists bound: the numbering window
    has no partition key and runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def report_lines(df: DataFrame, template: str, cols, order) -> DataFrame:
    """(seq, line): each row of a report formatted with ``template``, numbered in ``order``."""
    lines = df.select("*", format_column(template, *cols).alias("line"))
    return number_rows(lines, order).select("seq", "line")


def write_report_lines(lines: DataFrame, path: str, order_by: str = "seq") -> None:
    """Write the ``line`` column as a text folder, one line per row, in ``order_by`` order."""
    lines.orderBy(order_by).select("line").write.mode("errorifexists").text(path)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """The bounded head of a result, for display with ``show``."""
    return df.limit(n)
