"""Labelled report lines, as the classic vote reports print them.

``format_string`` prints NULL as ``null`` and inserts values verbatim, which is what
string concatenation on the JVM does; ``concat`` would turn the whole line NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line templates of the seven classic displays.
TOTAL_TEMPLATE = "The total records in votes table: %s"
SIDE_COUNT_TEMPLATE = "Voted: %s       Count:%s"
LEFT_COUNT_TEMPLATE = "lid: %s       Count:%s"
RIGHT_COUNT_TEMPLATE = "rid: %s       Count:%s"
OUTCOME_TEMPLATE = "lid:%s    rid: %s       voted:%s"


def format_rows(df: DataFrame, template: str, *cols: str, name: str = "line") -> DataFrame:
    """One ``line`` per row: ``template`` filled with ``cols`` (``%s`` placeholders)."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias(name))


def format_column(template: str, *cols: str):
    """The same formatting as a column expression, for callers keeping other columns."""
    return F.format_string(template, *[F.col(c) for c in cols])
