"""Thin relational building blocks the reports are made of.

Each is one DataFrame call, named for what it does, so that callers compose reports
from them and Catalyst sees one declarative plan: filters push into the scan,
``distinct`` becomes a two-phase aggregate and ``orderBy().limit()`` becomes a
top-k (``TakeOrderedAndProject``) without a full sort.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_all(df: DataFrame) -> DataFrame:
    """All columns in schema order."""
    return df.select("*")


def project_columns(df: DataFrame, *cols: str, **aliases: str) -> DataFrame:
    """Keep ``cols`` and add ``alias=source`` columns; a later sort may use an alias."""
    return df.select(*cols, *[F.col(src).alias(name) for name, src in aliases.items()])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Case-sensitive equality with a literal; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_all_of(df: DataFrame, *predicates: Column) -> DataFrame:
    """AND of predicates; no predicate keeps every row."""
    if not predicates:
        return df
    return df.where(reduce(operator.and_, predicates))


def filter_any_of(df: DataFrame, *predicates: Column) -> DataFrame:
    """OR of predicates; no predicate keeps no row."""
    if not predicates:
        return df.where(F.lit(False))
    return df.where(reduce(operator.or_, predicates))


def filter_in_list(df: DataFrame, col: str, values) -> DataFrame:
    """Membership in a list of literals (an ``InSet`` lookup for long lists). NULLs in the list match nothing."""
    values = [v for v in values if v is not None]
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(values))


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows; 0 for empty input."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows per key; NULL is a group of its own. Partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct tuples of ``cols`` (all columns when none are given)."""
    return (df.select(*cols) if cols else df).distinct()


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    """Global sort on one column, descending, NULLs last."""
    return df.orderBy(F.col(col).desc_nulls_last())


def sort_multi_key(df: DataFrame, *order: Column) -> DataFrame:
    """Global sort on several keys, no limit (a range-partitioned sort)."""
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; stops reading early."""
    return df.limit(n)


def top_k(df: DataFrame, order, k: int = 10) -> DataFrame:
    """First ``k`` rows of an ordering; ties do not extend the result."""
    order = [order] if isinstance(order, (str, Column)) else list(order)
    return df.orderBy(*order).limit(k)
