"""Column selection shared by the corpus operators."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F


#: Tasks that read fewer bytes have no memory worth handing back.
LITTLE = 1 << 16


def words_pattern() -> str:
    """A word is a longest run of characters other than space, tab, line feed, VT, FF and CR."""
    return r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a row number that is the same each time the same table is read.

    It tells repeated rows apart. In Parquet files it is a 64-bit hash of the row's file and
    place there, which doesn't depend on how the files are split or how many executors there
    are. Other frames, such as local ones, are numbered as they are dealt out to tasks; they
    must not come from a shuffle.
    """
    try:
        return docs.withColumn(name, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id())


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are in the column ``row`` of ``dropped``, a written table.

    The texts are only shuffled if the numbers are too many to be sent to every task.
    """
    row = unused_name(docs, "row")
    return numbered(docs, row).join(dropped.select(F.col("row").alias(row)), row, "left_anti").select(*docs.columns)


def freeing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function of a task's batches, handing the memory it used back to the system at its end.

    Spark keeps Python workers for later stages, beside the memory that those need themselves.
    Tasks that read next to nothing leave that out, as it would take longer than their work.
    """

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        read = 0

        def counted() -> Iterator:
            nonlocal read
            for batch in batches:
                read += batch.nbytes
                yield batch

        yield from task(counted())
        if read < LITTLE:
            return
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run
