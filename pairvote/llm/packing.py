"""Packing documents into training sequences without padding and without mixing documents.

Each document's token ids, closed by an end id, are cut into pieces whose lengths are the
powers of two that add up to its length. A piece is a sequence of its own: training takes
its batches from one length at a time, so nothing is padded and no sequence crosses a
document.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from pairvote.llm.tables import freeing, text_or_empty
from pairvote.llm.tokens import encoder, packed, read_tokenizer, tokenizer_file

PIECES_PER_BATCH = 20_000
BYTES_PER_BATCH = 16 << 20


def piece_lengths(total: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document, largest first: ``longest`` as often as it fits, then binary parts."""
    full, rest = divmod(total, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer: str | None = None, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per sequence: (doc_id, start, length, tokens, doc_tokens, sequence_id, offset).

    ``tokens`` holds the sequence's ids as little-endian unsigned 32-bit numbers, ``start``
    counts the document's ids before it, ``doc_tokens`` counts all of them, the end id
    included. A null or empty text gives one sequence that holds the end id alone. Rows are
    packed one by one, so repeated rows and null ids stay, each with sequences of its own;
    an empty table gives none. Columns other than ``doc_id`` and ``text`` are ignored.

    ``longest`` must be a power of two. The work needs no shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer or tokenizer_file()))
    end = end_id.to_bytes(4, "little")
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("tokens", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
    ])

    def cut(batches):
        encode = encoder(content.value)
        for batch in batches:
            ids = batch.column(0)
            made, held, rows = [], 0, []
            for row, text in enumerate(batch.column(1)):
                tokens = packed(encode(text.as_py())) + end
                total, start = len(tokens) // 4, 0
                for length in piece_lengths(total, longest):
                    made.append((start, length, tokens[4 * start : 4 * (start + length)], total))
                    rows.append(row)
                    start += length
                    held += 4 * length
                    if len(made) >= PIECES_PER_BATCH or held >= BYTES_PER_BATCH:
                        yield as_batch(ids, rows, made)
                        made, held, rows = [], 0, []
            if made:
                yield as_batch(ids, rows, made)

    def as_batch(ids, rows, made):
        start, length, tokens, total = zip(*made)
        columns = [ids.take(pa.array(rows)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary()), pa.array(total, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    sequences = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(freeing(cut), schema)
    return sequences.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new folder with one subfolder per length, to draw even batches from."""
    sequences.write.partitionBy("length").parquet(path)
