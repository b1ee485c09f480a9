"""Groups of near duplicates: an exact Jaccard join over word n-grams with grouped prefixes.

A text is the set of its word n-grams (shingles), rare ones first. Two sets that are similar
enough must share a shingle among the first few, their prefixes. So only texts that meet in a
prefix are compared:

1. A counting sketch over all texts tells roughly how common each shingle is. It has a fixed
   size, which lets every task hold it; it only sets the order, so its errors cost time, never links.
2. Texts with the same prefix and set size form one group, which is joined as one.
3. Groups that share a prefix shingle and fit in size are paired, each with its nearest
   neighbours in size, and so are the members of a group. Outlines of the sets, a bit or two per
   shingle, rule out most pairs that are too different; the others are verified on whole sets.
4. Where more texts meet in a shingle than were paired, and they are not all connected yet, all
   pairs are made if the texts are few. This keeps shingles that a few unrelated texts share by
   chance from tying large parts of the table together.
5. Where many texts meet, their outlines are compared, in squares of a bounded number of texts.
   Texts that may be similar are then compared in full, again in squares. A square gives back only
   links that join components, so no link is lost and no table ever holds all pairs.
"""

from __future__ import annotations

import functools
import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from pairvote.llm.tables import freeing, numbered, text_or_empty, without_rows
from pairvote.operators.graph import connected_components
from pairvote.session import materialize

#: The sketch counts shingles in 2**SKETCH_BITS cells and travels in pieces of 2**PIECE_BITS.
SKETCH_BITS, PIECE_BITS = 22, 16

#: Each group or text is paired with so many neighbours in a block before components are formed.
NEIGHBOURS = 3

#: Open blocks of up to so many texts are compared pair by pair.
FEW = 32

#: Texts on one side of a square that is compared in one task.
SQUARE = 200

#: Outlines on one side of a square; they are much smaller than whole sets.
OUTLINE_SQUARE = 2000

#: Columns of the table of texts and shingles that a square works on at a time.
COLUMNS = 1 << 14

#: Up to so many row numbers are sent to every task, to pick texts without shuffling all of them.
SENT_ROWS = 2_000_000

#: Shingles that are counted at a time.
BATCH_SHINGLES = 1 << 22

LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the information of 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)


def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd number modulo 2**64, and their inverses."""
    inverse = pow(int(ODD), -1, 1 << 64)
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full((1 << bits) - 1, base, np.uint64)])) for base in (int(ODD), inverse))


#: The powers for texts of up to 64 KB are kept; longer texts are rare enough to make them anew.
KEPT_POWERS = functools.cache(lambda: powers(16))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words, or of all words if there are fewer."""
    data = np.frombuffer(text.encode().translate(LOWER), np.uint8)
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = KEPT_POWERS() if len(data) <= 1 << 16 else powers(len(data).bit_length())
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[: len(data)])])
    words = mixed((running[ends] - running[starts]) * down[starts])
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = joined * ODD + words[k : len(words) - width + 1 + k]
    return np.unique(mixed(joined))


def count_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """How common each cell of shingles is over all texts, on a logarithmic scale of one byte.

    Tasks count into pieces of the sketch, which are summed piece by piece; the driver gets
    the 2**SKETCH_BITS sums.
    """
    cells, piece = 1 << SKETCH_BITS, 1 << PIECE_BITS

    def count(batches):
        counts, waiting, held = np.zeros(cells, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(shingles(text.as_py(), width) >> np.uint64(64 - SKETCH_BITS))
                held += len(waiting[-1])
                if held >= BATCH_SHINGLES:
                    counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=cells)
                    waiting, held = [], 0
        if held:
            counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=cells)
        if counts.any():
            for k in range(cells // piece):
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([zlib.compress(counts[k * piece : (k + 1) * piece].astype("<u4").tobytes(), 1)], pa.binary())], names=["piece", "counts"])

    def total(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[k] = sums.get(k, 0) + np.frombuffer(zlib.decompress(counts), "<u4").astype(np.int64)
        for k, counts in sums.items():
            scale = np.minimum(255, 6 * np.log2(1 + counts)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([scale.tobytes()], pa.binary())], names=["piece", "counts"])

    schema = "piece int, counts binary"
    summed = texts.select("text").mapInArrow(freeing(count), schema).repartition("piece").mapInArrow(freeing(total), schema)
    sketch = np.zeros(cells, np.uint8)
    for row in summed.collect():
        sketch[row.piece * piece : (row.piece + 1) * piece] = np.frombuffer(row.counts, np.uint8)
    return sketch


def outline(found: np.ndarray) -> bytes:
    """For each remainder of the hashes by a power of two, whether an odd number of them has it.

    There are at least as many bits as hashes. Two sets differ in no fewer hashes than their
    outlines differ in bits.
    """
    bits = 1 << max(6, (len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def differing_bits(x: bytes, y: bytes) -> int:
    """In how many bits two outlines differ, the longer one folded to the length of the other."""
    x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


def text_prefixes(texts: DataFrame, sketch: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, row, n, whole, outline, prefix, start): set size, a hash of the whole set, its outline, the prefix of each text, and a hash of prefix and size."""
    common = texts.sparkSession.sparkContext.broadcast(sketch)
    schema = T.StructType([texts.schema["doc_id"], T.StructField("row", T.LongType()), T.StructField("n", T.LongType()), T.StructField("whole", T.LongType()), T.StructField("outline", T.BinaryType()), T.StructField("prefix", T.ArrayType(T.LongType()))])

    def run(batches):
        for batch in batches:
            sizes, wholes, outlines, prefixes, offsets = [], [], [], [], [0]
            for text in batch.column(2):
                found = shingles(text.as_py(), width)
                n = len(found)
                length = n - -(-percent * n // 100) + 1 if n else 0
                rank = (common.value[found >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                first = np.argpartition(rank, length - 1)[:length] if n else []
                sizes.append(n)
                wholes.append(int(mixed(found + ODD).sum(dtype=np.uint64).astype(np.int64)))
                outlines.append(outline(found))
                prefixes.append(np.sort(found[first]).astype(np.int64))
                offsets.append(offsets[-1] + length)
            if sizes:
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(prefixes), pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(wholes, pa.int64()), pa.array(outlines, pa.binary()), lists], names=schema.names)

    return texts.select("doc_id", "row", "text").mapInArrow(freeing(run), schema).withColumn("start", F.xxhash64("prefix", "n"))


def neighbours(blocks: DataFrame, percent: int) -> DataFrame:
    """(token, a, b): the pairs of near neighbours in each block, and the rows of blocks that hold more pairs.

    ``blocks`` has (token, n, id). A pair has its ids in ``a`` and ``b``. A row of an unfinished
    block has its id in ``a`` and null in ``b``, and may come twice. Blocks are read in order, a few rows at a time,
    so their size doesn't matter.
    """

    def run(batches):
        tail = None
        for batch in batches:
            token, n, ids = (column.to_numpy() for column in batch.columns)
            if tail is not None:
                token, n, ids = (np.concatenate(pair) for pair in zip(tail, (token, n, ids)))
            old = 0 if tail is None else len(tail[0])
            made = []
            for step in range(1, NEIGHBOURS + 2):
                same = np.flatnonzero(token[step:] == token[:-step]) + step
                same = same[(same >= old) & (100 * n[same - step] >= percent * n[same])]
                if step <= NEIGHBOURS:
                    made.append((token[same], ids[same - step], ids[same], np.ones(len(same), bool)))
                elif len(same):
                    rows = np.unique(np.concatenate([same - k for k in range(step + 1)]))
                    made.append((token[rows], ids[rows], ids[rows], np.zeros(len(rows), bool)))
            tail = tuple(values[-(NEIGHBOURS + 1) :] for values in (token, n, ids))
            token, a, b, paired = (np.concatenate(parts) for parts in zip(*made))
            yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(a), pa.array(b, mask=~paired)], names=["token", "a", "b"])

    ordered = blocks.select("token", "n", "id").repartition("token").sortWithinPartitions("token", "n", "id")
    return ordered.mapInArrow(freeing(run), "token long, a long, b long")


def shingle_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(row, items): the whole sets of the texts whose row numbers are in ``wanted``, as 64-bit numbers."""

    def sets(batches):
        for batch in batches:
            found = [shingles(text.as_py(), width).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["row", "items"])

    if wanted.count() > SENT_ROWS:
        wanted = materialize(wanted.distinct(), "wanted-texts")
    if wanted.count() <= SENT_ROWS:
        wanted = F.broadcast(wanted)
    return materialize(texts.join(wanted, "row", "left_semi").select("row", "text").mapInArrow(freeing(sets), "row long, items binary"), "shingle-sets")


def possible_pairs(known: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of row numbers that may be similar enough by their sizes and outlines; no similar pair is lost."""

    def compare(batches):
        for batch in batches:
            a, b, sizes, *outlines = batch.columns
            differ = np.array([differing_bits(x.as_py(), y.as_py()) for x, y in zip(*outlines)], np.int64)
            sizes = sizes.to_numpy()
            shared = (sizes - differ) // 2
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(100 * shared >= percent * (sizes - shared)))

    of = lambda name: known.select(F.col("row").alias(name), F.col("n").alias(f"n_{name}"), F.col("outline").alias(f"outline_{name}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "outline_a", "outline_b")
    return both.mapInArrow(freeing(compare), "a long, b long")


def verify_pairs(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of row numbers whose whole sets are similar enough, as (u, v)."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["u", "v"]).filter(pa.array(keep, pa.bool_()))

    items = shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("row")), width)
    of = lambda name: items.select(F.col("row").alias(name), F.col("items").alias(f"items_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "items_a", "items_b").mapInArrow(freeing(compare), "u long, v long")


def joining_links(square: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between texts of different components in one square, as few as join what can be joined."""
    sets = [np.frombuffer(items, np.uint64) for items in square["items"]]
    sizes = np.array([len(items) for items in sets])
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(counts > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = counts[places] > 1
    owner, column = owner[common], column[places[common]]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((counts > 1).sum()), COLUMNS):
        part = (column >= start) & (column < start + COLUMNS)
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[part], column[part] - start] = 1
        shared += table @ table.T
    label = square["label"].to_numpy()
    linked = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) & (label[:, None] < label[None, :])
    top = {name: name for name in label.tolist()}

    def root(name):
        while top[name] != name:
            top[name] = name = top[top[name]]
        return name

    found = []
    rows = square["row"].to_numpy()
    for i, j in zip(*np.nonzero(linked)):
        low, high = root(label[i]), root(label[j])
        if low != high:
            top[high] = low
            found.append((rows[i], rows[j]))
    return pd.DataFrame(found, columns=["u", "v"], dtype="int64")


def unconnected_pairs(seats: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of texts with different labels in the same block (token, id, n, label) that fit in size."""
    of = lambda name: seats.select("token", F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("label").alias(f"label_{name}"))
    fitting = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return of("a").join(of("b"), "token").where(F.col("label_a") < F.col("label_b")).where(fitting).select("a", "b").distinct()


def in_squares(texts: DataFrame, keys: list[str], side: int) -> DataFrame:
    """The rows of ``texts`` (row, label, ...) with the squares (i, j) in which each meets all others with the same ``keys``.

    A square has about ``side`` texts on a side. Keys with texts of a single label are left out.
    """
    sides = texts.groupBy(*keys).agg(F.ceil(F.count("*") / side).alias("sides"), F.min("label").alias("low"), F.max("label").alias("high"))
    placed = texts.join(sides.where("low <> high").drop("low", "high"), keys).withColumn("side", F.pmod(F.xxhash64("row"), "sides"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)))
    return placed.withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}).drop("sides", "side", "other")


def possible_links(square: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Pairs of texts with different labels that may be similar by their outlines, as few as connect all that such pairs connect."""
    rows, labels, sizes = (square[name].to_numpy() for name in ("row", "label", "n"))
    width = min(map(len, square["outline"]))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8), axis=0) for x in square["outline"]])
    group = np.arange(len(rows))
    found = []
    for i in range(len(rows) - 1):
        rest = np.flatnonzero((group[i + 1 :] != group[i]) & (labels[i + 1 :] != labels[i])) + i + 1
        total = sizes[rest] + sizes[i]
        shared = (total - np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)) // 2
        rest = rest[100 * shared >= percent * (total - shared)]
        if len(rest):
            joined, first = np.unique(group[rest], return_index=True)
            found += [(rows[i], rows[k]) for k in rest[first]]
            group[np.isin(group, joined)] = group[i]
    return pd.DataFrame(found, columns=["u", "v"], dtype="int64")


def possible_clusters(known: DataFrame, seats: DataFrame, percent: int) -> DataFrame:
    """(node, component): the texts that meet in open blocks (token, id, label), grouped so that similar ones with different labels are together."""
    lowest = seats.groupBy("token").agg(F.min("id").alias("v"))
    meeting = seats.join(lowest, "token").select(F.col("id").alias("u"), "v").distinct()
    clusters = materialize(connected_components(meeting), "open-clusters")
    # The sizes of similar sets differ by less than one step, so they are in the same band or in adjoining ones.
    band = F.floor(F.log("n") / F.lit(math.log(100 / percent) + 0.001))
    labels = seats.select(F.col("id").alias("row"), "label").distinct()
    banded = clusters.withColumnRenamed("node", "row").join(labels, "row").join(known.select("row", "n"), "row").withColumn("band", F.explode(F.array(band, band + 1)))
    squares = in_squares(banded, ["component", "band"], OUTLINE_SQUARE).join(known.select("row", "outline"), "row")
    possible = squares.groupBy("component", "band", "i", "j").applyInPandas(lambda square: possible_links(square, percent), "u long, v long")
    return materialize(connected_components(materialize(possible.distinct(), "possible-links")), "possible-clusters")


def compare_in_squares(texts: DataFrame, known: DataFrame, seats: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (u, v) that join components among the texts that meet in open blocks (token, id, label)."""
    clusters = possible_clusters(known, seats, percent)
    labelled = clusters.withColumnRenamed("node", "row").join(seats.select(F.col("id").alias("row"), "label").distinct(), "row")
    items = shingle_sets(texts, clusters.select(F.col("node").alias("row")), width)
    squares = in_squares(labelled, ["component"], SQUARE).join(items, "row")
    return squares.groupBy("component", "i", "j").applyInPandas(lambda square: joining_links(square, percent), "u long, v long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, row, n_shingles, component_id, group): each document's group of near duplicates.

    Words are runs of characters other than white space, with A-Z in lower case. Two documents
    are linked when their sets of ``width``-word shingles overlap by ``percent`` of their union;
    a text of fewer words is one shingle. ``component_id`` is the smallest doc_id that links
    lead to, its own included. Null, empty and wordless texts have no shingles and are linked
    with nothing, not even each other. Repeated rows are linked like any equal texts; null ids
    count as larger than all others. ``row`` is the row's number by
    :func:`pairvote.llm.tables.numbered`, and ``group`` is the number of one row of the group.
    Other columns are ignored.
    """
    texts = numbered(docs.select("doc_id", text_or_empty().alias("text")), "row")
    known = materialize(text_prefixes(texts, count_shingles(texts, width), width, percent), "text-prefixes")

    # One row for all texts with equal sets, then one group for all of those with the same prefix and size.
    # Equal sets have equal prefixes, so ``start`` is the same for all of them.
    equal = known.where("n > 0").groupBy("n", "whole").agg(F.min("row").alias("id"), F.min("start").alias("start"))
    equal = materialize(equal, "equal-sets")
    groups = equal.groupBy("start").agg(F.min("id").alias("head"), F.count("*").alias("members"))
    members = materialize(equal.join(groups, "start").select("id", "n", "head", "members"), "prefix-groups")
    shared = members.where("members > 1")
    heads = known.join(members.where("id = head").select("head"), F.col("row") == F.col("head"), "left_semi").select(F.col("row").alias("id"), "n", "prefix")

    # Blocks: the groups that share a prefix shingle, and the members of one group.
    blocks = heads.select(F.explode("prefix").alias("token"), "n", "id")
    met = materialize(neighbours(blocks, percent), "met-groups")
    inner = materialize(neighbours(shared.select(F.col("head").alias("token"), "n", "id"), percent), "met-members")
    # Dealt out by ``a``, as the join with the outlines needs them.
    first = met.union(inner).where("b is not null").select("a", "b").repartition("a").distinct()
    possible = materialize(possible_pairs(known, first, percent), "possible-pairs")
    links = materialize(verify_pairs(texts, possible, width, percent), "near-links")
    labels = materialize(connected_components(links), "near-components")

    # What the neighbours didn't settle: blocks with further pairs, or with groups of several members.
    labelled = members.join(labels, F.col("id") == F.col("node"), "left").select("id", "n", "head", "members", F.coalesce("component", "id").alias("label"))
    several = shared.select(F.col("head").alias("a")).distinct()
    open_tokens = met.where("b is null").select("token").union(
        met.where("b is not null").select("token", F.explode(F.array("a", "b")).alias("a")).join(several, "a", "left_semi").select("token")
    ).distinct()
    # A group that fits none in its block in size isn't in ``met``, and needn't be.
    met_rows = met.join(open_tokens, "token", "left_semi").select("token", F.explode(F.array("a", F.coalesce("b", "a"))).alias("head")).distinct()
    rows = met_rows.union(inner.where("b is null").select(F.col("token"), F.col("token").alias("head")).distinct())
    seats = rows.join(labelled, "head").select("token", "id", "n", "label")
    mixed_tokens = seats.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("texts")).where("low <> high").select("token", "texts")
    seats = materialize(seats.join(mixed_tokens, "token"), "open-blocks")
    if not seats.isEmpty():
        few = materialize(unconnected_pairs(seats.where(F.col("texts") <= FEW), percent), "further-pairs")
        few = materialize(possible_pairs(known, few, percent), "possible-further-pairs")
        more = materialize(verify_pairs(texts, few, width, percent), "further-links")
        crowded = seats.where(F.col("texts") > FEW)
        if not crowded.isEmpty():
            more = more.union(materialize(compare_in_squares(texts, known, crowded, width, percent), "joining-links"))
        # The components found before stand for their links.
        labels = materialize(connected_components(labels.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more)), "near-components")

    sets = known.select("doc_id", "row", "n", "whole")
    of_set = equal.join(labels, F.col("id") == F.col("node"), "left").select("n", "whole", F.coalesce("component", "id").alias("label"))
    placed = materialize(sets.join(of_set, ["n", "whole"], "left").select("doc_id", "row", "n", "label"), "near-labels")
    smallest = materialize(placed.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id")), "near-smallest")
    return placed.join(smallest, "label", "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), F.when(F.isnull("label"), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("label", "row").alias("group"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that with the smallest doc_id."""
    groups = materialize(similar_groups(docs, width, percent).select("doc_id", "row", "group"), "near-groups")
    order = F.struct(F.isnull("doc_id"), F.col("doc_id"), F.col("row").alias("stays"))
    staying = groups.groupBy("group").agg(F.min(order)["stays"].alias("row"))
    return without_rows(docs, materialize(groups.join(staying, "row", "left_anti").select("row"), "dropped-near-copies"))
