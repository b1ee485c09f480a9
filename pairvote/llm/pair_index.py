"""Byte-level BPE encoding with an index from each pair of tokens to all its positions, and decoding.

A task lays the pieces of its texts that it has not met before side by side, as bytes, and lists
for every pair of neighbours that can merge where it stands. The pair of least rank is merged at
all its positions at once; the pairs that this makes or breaks are the only ones whose lists
change. No merge can make a pair of lower rank than its own, so one pass over the ranks in
ascending order encodes every piece. Pieces met again, which are most, are only looked up.
"""

from __future__ import annotations

import functools
import heapq
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, types as T

from pairvote.llm.tables import freeing, text_or_empty
from pairvote.llm.tokens import SPLIT_PATTERN, read_tokenizer, special_tokens, token_ranks, tokenizer_file

#: Pieces that are looked up together; a longer text is encoded in parts.
PIECES_PER_STEP = 1 << 19
#: Tokens remembered for pieces met before; beyond that a task starts to learn its pieces anew.
TOKENS_KEPT = 1 << 22
#: Stands for "this pair cannot merge", after all ranks.
NO_RANK = np.iinfo(np.int32).max


class PairMerges:
    """The merge rules of a byte-level vocabulary, applied to many pieces at once."""

    def __init__(self, content: str):
        parsed = json.loads(content)
        ids = parsed["model"]["vocab"]
        rules = np.array([(ids[left], ids[right], ids[left + right]) for left, right in parsed["model"]["merges"]], np.int64).reshape(-1, 3)
        pairs = rules[:, 0] << 32 | rules[:, 1]
        self._ranks = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._ranks]
        self._merged = rules[:, 2]
        self._doubled = rules[:, 0] == rules[:, 1]
        byte_ids = token_ranks(content)
        self._byte_ids = np.array([byte_ids[bytes([byte])] for byte in range(256)], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, ``NO_RANK`` where there is no rule or no right neighbour (-1)."""
        pairs = left << 32 | right
        place = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[place] == pairs) & (right >= 0), self._ranks[place], NO_RANK)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        size = int(lengths.sum())
        ends = np.cumsum(lengths)
        # One place more than there are bytes: it is the neighbour of every piece's ends and never merges.
        token = np.append(self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after = np.append(np.arange(1, size + 1), size)
        after[ends[lengths > 0] - 1] = size
        before = np.arange(-1, size)
        before[(ends - lengths)[lengths > 0]] = size
        rank = np.append(self.rank(token[:-1], token[after[:-1]]), NO_RANK)

        # Sorted by rank, the places of each pair are one slice.
        order = np.argsort(rank[:-1], kind="stable")
        active, starts = np.unique(rank[order], return_index=True)
        positions = {number: array("q", places.tobytes()) for number, places in zip(active.tolist(), np.split(order, starts[1:]))}
        positions.pop(NO_RANK, None)
        active = sorted(positions)
        while active:
            number = heapq.heappop(active)
            left = np.frombuffer(positions.pop(number), np.int64)
            left = left[rank[left] == number]  # the others were broken by earlier merges
            if self._doubled[number]:
                # Of a run such as "aaaa", every other pair merges, from its start.
                left = np.unique(left)
                place = np.arange(len(left))
                starts = np.append(-1, after[left[:-1]]) != left
                left = left[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
            right = after[left]
            token[left], token[right] = self._merged[number], -1
            rank[right] = NO_RANK
            after[left] = after[right]
            before[after[left]] = left
            changed = np.concatenate((left, before[left]))
            rank[changed] = ranks = self.rank(token[changed], token[after[changed]])
            active_now = ranks < NO_RANK
            for place, then in zip(changed[active_now].tolist(), ranks[active_now].tolist()):
                if then in positions:
                    positions[then].append(place)
                else:
                    positions[then] = array("q", (place,))
                    heapq.heappush(active, then)
        whole = token[:-1] >= 0
        counts = np.append(0, np.cumsum(whole))
        return token[:-1][whole], counts[ends] - counts[ends - lengths]


class PieceEncoder:
    """Encodes texts, remembering the tokens of the pieces that it has met."""

    def __init__(self, content: str):
        self._merges = PairMerges(content)
        self._special = special_tokens(content)
        named = "|".join(map(regex.escape, sorted(self._special, key=len, reverse=True)))
        # Special tokens come first, and no other piece may run into one.
        self._split_special = regex.compile(f"({named})") if named else None
        self._split = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._tokens = np.empty(0, np.int32)
        self._starts = np.zeros(1, np.int64)
        if self._special:
            self._learn(self._special, np.array([*self._special.values()], np.int32), np.ones(len(self._special), np.int64))

    def _learn(self, pieces: Iterable[str], tokens: np.ndarray, counts: np.ndarray) -> None:
        self._numbers.update(zip(pieces, range(len(self._numbers), len(self._numbers) + len(counts))))
        self._starts = np.append(self._starts, len(self._tokens) + np.cumsum(counts))
        self._tokens = np.append(self._tokens, tokens.astype(np.int32))

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces that are encoded by themselves, in lists of bounded length."""
        for part in self._split_special.split(text) if self._split_special else [text]:
            if part in self._special:
                yield [part]
            elif len(part) <= PIECES_PER_STEP:
                yield self._split.findall(part)
            else:
                found = []
                for match in self._split.finditer(part):
                    found.append(match.group())
                    if len(found) == PIECES_PER_STEP:
                        yield found
                        found = []
                yield found

    def look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in a row, and how many each piece has."""
        if len(self._tokens) > TOKENS_KEPT:
            self._forget()
        unseen = list(set(pieces).difference(self._numbers))
        if unseen:
            self._learn(unseen, *self._merges.encode([piece.encode() for piece in unseen]))
        numbers = np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces))
        starts = self._starts[numbers]
        counts = self._starts[numbers + 1] - starts
        places = np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        return self._tokens[places], counts

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The tokens of each text."""
        waiting: list[str] = []
        rows: list[int] = []  # pieces of each text that waits
        done: list[np.ndarray] = []  # the first tokens of the last text, if it is long

        def look_up():
            tokens, counts = self.look_up(waiting)
            ends = np.append(0, np.cumsum(counts))[np.cumsum(rows)]
            return np.split(tokens, ends[:-1])

        for text in texts:
            rows.append(0)
            for found in self.pieces(text):
                waiting += found
                rows[-1] += len(found)
                if len(waiting) >= PIECES_PER_STEP:
                    *whole, last = look_up()
                    for tokens in whole:
                        yield np.concatenate([*done, tokens])
                        done = []
                    done.append(last)
                    waiting, rows = [], [0]
        if rows:
            for tokens in look_up():
                yield np.concatenate([*done, tokens])
                done = []


@functools.lru_cache(maxsize=1)
def piece_encoder(content: str) -> PieceEncoder:
    """Built once per Python worker and vocabulary."""
    return PieceEncoder(content)


@functools.lru_cache(maxsize=1)
def token_bytes(content: str) -> pa.Array:
    """The bytes that each token id stands for; special tokens stand for their names."""
    written = {number: token for token, number in token_ranks(content).items()}
    written |= {number: name.encode() for name, number in special_tokens(content).items()}
    return pa.array([written.get(number, b"") for number in range(max(written) + 1)], pa.large_binary())


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, tokens): the token ids of every whole text, as an array.

    The ids are those that the ``tokenizers`` library gives with the same file, without special
    tokens being added; the name of a special token in a text is that token. A null or empty
    text has no tokens. Every row is encoded by itself, so repeated rows and null ids stay; an
    empty table gives no rows. Columns other than ``doc_id`` and ``text`` are ignored. The work
    needs no shuffle, and a task's memory grows only with its longest text.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer or tokenizer_file()))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def run(batches):
        encoder = piece_encoder(content.value)
        for batch in batches:
            tokens = list(encoder.encode(text.as_py() for text in batch.column(1)))
            starts = np.append(0, np.cumsum([len(ids) for ids in tokens])).astype(np.int32)
            flat = np.concatenate(tokens) if tokens else np.empty(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(starts, flat)], names=schema.names)

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(freeing(run), schema)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with the text of each row's array ``tokens`` as the column ``decoded``.

    Special tokens are written as their names, ids outside the vocabulary as nothing, and bytes
    that are no UTF-8 as U+FFFD. A null array gives an empty text.
    """
    content = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer or tokenizer_file()))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    column = encoded.columns.index("tokens")

    def run(batches):
        written = token_bytes(content.value)
        lengths = np.array(pc.binary_length(written))
        for batch in batches:
            rows = batch.column(column)
            ids = rows.flatten().to_numpy(zero_copy_only=False)
            sizes = np.array(pc.fill_null(pc.list_value_length(rows), 0), np.int64)
            known = (ids >= 0) & (ids < len(written))
            ids = np.where(known, ids, 0)
            ends = np.append(0, np.cumsum(lengths[ids] * known))[np.cumsum(sizes)].tolist()
            # What is taken lies side by side in one buffer.
            text = memoryview(written.take(pa.array(ids[known])).buffers()[2] or b"")
            texts = [str(text[start:end], "utf-8", "replace") for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(freeing(run), schema)
