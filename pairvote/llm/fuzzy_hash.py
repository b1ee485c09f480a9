"""Context-triggered piecewise hashing: fingerprints that stay alike when texts are edited.

A rolling hash over eight bytes decides where a text is cut, so an edit moves only the cuts
near it. Every chunk gives one character of the signature. The block size, a power of two, is
the smallest that leaves at most 64 cuts; a second signature at twice that size lets texts of
somewhat different length be compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

MOST_CUTS = 64
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

#: Odd multipliers; the second and third are the first's powers, which join windows of 1, 2 and 4 bytes.
STEP = 0x9E3779B1
STEP_2, STEP_4 = STEP**2 % 2**32, STEP**4 % 2**32
MIX = np.uint32(0x85EBCA6B)


def window_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the last eight bytes at every byte (fewer at the start)."""
    hashes = (data.astype(np.uint32) + np.uint32(1)) * MIX
    hashes ^= hashes >> np.uint32(15)
    for shift, step in ((1, STEP), (2, STEP_2), (4, STEP_4)):
        earlier = hashes[:-shift] * np.uint32(step)
        hashes[shift:] += earlier
    hashes ^= hashes >> np.uint32(16)
    hashes *= MIX
    hashes ^= hashes >> np.uint32(13)
    return hashes


def fingerprint_text(text: str | None) -> str:
    """``size:signature:signature at twice the size`` of the whole text in UTF-8, size as a power of two."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return "0::"
    hashes = window_hashes(data)
    sums = np.cumsum(hashes, dtype=np.uint32)

    def cuts(size: int) -> np.ndarray:
        mask = np.uint32((1 << size) - 1)
        return np.flatnonzero((hashes & mask) == mask)

    size = max(0, (len(data) // (2 * MOST_CUTS)).bit_length())
    found = cuts(size)
    while len(found) > MOST_CUTS:
        size += 1
        found = cuts(size)
    while size and len(finer := cuts(size - 1)) <= MOST_CUTS:
        size, found = size - 1, finer

    def signature(ends: np.ndarray) -> str:
        if not len(ends) or ends[-1] != len(data) - 1:
            ends = np.append(ends, len(data) - 1)
        chunks = np.diff(sums[ends], prepend=np.uint32(0)) * np.uint32(STEP)
        return LETTERS[chunks >> np.uint32(26)].tobytes().decode()

    return f"{size}:{signature(found)}:{signature(cuts(size + 1))}"


@pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint column of whole texts; null counts as empty. Equal texts have equal fingerprints."""
    return texts.map(fingerprint_text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, by the edit distance of signatures of the same block size.

    Equal fingerprints give 1, those whose block sizes differ by more than a factor of two
    give 0, and so does an empty text beside one that is not. Null beside anything gives null.
    """
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = ([F.split_part(x, F.lit(":"), F.lit(k)) for k in (1, 2, 3)] for x in (a, b))
    size_a, size_b = size_a.cast("int"), size_b.cast("int")

    def near(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, F.greatest(near(fine_a, fine_b), near(coarse_a, coarse_b)))
        .when(size_a == size_b + 1, near(fine_a, coarse_b))
        .when(size_b == size_a + 1, near(coarse_a, fine_b))
        .when(a.isNotNull() & b.isNotNull(), 0.0)
    )
