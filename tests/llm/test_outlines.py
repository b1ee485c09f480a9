"""Outlines, which rule out pairs of texts before their whole sets are compared."""

import numpy as np
import pytest

from pairvote.llm.jaccard_join import differing_bits, outline


@pytest.mark.parametrize("size, other, shared", [(0, 1, 0), (1, 1, 0), (1, 1, 1), (64, 65, 60), (500, 430, 400), (3000, 40, 10), (500, 500, 500)])
def test_outlines_differ_in_no_more_bits_than_their_sets_do(size, other, shared):
    pool = np.random.default_rng(size).permutation(np.arange(1, size + other + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first, second = pool[:size], pool[size - shared : size - shared + other]
    assert differing_bits(outline(first), outline(second)) <= size + other - 2 * shared


def test_outlines_tell_unrelated_sets_apart():
    hashes = np.random.default_rng(1).integers(0, 2**63, 1000, dtype=np.uint64)
    assert differing_bits(outline(hashes[:500]), outline(hashes[500:])) > 150
