"""Test that `WordRankIndex` lookups match plain dict lookups."""

import random

import pyarrow as pa
import pytest

from tripmill.llm.word_ranks import WordRankIndex


@pytest.mark.parametrize("size", [0, 1, 50, 3000])
def test_ranks_match_dict_lookup(size):
    # Synthetic words, both shorter and longer than 16 bytes, differing only in length or one byte.
    words = {b""} | {
        fill_byte * position + variant_byte + fill_byte * (length - position - 1)
        for fill_byte in (b"\0", b"a", b"\xff")
        for variant_byte in (b"\0", b"\x0f", b"\x10", b" ", b"a", b"\x80")
        for length in range(25)
        for position in range(length)
    }
    rng = random.Random(size)
    vocabulary = rng.sample(sorted(words), size)
    lookup_words = rng.choices(sorted(words), k=40_000) + sorted(words)
    ranks = {word: rank for rank, word in enumerate(vocabulary)}
    actual = WordRankIndex(pa.array(vocabulary, pa.binary())).of(
        pa.array(lookup_words)[3:]
    )
    assert actual.tolist() == [ranks.get(word, size) for word in lookup_words[3:]]


def test_lookup_handles_empty_input_and_empty_words():
    index = WordRankIndex(pa.array([b"a", b""]))
    assert index.of(pa.array([], pa.binary())).tolist() == []
    assert index.of(pa.array([b"", b""])).tolist() == [1, 1]
