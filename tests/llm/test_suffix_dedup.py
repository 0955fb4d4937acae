"""Test suffix sorting against `sorted` and substring deduplication against brute force."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Row,
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.llm.suffix_array import SuffixSorter
from tripmill.llm.suffix_dedup import _SuffixPartitioner, remove_duplicate_substrings

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 33, b"a" * 70]


def brute_force_substring_dedup(rows: list[Row], min_bytes: int) -> list[tuple]:
    docs = [
        (i, float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for offset in range(len(data) - min_bytes + 1):
            min_rank_by_window.setdefault(data[offset : offset + min_bytes], rank)

    def deduplicate_document(doc_id: int | None, rank: float, data: bytes) -> tuple:
        mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if min_rank_by_window[data[offset : offset + min_bytes]] < rank:
                mask[offset : offset + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        return (
            doc_id,
            len(data),
            tuple(match.span() for match in re.finditer(b"x+", mask)),
            kept_bytes,
        )

    return [deduplicate_document(*doc) for doc in docs]


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1))
def test_suffixes_are_sorted_lexicographically(fragments):
    text = b"".join(fragments)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), 40
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


@pytest.mark.parametrize("min_bytes", [50, 12])
def test_substring_dedup_matches_brute_force(spark, min_bytes):
    letters = "".join(map(chr, range(40, 127)))
    long_text = generate_text(906, 60_000)
    texts = [
        letters,
        f"é{letters[:49]}é",
        f"é{letters[:50]}é{letters[37:]}",
        letters[:50] * 2,
    ]
    texts += [
        letters[::-1][:30],
        letters[::-1][30:],
        letters[::-1],
        generate_text(3, 40) * 3,
    ]
    texts += [
        "z" * 49,
        "z" * 70_000,
        "z" * 51,
        "ab" * 500,
        "ba" * 99,
        long_text[60_000:70_000],
    ]
    texts += [
        f"{generate_text(seed, 4)} {generate_text(4, 30)} {generate_text(-seed - 500, 4)}"
        for seed in range(10, 400)
    ]
    rows = [*edge_case_rows(), *enumerate(texts), (None, letters), (2, letters)]
    deduped_rows = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), min_bytes
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_substring_dedup(rows, min_bytes)
    )


def test_repartitioning_skewed_phrase_loses_no_data(spark):
    phrase = "the very same forty-one bytes in all rows"
    rows = [(i, f"{i % 1500:07} {phrase} {i % 700:07}") for i in range(3000)]
    deduped_df = remove_duplicate_substrings(documents(spark, rows)).select(
        "doc_id", "kept"
    )
    assert to_multiset(deduped_df) == to_multiset(
        (row[0], row[3]) for row in brute_force_substring_dedup(rows, 50)
    )


def test_partitioner_emits_one_suffix_count_per_shard():
    texts = [np.random.default_rng(seed).bytes(1000) for seed in range(40)]
    zeros = np.zeros(len(texts), np.int64)
    columns = [np.arange(len(texts)), zeros, zeros.astype(np.int32), pa.array(texts)]
    batch = pa.record_batch(columns, ["owner", "variant", "offset", "data"])
    shard_counts = pa.Table.from_batches(
        _SuffixPartitioner(50, shards=4).loads(iter([batch[:9], batch[9:]]))
    )
    assert shard_counts["shard"].to_pylist() == [0, 1, 2, 3]
    assert sum(shard_counts["suffixes"].to_pylist()) == 40 * 951


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
