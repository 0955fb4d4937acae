"""Tests that compare queries on a stored documents table with reference implementations."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset
from tests.llm.test_near_dedup import brute_force_duplicate_groups
from tests.llm.test_quality_rules import reference_quality_counts
from tests.llm.test_suffix_dedup import brute_force_substring_dedup
from tripmill.llm import queries
from tripmill.llm.tokenizer_files import tokenizer_path


@pytest.fixture(scope="module")
def table(medium_dir) -> list[dict]:
    return pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(table) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in table}


@pytest.fixture
def results(spark, medium_dir, texts):
    """Return a query runner that asserts one row per document and pairs each with its text."""

    def run_query(query) -> list[tuple]:
        rows = query(spark, medium_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return [(row, texts[row.doc_id]) for row in rows]

    return run_query


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_quality_verdicts_match_labels(results, medium_dir):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    is_high_quality = {label["doc_id"]: label["quality"] == 1 for label in labels}
    for row, text in results(queries.quality_verdicts):
        assert row[1:6] == reference_quality_counts(text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (
            not row.base_failed and is_high_quality.get(row.doc_id, row.kept)
        )


def test_near_duplicates(results, texts):
    actual = (row for row, _ in results(queries.near_duplicates))
    assert to_multiset(actual) == to_multiset(
        brute_force_duplicate_groups(list(texts.items()), 2)
    )


def test_token_counts(results):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    for row, text in results(queries.token_counts):
        num_tokens = len(tokenizer.encode(text))
        assert row[1:] == (len(text.encode()), num_tokens, num_tokens > 512)


def test_bpe_round_trip(results):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    for row, text in results(queries.bpe_round_trip):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert row[1:] == (
            len(ids),
            digest(np.array(ids, "<u4").tobytes()),
            digest(decoded),
        )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(results):
    rows = [row for row, _ in results(queries.language_model_scores)]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    lifts = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(lifts) > 0.05 and np.mean(np.array(lifts) > 0) > 0.9


def test_balanced_shards(results):
    shard_sizes = Counter()
    for row, text in results(queries.balanced_shards):
        assert row[1:4] == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        shard_sizes[row.shard] += row.size
    assert shard_sizes == dict.fromkeys(
        range(40), pytest.approx(shard_sizes.total() / 40, rel=0.03)
    )


def test_repeated_passages(results, texts):
    expected = [
        (doc_id, size, size - len(deduplicated), len(spans), digest(deduplicated))
        for doc_id, size, spans, deduplicated in brute_force_substring_dedup(
            list(texts.items()), 50
        )
    ]
    assert to_multiset(
        row for row, _ in results(queries.repeated_passages)
    ) == to_multiset(expected)


def test_source_mix(results, table):
    source_by_id = {row["doc_id"]: row["source"] for row in table}
    sampled_words = Counter()
    source_stats = {}
    for row, text in results(queries.source_mix):
        assert row.size == len(text.encode().split()) and row.taken <= 3 * row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
        source_stats[source_by_id[row.doc_id]] = (row.source_size, row.target)
    sizes, targets = np.array(
        [source_stats[source] for source in sorted(source_stats)]
    ).T
    weights = np.arange(len(sizes)) % 3 + 1
    assert targets.sum() == pytest.approx(sizes.sum())
    assert targets == pytest.approx(
        np.minimum(3 * sizes, (targets / weights).max() * weights)
    )
    assert [sampled_words[source] for source in sorted(sampled_words)] == pytest.approx(
        targets, rel=0.005
    )


@pytest.mark.parametrize("query", [queries.secret_scan, queries.quality_verdicts])
def test_native_operators_use_no_python_udfs(spark, small_dir, capsys, query):
    query(spark, small_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
