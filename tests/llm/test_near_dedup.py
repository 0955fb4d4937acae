"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    Row,
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.llm import near_dedup
from tripmill.llm.chosen_path import NearDuplicateConfig
from tripmill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tripmill.operators.graph import connected_components


def brute_force_duplicate_groups(rows: list[Row], shingle_size: int) -> list[tuple]:
    """Compute the expected groups from pairwise Jaccard similarity. Ids must be unique."""

    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if groups[a] is not groups[b] and (overlap := len(shingles[a] & shingles[b])):
            if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
                groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.mark.parametrize("block_size", [16, 1024])
def test_groups_match_brute_force(spark, block_size):
    at_threshold = [
        make_numbered_words(100 * pair + shift, 10)
        for pair in range(60)
        for shift in (0, 1)
    ]
    below_threshold = [make_numbered_words(7000, 9), make_numbered_words(7001, 9)]
    chain = [make_numbered_words(8000 + 8 * step, 100) for step in range(30)]
    edited_variants = [
        apply_random_edits(generate_text(1, 100), seed % 9, seed) for seed in range(250)
    ]
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(seed, 8 + seed % 20)}"
        for seed in range(10, 110)
    ]
    texts = at_threshold + below_threshold + chain + edited_variants + boilerplate
    texts += ["Same", " same\n", "É", "é", None, "", " ", "a a a", "a a"]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    config = NearDuplicateConfig(shingle_words=2, leaf_size=8, block_size=block_size)
    groups_df = near_duplicate_groups(documents(spark, rows), config)
    assert to_multiset(groups_df) == to_multiset(brute_force_duplicate_groups(rows, 2))


@pytest.mark.parametrize(("leaf_size", "links_each"), [(8, 1), (1000, 3)])
def test_large_group_has_bounded_edges_per_document(
    spark, monkeypatch, leaf_size, links_each
):
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(near_dedup, "connected_components", connected_components_spy)
    rows = [
        (seed, apply_random_edits(generate_text(1, 100), 2, seed))
        for seed in range(200)
    ]
    config = NearDuplicateConfig(shingle_words=2, leaf_size=leaf_size)
    groups_df = near_duplicate_groups(documents(spark, rows), config)
    assert to_multiset(groups_df.select("component_id")) == {(0,): 200}
    assert sum(edge_counts) <= 200 * links_each


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_rows = list(dict.fromkeys(edge_case_rows()))
    duplicates = [
        (None, generate_text(901, 70)),
        (5000, apply_random_edits(generate_text(906, 60_000), 500, 0)),
        (5001, "ONE"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows() + duplicates))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert NearDuplicateConfig(threshold=1).trees == 1
    assert (
        1
        < NearDuplicateConfig(recall=0.9).trees
        < NearDuplicateConfig(recall=0.999).trees
    )
