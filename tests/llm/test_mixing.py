"""Tests that source mixes hit exact word targets and the knapsack solver matches brute force."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.functions.literals import create_literal_df
from tripmill.llm.mixing import fit_budget, mix_sources, plan_mix


def weights(spark, weight_by_source: dict):
    return create_literal_df(
        spark, weight_by_source.items(), {"source": "string", "weight": "double"}
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_matches_brute_force_optimum(histogram, data):
    lengths, counts = np.array(sorted(histogram.items(), reverse=True)).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected = fit_budget(lengths, counts, budget)
    subsets = product(*(range(count + 1) for count in counts))
    assert (0 <= selected).all() and (selected <= counts).all()
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ subset - budget) for subset in subsets
    )


def test_large_budget_is_met_exactly_with_proportional_sampling():
    lengths = np.arange(20_000, 0, -7)
    counts = 10**11 // lengths**2
    budget = int(lengths @ counts) // 3
    selected = fit_budget(lengths, counts, budget)
    assert lengths @ selected == budget
    assert selected / counts == pytest.approx(1 / 3, abs=0.02)


def test_plan_redistributes_excess_from_capped_sources_and_is_deterministic(
    spark, set_conf
):
    rows = [(i, generate_text(i, 1 + i % 40), "big") for i in range(200)]
    rows += [
        (200, generate_text(0, 100), "tiny"),
        (201, None, "tiny"),
        (202, generate_text(0, 50), "unlisted"),
    ]
    rows += [(300 + i, generate_text(i, 1 + i), None) for i in range(50)]
    docs = documents(spark, rows, "source")
    weights_df = weights(spark, {"big": 1, "tiny": 2, None: 4})
    plan = plan_mix(docs, weights_df).collect()
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source_size, row.target] += row.size * row.copies
    assert dict(sampled_words) == {
        (4100, 1400): 1400,
        (100, 300): 300,
        (1275, 3825): 3825,
        (50, 0): 0,
    }

    set_conf("spark.sql.shuffle.partitions", 3)
    assert to_multiset(plan_mix(docs.repartition(7), weights_df)) == to_multiset(plan)
    assert to_multiset(plan_mix(docs, weights_df, seed=1)) != to_multiset(plan)


def test_upsampling_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(*row, None) for row in edge_case_rows()], "source")
    )
    assert to_multiset(
        mix_sources(docs, weights(spark, {None: 1, "absent": 1}), share=2)
    ) == to_multiset(docs.union(docs))


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, [], "source"), weights(spark, {"a": 1})).collect()
        == []
    )
