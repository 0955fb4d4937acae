"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, expr

from tests.trips import collect_sorted_rows
from tripmill.functions.literals import create_literal_df
from tripmill.operators import combine, graph, quantiles, sampling, timeline
from tripmill.operators.proximity import cluster_nearby


def make_bigint_df(spark, rows, columns: str):
    return create_literal_df(spark, rows, dict.fromkeys(columns.split(), "bigint"))


def reference_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(1, 50)]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    result_df = graph.connected_components(
        make_bigint_df(spark, [*edges, *edges[:9], (5000, 5000)], "a b")
    )
    groups = result_df.groupBy("component").agg(collect_list("node")).collect()
    assert all(component in nodes for component, nodes in groups)
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert sorted(sorted(nodes) for _, nodes in groups) == sorted(map(sorted, expected))


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(5)
    edges = {(n, n + 1): rng.randint(0, 3) for n in range(39)}
    edges |= {tuple(rng.sample(range(45), 2)): rng.randint(20, 90) for _ in range(40)}
    distances = np.full((45, 45), np.inf)
    for pair, cost in edges.items():
        distances[pair] = cost
    for via in range(45):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    edges_df = make_bigint_df(
        spark, ((*pair, cost) for pair, cost in edges.items()), "source target cost"
    )
    assert collect_sorted_rows(graph.shortest_paths(edges_df)) == [
        (a, b, distances[a, b])
        for a, b in np.argwhere(np.isfinite(distances))
        if a != b
    ]


@pytest.mark.parametrize(
    ("damping", "edges"),
    [
        # Node 3 is dangling, node 4 has only a self-loop, and node 5 has no incoming edges.
        (
            0.6,
            [
                (0, 1, 5),
                (1, 0, 1),
                (1, 2, 3),
                (2, 2, 2),
                (2, 3, 1),
                (4, 4, 7),
                (5, 0, 1),
            ],
        ),
        # A path leading into a cycle, where the scores oscillate.
        (0.85, [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 5, 1), (5, 4, 1)]),
    ],
)
def test_page_rank_matches_stationary_distribution(spark, damping, edges):
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = (
        damping * weights / weights.sum(axis=1, keepdims=True) + (1 - damping) / 6
    )
    actual = collect_sorted_rows(
        graph.page_rank(make_bigint_df(spark, edges, "source target weight"), damping)
    )
    stationary = np.linalg.matrix_power(transition, 200)[0]
    assert [score for _, score in actual] == pytest.approx(stationary, rel=1e-4)


def test_page_rank_of_empty_graph_is_empty(spark):
    assert graph.page_rank(make_bigint_df(spark, [], "source target weight")).isEmpty()


def test_cluster_nearby_matches_pairwise_comparison(spark):
    rng = random.Random(6)
    points = [
        (rng.choice([None, 1, 2]), rng.randrange(220), rng.randrange(220))
        for _ in range(900)
    ]
    edges = [
        (m, n)
        for (m, a), (n, b) in itertools.combinations(enumerate(points), 2)
        if a[0] == b[0] and abs(a[1] - b[1]) <= 10 and abs(a[2] - b[2]) <= 10
    ]
    points_df = make_bigint_df(
        spark, ((n, *point) for n, point in enumerate(points)), "n k x y"
    )
    clusters = defaultdict(frozenset)
    for cell in cluster_nearby(
        points_df, ["k"], 10, collect_list("n").alias("members")
    ).collect():
        clusters[cell.cluster] |= set(cell.members)
    assert set(clusters.values()) == reference_connected_components(
        range(len(points)), edges
    )


def test_overlap_per_period_matches_brute_force(spark):
    rng = random.Random(7)
    starts = [(rng.choice([None, 1]), rng.randrange(300)) for _ in range(200)]
    intervals = [(key, start, start + rng.randint(1, 70)) for key, start in starts]
    expected = []
    for key, period_start in itertools.product([None, 1], range(0, 400, 25)):
        spans = [range(start, end) for k, start, end in intervals if k == key]
        instants = range(period_start, period_start + 25)
        concurrency = [sum(instant in span for span in spans) for instant in instants]
        if overlap_count := sum(
            any(instant in span for instant in instants) for span in spans
        ):
            expected.append(
                (key, period_start, overlap_count, max(concurrency), sum(concurrency))
            )
    intervals_df = make_bigint_df(spark, intervals, "k start end")
    assert (
        collect_sorted_rows(
            timeline.overlap_per_period(intervals_df, ["k"], 25, slice_length=4)
        )
        == expected
    )


@pytest.mark.parametrize(("tolerance", "slice_length"), [(12, 4), (10, 3), (5, 50)])
def test_forward_asof_join_matches_brute_force(spark, tolerance, slice_length):
    rng = random.Random(8)
    events = [
        (rng.randrange(3), rng.randrange(600), rng.random() < 0.15) for _ in range(1200)
    ]
    expected = []
    left_counts = Counter((key, ts) for key, ts, is_awaited in events if not is_awaited)
    for (key, ts), count in sorted(left_counts.items()):
        waits = [
            wait for wait in range(1, tolerance + 1) if (key, ts + wait, True) in events
        ]
        expected.append((key, ts, count, min(waits, default=None)))
    events_df = create_literal_df(
        spark, events, {"k": "bigint", "at": "bigint", "is_awaited": "boolean"}
    )
    assert (
        collect_sorted_rows(
            timeline.match_asof_forward(events_df, ["k"], tolerance, slice_length)
        )
        == expected
    )


def test_quantiles_match_numpy(spark):
    rng = random.Random(9)
    groups = [[rng.randrange(8) for _ in range(size)] for size in range(1, 40)]
    values = [(g, value) for g, group in enumerate(groups) for value in [*group, None]]
    histogram_df = quantiles.ranked_histogram(
        make_bigint_df(spark, values, "g v"), ["g"], "v"
    )
    result_df = histogram_df.groupBy("g", "group_size").agg(
        quantiles.quantile("v", 0.9)
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == pytest.approx(
        [np.quantile(g, 0.9) for g in groups]
    )


def test_bucketed_histogram_matches_unbucketed(spark):
    rng = random.Random(5)
    edge_cases = [
        None,
        0.0,
        -0.0,
        5e-324,
        -1e300,
        1e300,
        *map(float, ["inf", "-inf", "nan", "nan"]),
    ]
    values = [*edge_cases, *(rng.gauss(0, 0.01) for _ in range(500)), *[12.5] * 3]
    df = spark.createDataFrame(
        [(g, v) for g in (None, 1) for v in values], "g long, v double"
    )
    bucketed_df = quantiles.bucketed_ranked_histogram(df, ["g"], "v")
    unbucketed_df = quantiles.ranked_histogram(df, ["g"], "v")
    assert Counter(map(repr, bucketed_df.collect())) == Counter(
        map(repr, unbucketed_df.collect())
    )


def test_prefilters_keep_whole_groups_and_match_null_keys(spark):
    df = make_bigint_df(
        spark, [(None, 1), (None, 2), (5, 3), (6, 4), (7, 5), (7, 6)], "k n"
    )
    candidates_df = combine.prefilter_duplicate_keys(df, ["k"], or_any=expr("n = 4"))
    assert collect_sorted_rows(candidates_df, "n") == [(1,), (2,), (4,), (5,), (6,)]
    matching_df = combine.prefilter_matching_keys(df, df.filter("n IN (1, 3)"), ["k"])
    assert collect_sorted_rows(matching_df, "n") == [(1,), (2,), (3,)]


def test_sampling_is_uniform_with_duplicate_rows(spark):
    value_counts = {0: 12, 1: 4, 2: 2, 3: 1, None: 1}
    values = [
        (g, value)
        for g in range(1500)
        for value, n in value_counts.items()
        for _ in range(n)
    ]
    sample_df = sampling.sample_per_group(
        make_bigint_df(spark, values, "g v"), ["g"], size=5, seed=1
    )
    sampled_counts = Counter(collect_sorted_rows(sample_df, "g", "v"))
    assert sum(sampled_counts.values()) == 1500 * 5
    for value, n in value_counts.items():
        per_group = [sampled_counts[g, value] for g in range(1500)]
        share = n / 20
        assert max(per_group) <= n
        assert np.mean(per_group) == pytest.approx(5 * share, abs=0.08)
        assert np.var(per_group) == pytest.approx(
            5 * share * (1 - share) * 15 / 19, rel=0.15
        )


def test_sample_depends_on_seed_not_row_order(spark, set_conf):
    values = [(None, n // 2) for n in range(300)] + [(1, 7), (1, 7)]

    def collect_sample(rows, seed):
        return collect_sorted_rows(
            sampling.sample_per_group(
                make_bigint_df(spark, rows, "g v"), ["g"], 10, seed
            )
        )

    sample = collect_sample(values, seed=1)
    assert sorted(
        rank for g, _, rank, size in sample if (g, size) == (None, 300)
    ) == list(range(1, 11))
    assert sample[10:] == [(1, 7, 1, 2), (1, 7, 2, 2)]
    assert collect_sample(values, seed=2) != sample
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", 3)
    assert collect_sample(values[::-1], seed=1) == sample
