"""Tests that shards balance bytes, tokens and rows, co-locate groups and have contiguous slots."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tests.llm.corpus import (
    to_multiset,
    with_conflicting_columns,
    documents,
    edge_case_rows,
    generate_text,
)
from tripmill.llm.sharding import (
    ShardingConfig,
    assign_shards,
    pack_vectors,
    write_shards,
)


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_pack_vectors_assigns_items_by_per_dimension_capacity():
    capacity = np.array([[5.0, 1.0], [1.0, 4.0]])
    assert pack_vectors(
        np.array([[0.0, 3.0], [2.0, 0.0]]), capacity, np.ones(2)
    ).tolist() == [1, 0]


def test_shards_are_balanced_and_only_oversized_groups_are_split(spark):
    hot_text = generate_text(0, 50)
    rows = [(i, generate_text(1 + i % 700, 5 + i % 700 % 90)) for i in range(800)]
    rows += [(i, hot_text) for i in range(800, 1200)]
    config = ShardingConfig(6, batch_groups=300)
    assignments = assign_shards(
        documents(spark, rows), config, ["doc_id", "text"]
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in assignments) == to_multiset(
        rows
    )

    shards = group_by_shard(assignments).values()
    loads = np.array(
        [
            np.sum([(r.size, r.tokens, 1) for r in shard_rows], axis=0)
            for shard_rows in shards
        ]
    )
    assert (
        len(loads) == 6
        and (abs(loads / loads.mean(axis=0) - 1) < [0.01, 0.03, 0.05]).all()
    )
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[row.text].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == [hot_text]


def test_shards_are_balanced_when_shard_count_exceeds_groups_per_batch(spark):
    text_expr = "repeat(id || ' ', int(id % 5 + 1)) AS text"
    docs = spark.range(60_000).selectExpr("id AS doc_id", text_expr)
    assignments_df = assign_shards(docs, ShardingConfig(300, batch_groups=250))
    sizes = np.array(
        [size for _, size in assignments_df.groupBy("shard").sum("size").collect()]
    )
    assert len(sizes) == 300 and (abs(sizes / sizes.mean() - 1) < 0.05).all()


def test_edge_case_rows_get_unique_slots_and_are_written_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    assignments = assign_shards(docs, ShardingConfig(3), ["*"]).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in edge_case_rows()
    ]
    assert to_multiset((row.doc_id, row.size) for row in assignments) == to_multiset(
        expected_sizes
    )

    write_shards(docs.repartition(5), str(tmp_path / "shards"), ShardingConfig(3))
    for shard, shard_rows in group_by_shard(assignments).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [(row["doc_id"], row["text"]) for row in written_rows] == [
            row[:2] for row in shard_rows
        ]


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(documents(spark, []), ShardingConfig(4)).collect() == []
