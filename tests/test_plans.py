"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from tests.compare import assert_matches_sql
from tests.trips import (
    make_facts_df,
    make_monthly_trips,
    make_raw_df,
    trip,
    write_trips,
)
from tripmill import Warehouse, schemas
from tripmill.definitions import definition
from tripmill.model.staging import filter_raw_by_months
from tripmill.named_queries import get_named_queries
from tripmill.operators import combine
from tripmill.quality import gates
from tripmill.session import cut_lineage
from tripmill.sources import tables
from tripmill.sources.data_folder import DataFolder
from tripmill.streaming.arrivals import read_raw_stream


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_facts_without_details_prune_to_nine_columns_and_avoid_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(DataFolder(spark, small_dir).facts())
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 9
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert not {"Sort", "SortAggregate", "Window"} & set(parse_plan_operators(plan))


def test_partial_deduplication_precedes_single_shuffle(spark, small_dir, plan_of):
    operators = parse_plan_operators(
        plan_of(get_named_queries()["enrich_trips"](spark, small_dir))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.fixture
def one_core(spark, tmp_path):
    """Write 24 trip files (estimated at 4 MB each) and return a new session planning for one core."""
    for file_index in range(24):
        path = tmp_path / "yellow_tripdata.parquet" / f"{file_index}.parquet"
        write_trips(path, [trip()], schemas.RAW_TRIPS)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@pytest.mark.parametrize(("own_size", "tasks"), [(None, 3), ("48m", 2)])
def test_scan_partition_count_scales_with_input_size(
    one_core, tmp_path, own_size, tasks
):
    if own_size:
        one_core.conf.set("spark.sql.files.maxPartitionBytes", own_size)
    assert DataFolder(one_core, str(tmp_path)).flagged().rdd.getNumPartitions() == tasks


def test_warehouse_archive_is_read_in_small_splits(one_core, tmp_path):
    archives = {tables.RAW_TRIPS: str(tmp_path / "yellow_tripdata.parquet")}
    warehouse = Warehouse(one_core, str(tmp_path / "warehouse"), archives=archives)
    assert warehouse.archive(tables.RAW_TRIPS).rdd.getNumPartitions() == 3


@pytest.fixture
def heavy_trips(one_core, tmp_path, monkeypatch) -> str:
    """Return the directory of the 24 `one_core` files, with shuffle partitions sized to one file."""
    trips_dir = tmp_path / "yellow_tripdata.parquet"
    file_size = (trips_dir / "0.parquet").stat().st_size
    monkeypatch.setattr("tripmill.session._STORED_BYTES_PER_PARTITION", file_size)
    return str(trips_dir)


def min_shuffle_partitions(plan: str) -> int:
    return min(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan)))


@pytest.mark.parametrize(
    ("settings", "width"),
    [
        ({}, 24),
        ({"spark.sql.shuffle.partitions": 50}, 50),
        ({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": 5}, 5),
    ],
)
def test_shuffle_partition_count_scales_with_input_size(
    one_core, heavy_trips, tmp_path, plan_of, settings, width
):
    for key, value in settings.items():
        one_core.conf.set(key, value)
    assert (
        min_shuffle_partitions(
            plan_of(get_named_queries()["enrich_trips"](one_core, str(tmp_path)))
        )
        == width
    )


def test_large_archive_increases_shuffle_partitions(
    one_core, heavy_trips, tmp_path, plan_of
):
    archives = {tables.RAW_TRIPS: heavy_trips}
    warehouse = Warehouse(one_core, str(tmp_path / "warehouse"), archives=archives)
    assert (
        min_shuffle_partitions(plan_of(warehouse.archive(tables.RAW_TRIPS).distinct()))
        == 24
    )


def test_small_table_does_not_reduce_shuffle_partitions(
    one_core, heavy_trips, tmp_path, plan_of
):
    facts_df = DataFolder(one_core, str(tmp_path)).facts()
    write_trips(
        tmp_path / "few" / "yellow_tripdata.parquet", [trip()], schemas.RAW_TRIPS
    )
    DataFolder(one_core, str(tmp_path / "few"))
    assert min_shuffle_partitions(plan_of(facts_df)) == 24


def test_stream_backlog_increases_shuffle_partitions(one_core, heavy_trips, plan_of):
    read_raw_stream(one_core, heavy_trips)
    assert (
        min_shuffle_partitions(plan_of(one_core.read.parquet(heavy_trips).distinct()))
        == 24
    )


def test_month_filter_prunes_files_of_other_months(spark, warehouse, plan_of):
    rows = make_monthly_trips("2025-01", 2) + make_monthly_trips("2025-02", 2)
    warehouse.append(tables.RAW_TRIPS, make_raw_df(spark, rows))
    warehouse.append(tables.FACTS, make_facts_df(spark, rows))
    february = [date(2025, 2, 1)]
    raw_df = filter_raw_by_months(warehouse.read(tables.RAW_TRIPS), february)
    for df in (raw_df, warehouse.read(tables.FACTS, february)):
        (location,) = re.findall(r"Location: .*", plan_of(df))
        assert "2025-02" in location
        assert "2025-01" not in location and "entries" not in location


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_demand", "StringContains(_source_file,2025-01)"),
        ("quality_for_file", "EqualTo(_source_file,yellow_tripdata_2025-01.parquet)"),
        ("check_rejection_rate", "StringContains(_source_file,2025-01)"),
        ("airport_trip_earnings", "In(pulocationid"),
        ("check_month_loaded", "In(_source_file"),
        ("usage_rollup", "EqualTo(warehouse_name,TRIPS_WH)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, plan_of, name, pushed):
    plan = plan_of(get_named_queries()[name](spark, small_dir))
    assert any(pushed in filters for filters in re.findall(r"PushedFilters: .*", plan))


@pytest.mark.parametrize(
    "name",
    [
        "airport_trip_earnings",
        "daily_revenue_trend",
        "extra_quality_gates",
        "month_distribution_drift",
        "next_pickup_wait",
        "orphan_key_report",
        "route_matrix",
        "threshold_sensitivity",
        "top_demand",
        "trips_in_progress",
        "vendor_rate_revenue_cube",
    ],
)
def test_trips_are_scanned_once_without_shuffle_joins(spark, small_dir, plan_of, name):
    plan = plan_of(get_named_queries()[name](spark, small_dir))
    assert len(re.findall(r"Location: .*yellow_tripdata", plan)) == 1
    slow_op_pattern = re.compile(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|Python|Pandas"
    )
    assert not [op for op in parse_plan_operators(plan) if slow_op_pattern.search(op)]


@pytest.mark.parametrize(
    ("size", "join"), [(5, "BroadcastHashJoin"), (6, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_max_rows(spark, set_conf, plan_of, size, join):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    right_df = combine.broadcast_if_small(spark.range(size), max_rows=5)
    assert join in parse_plan_operators(
        plan_of(spark.range(100).join(right_df.select("id"), "id"))
    )


@pytest.mark.parametrize("name", ["duplicate_trip_audit", "reversal_matching"])
def test_audit_prefilters_avoid_shuffle_joins_and_stay_correct_when_saturated(
    spark, rough_dir, set_conf, plan_of, monkeypatch, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(combine, "_FILTER_WORDS", 2)
    audit_df = get_named_queries()[name](spark, rough_dir)
    assert [op for op in parse_plan_operators(plan_of(audit_df)) if "Join" in op] == [
        "BroadcastHashJoin"
    ]
    assert_matches_sql(audit_df, definition(name), rough_dir)


def test_unique_key_check_uses_single_pass_without_expand(
    spark, small_dir, plan_of, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        gates, "cut_lineage", lambda df: checkpointed_dfs.append(df) or cut_lineage(df)
    )
    result_df = gates.check_unique_key_overall(DataFolder(spark, small_dir).facts())
    assert len(checkpointed_dfs) == 1 and "Expand" not in parse_plan_operators(
        plan_of(checkpointed_dfs[0])
    )
    assert "yellow_tripdata" not in plan_of(result_df)


def test_reconcile_counts_covers_six_tables_in_three_trip_scans(
    spark, small_dir, plan_of
):
    plan = plan_of(get_named_queries()["reconcile_counts"](spark, small_dir))
    assert len(re.findall(r"Location: .*yellow_tripdata", plan)) == 3


def test_small_month_writes_one_file_regardless_of_task_count(
    spark, small_dir, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 64)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts_df = get_named_queries()["fct_trips"](spark, small_dir)
    assert (
        len(facts_df.inputFiles()) == facts_df.select(tables.MONTH).distinct().count()
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("top_demand", [("demand_rank", "ascending")]),
        ("quality_for_file", [("status", "ascending")]),
        (
            "load_history",
            [("last_load_time", "descending"), ("file_name", "ascending")],
        ),
    ],
)
def test_reports_are_sorted(spark, medium_dir, name, order):
    report = get_named_queries()[name](spark, medium_dir).toArrow()
    assert report.num_rows > 1
    assert report == report.sort_by(order)
