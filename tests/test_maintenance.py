"""Tests for warehouse maintenance: verification, source file withdrawal and table compaction."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows
from tests.trips import (
    make_monthly_trips,
    make_raw_df,
    collect_sorted_rows,
    trip,
    write_trips,
)
from tests.work import measured, measure_shuffle_bytes, generate_distinct_trips
from tripmill import Warehouse, cli, schemas, session
from tripmill.model.facts import build_facts_from_raw
from tripmill.plans import monthly
from tripmill.plans.withdrawal import withdraw_files
from tripmill.quality.verification import verify_warehouse
from tripmill.sources import filesystem, loader, tables
from tripmill.sources.compaction import compact_table

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
NOTES_TABLE = tables.Table(
    "marts", "notes", "A test's rows", {"month": "date", "n": "bigint"}, "month"
)


def list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root.removeprefix("file:")).rglob("part-*.parquet"))


def test_verify_passes_after_backfill_and_detects_missing_and_duplicate_facts(
    spark, warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.root]
    file_name = "yellow_tripdata_2025-01.parquet"
    write_trips(tmp_path / file_name, make_monthly_trips("2025-01", 19, 1) * 2)
    cli.main(["load-month", "2025-01", "--inbox", str(tmp_path), *warehouse_args])
    warehouse.append(
        tables.RAW_TRIPS, make_raw_df(spark, make_monthly_trips("2025-02", 3))
    )
    monthly.backfill_months(warehouse, JANUARY, FEBRUARY)
    files_before = list_parquet_files(warehouse)
    assert cli.main(["verify", "--file", file_name, *warehouse_args]) == cli.DONE
    stdout = capsys.readouterr().out
    assert (
        "13 of 13 checks passed" in stdout
        and "|loaded|" in stdout
        and "distance_out" in stdout
    )
    assert list_parquet_files(warehouse) == files_before

    february_df = warehouse.read(tables.FACTS, [FEBRUARY])
    warehouse.replace_months(
        tables.FACTS, february_df.union(february_df), [JANUARY, FEBRUARY]
    )
    assert collect_sorted_rows(
        verify_warehouse(warehouse).filter("NOT passed").drop("passed")
    ) == [
        ("daily_mart", "2025-01", 0, 19),
        ("daily_mart", "2025-02", 6, 3),
        ("demand_mart", "all", 6, 22),
        ("facts", "2025-01", 19, 0),
        ("facts", "2025-02", 3, 6),
        ("unique_key", "all", 6, 3),
    ]
    assert cli.main(["verify", *warehouse_args]) == cli.REFUSED


def test_clean_and_verify_shuffle_only_hashes_for_unique_trips(spark, warehouse):
    raw_df = generate_distinct_trips(spark, 20_000).union(
        generate_distinct_trips(spark, 40)
    )
    warehouse.append(tables.RAW_TRIPS, raw_df)
    with measured(spark) as clean_metrics:
        run = monthly.MonthlyRun(warehouse, [JANUARY]).clean()
    run.publish()
    with measured(spark) as verify_metrics:
        check_results = dict(
            collect_sorted_rows(verify_warehouse(warehouse), "check_name", "passed")
        )
    assert all(check_results.values()) and len(check_results) == 8
    assert (
        max(clean_metrics.shuffled_bytes, verify_metrics.shuffled_bytes)
        < 30 * raw_df.count()
    )


def test_withdraw_files_matches_loading_only_remaining_files(spark, tmp_path):
    resent_metadata = {
        "_source_file": "inbox/resent_2025-01.parquet",
        "_loaded_at": datetime(2025, 9, 1),
    }
    withdrawn_rows = [
        trip(),
        trip(vendorid=None),
        trip("2025-02-01"),
        trip(_source_file="undated"),
    ]
    remaining_rows = [
        trip(payment_type=2, tip_amount=0.0, **resent_metadata),
        trip(_source_file=None),
    ]
    remaining_rows.append(trip("2025-03-01"))
    actual_warehouse, expected_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("whole", "clean")
    )
    for warehouse, rows in (
        (actual_warehouse, withdrawn_rows + remaining_rows),
        (expected_warehouse, remaining_rows),
    ):
        history_path = write_trips(
            tmp_path / f"{len(rows)}.parquet", rows, schemas.RAW_TRIPS
        )
        assert (
            cli.main(["import-history", history_path, "--warehouse", warehouse.root])
            == cli.DONE
        )
    march_files = actual_warehouse.files(tables.FACTS, date(2025, 3, 1))

    file_names = {row["_source_file"] for row in withdrawn_rows}
    changes_df = withdraw_files(actual_warehouse, file_names)
    assert collect_sorted_rows(
        changes_df, "change_type", "tip_before", "file_after", "payment_after"
    ) == [
        ("deleted", 3, None, None),
        ("deleted", 3, None, None),
        ("replaced", 3, resent_metadata["_source_file"], 2),
    ]
    assert actual_warehouse.files(tables.FACTS, date(2025, 3, 1)) == march_files
    assert withdraw_files(actual_warehouse, [*file_names, "absent"]).isEmpty()
    for table in monthly.TRIP_TABLES + tables.MARTS:
        assert_same_rows(actual_warehouse.read(table), expected_warehouse.read(table))


def test_rebuild_shuffles_only_keys_and_duplicates(spark, warehouse):
    raw_df = generate_distinct_trips(spark, 20_000).union(
        generate_distinct_trips(spark, 40)
    )
    loader.import_raw(warehouse, raw_df)
    with measured(spark) as metrics:
        monthly.rebuild_without_gates(warehouse)
    assert metrics.shuffled_bytes < measure_shuffle_bytes(raw_df) / 2
    assert_same_rows(warehouse.read(tables.FACTS), build_facts_from_raw(raw_df))


def append_small_files(
    warehouse: Warehouse, month: date, num_rows: int, files: int
) -> None:
    value_col = expr("if(id % 7 = 0, NULL, xxhash64(id)) AS n")
    ids_df = warehouse.spark.range(num_rows, numPartitions=files)
    warehouse.append(NOTES_TABLE, ids_df.select(lit(month).alias("month"), value_col))


def test_compaction_meets_target_file_size_and_skips_compacted_partitions(warehouse):
    append_small_files(warehouse, JANUARY, 40_000, files=40)
    append_small_files(warehouse, FEBRUARY, 10, files=1)
    expected_rows = collect_sorted_rows(warehouse.read(NOTES_TABLE))
    february_files = warehouse.files(NOTES_TABLE, FEBRUARY)
    assert compact_table(warehouse, NOTES_TABLE, 100_000) == [JANUARY]
    assert (
        len(warehouse.files(NOTES_TABLE, JANUARY))
        == 3
        == len(list_parquet_files(warehouse)) - 1
    )
    assert compact_table(warehouse, NOTES_TABLE, 100_000) == []
    assert (
        collect_sorted_rows(warehouse.read(NOTES_TABLE)) == expected_rows
        and warehouse.files(NOTES_TABLE, FEBRUARY) == february_files
    )


def test_compaction_uses_one_task_per_month_without_shuffle_or_sort(spark, warehouse):
    for month in (JANUARY, FEBRUARY):
        append_small_files(warehouse, month, 30, files=3)
    expected_rows = collect_sorted_rows(warehouse.read(NOTES_TABLE))
    with measured(spark) as metrics:
        assert compact_table(warehouse, NOTES_TABLE) == [JANUARY, FEBRUARY]
    # Part file names identify the job and task that wrote them.
    assert (
        len({file.name for file in list_parquet_files(warehouse)})
        == 2
        == len(list_parquet_files(warehouse))
    )
    assert (metrics.shuffled_bytes, metrics.writer_memory) == (0, 0)
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == expected_rows


def test_compaction_splits_oversized_file(warehouse):
    append_small_files(warehouse, JANUARY, 40_000, files=1)
    assert compact_table(warehouse, NOTES_TABLE, 100_000) == [JANUARY]
    assert len(warehouse.files(NOTES_TABLE, JANUARY)) == 3


@pytest.mark.parametrize("deleted", ["nothing", "one file", "the month"])
def test_compaction_interrupted_during_overwrite_loses_no_rows(
    warehouse, monkeypatch, deleted
):
    append_small_files(warehouse, JANUARY, 30, files=3)
    expected_rows = collect_sorted_rows(warehouse.read(NOTES_TABLE))

    def simulate_crash(*_) -> None:
        file = Path(warehouse.files(NOTES_TABLE, JANUARY)[0].path.removeprefix("file:"))
        if deleted == "one file":
            file.unlink()
        if deleted == "the month":
            shutil.rmtree(file.parent)
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_insert_overwrite", simulate_crash)
        compact_table(warehouse, NOTES_TABLE)
    reopened_warehouse = warehouse.reopened()
    assert collect_sorted_rows(reopened_warehouse.read(NOTES_TABLE)) == expected_rows
    compact_table(reopened_warehouse, NOTES_TABLE)
    assert (
        collect_sorted_rows(reopened_warehouse.read(NOTES_TABLE)) == expected_rows
        and len(list_parquet_files(reopened_warehouse)) == 1
    )


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_partition_rewrite_recovers_from_crash_during_file_moves(
    warehouse, monkeypatch, moves
):
    append_small_files(warehouse, JANUARY, 30, files=3)
    ids_df = warehouse.spark.range(8, numPartitions=4)
    replacement_df = ids_df.select(lit(JANUARY), "id").toDF(*NOTES_TABLE.schema)
    original_move = filesystem.move
    completed_moves = []

    def move_then_crash(*args) -> None:
        if len(completed_moves) < moves:
            completed_moves.append(original_move(*args))
        if len(completed_moves) == moves:
            raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "move", move_then_crash)
        warehouse.rewrite_partitions(NOTES_TABLE, replacement_df)
    assert collect_sorted_rows(
        warehouse.reopened().read(NOTES_TABLE)
    ) == collect_sorted_rows(replacement_df)
    assert len(list_parquet_files(warehouse)) == 4


def test_scratch_space_cleans_up_its_directories_and_databases_on_exit(spark):
    outer_df = session.materialize(spark.range(3))
    with session.scratch_space():
        (warehouse,) = session.run_concurrently(spark, lambda: Warehouse.scratch(spark))
        append_small_files(warehouse, JANUARY, 3, files=1)
        assert list_parquet_files(warehouse)
    assert not list_parquet_files(warehouse) and not spark.catalog.databaseExists(
        f"{warehouse.name}_marts"
    )
    assert outer_df.count() == 3
