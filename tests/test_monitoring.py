"""Tests for load ledger reports, focusing on time range boundaries."""

from datetime import datetime, timedelta

import pytest

from tests.trips import collect_sorted_rows, trip, write_trips
from tripmill.functions.literals import create_literal_df
from tripmill.monitoring import reports
from tripmill.sources import loader
from tripmill.sources.files import SourceFile
from tripmill.sources.tables import LOAD_LEDGER


def day(offset_days: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=offset_days)


def make_ledger_df(spark, attempts):
    rows = [
        (name, "trips", day(offset_days), status, 0, 0, 0, None)
        for name, offset_days, status in attempts
    ]
    return create_literal_df(spark, rows, LOAD_LEDGER.schema)


def test_load_history_matches_full_file_names_in_half_open_range(spark):
    attempts = [
        ("a.csv", 0),
        ("a.csv", 1),
        ("a.csv", 3),
        ("a.csv\n", 2),
        ("xa.csv", 2),
        ("b.csv", 2),
    ]
    ledger_df = make_ledger_df(spark, [(*attempt, None) for attempt in attempts])
    history_df = reports.load_history(
        ledger_df, "trips", r"a\.csv|b\.csv", as_of=day(3), days=2
    )
    assert collect_sorted_rows(history_df, "file_name", "last_load_time") == [
        ("a.csv", day(1)),
        ("b.csv", day(2)),
    ]


@pytest.mark.parametrize("failures_per_task", [3, 1000])
def test_unresolved_failures_are_counted_once_regardless_of_partitioning(
    spark, failures_per_task
):
    attempts = [
        ("stuck", offset_days, "failed") for offset_days in [*range(20), 19, 19]
    ] + [
        ("stuck", 4, "loaded"),
        ("tied", 1, "failed"),
        ("tied", 1, "loaded"),
        ("never", 1, "failed"),
        ("never", 2, "LOADED"),
        ("skipped", 1, None),
    ]
    outstanding_df = reports.outstanding_loads(
        make_ledger_df(spark, attempts), 3, failures_per_task
    )
    assert collect_sorted_rows(outstanding_df.drop("table_name")) == [
        ("never", None, 1, day(1), day(1), False),
        ("stuck", day(4), 15, day(5), day(19), True),
    ]


def test_failed_load_is_outstanding_until_retry_succeeds(warehouse, tmp_path):
    source_file = SourceFile("late.parquet", str(tmp_path / "late.parquet"))
    with pytest.raises(loader.LoadAborted):
        loader.load_new_files(warehouse, [source_file], loaded_at=day(0))
    assert reports.outstanding_loads(warehouse.read(LOAD_LEDGER)).count() == 1

    write_trips(tmp_path / "late.parquet", [trip()])
    loader.load_new_files(warehouse, [source_file], loaded_at=day(1))
    assert reports.outstanding_loads(warehouse.read(LOAD_LEDGER)).isEmpty()
