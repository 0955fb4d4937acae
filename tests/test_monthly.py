"""Tests for the monthly job, its quality gates, corrections and the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.trips import make_monthly_trips, make_raw_df, trip, write_trips
from tripmill import Inbox, ShareGate, Warehouse, cli
from tripmill.config import DEFAULT_SETTINGS
from tripmill.definitions import definition
from tripmill.model import marts
from tripmill.model.facts import fct_trips
from tripmill.plans import corrections, monthly, queries
from tripmill.sources import tables

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def loaded(warehouse: Warehouse, rows: list[dict]) -> Warehouse:
    warehouse.append(tables.RAW_TRIPS, make_raw_df(warehouse.spark, rows))
    return warehouse


def list_table_files(warehouse: Warehouse, *target_tables: tables.Table) -> set[Path]:
    table_dirs = (
        Path(warehouse.location(table).removeprefix("file:")) for table in target_tables
    )
    return {file for table_dir in table_dirs for file in table_dir.rglob("*.parquet")}


def test_run_month_publishes_source_file(spark, rough_dir):
    june_sql = """
        SELECT *, 'yellow_tripdata_2025-06.parquet' AS _source_file, DATE '2025-08-01' AS _loaded_at
        FROM trip_file_standard
    """

    def query_totals(relation: str, amount_column: str = "NULL") -> tuple:
        relation_sql = definition(relation).replace(
            "2025-04-01', INTERVAL", "2025-07-01', INTERVAL"
        )
        sql = f"WITH yellow_tripdata AS ({june_sql}) SELECT count(*), sum({amount_column}) FROM ({relation_sql})"
        return tuple(run_sql(sql, rough_dir).to_pylist()[0].values())

    raw_sql = f"FROM yellow_tripdata UNION ALL BY NAME {june_sql}"
    raw_totals_sql = f"SELECT count(*), sum(total_amount) FROM ({raw_sql})"
    expected = {
        "raw": tuple(run_sql(raw_totals_sql, rough_dir).to_pylist()[0].values()),
        "flagged": query_totals("flag_trips", "total_amount"),
        "enriched": query_totals("enrich_trips", "total_amount"),
        "fct_trips": query_totals("fct_trips", "total_amount"),
        "dim_date": (181, None),
        "dim_zone": query_totals("dim_zone"),
        "dim_payment_type": (7, None),
        "dim_rate_code": (7, None),
        "dim_vendor": (4, None),
        "mart_daily_revenue": query_totals("mart_daily_revenue", "total_revenue"),
        "mart_zone_hourly_demand": query_totals(
            "mart_zone_hourly_demand", "total_revenue"
        ),
        "mart_data_quality": query_totals("mart_data_quality"),
    }
    actual = {
        name: tuple(totals)
        for name, *totals in queries.run_month(spark, rough_dir).collect()
    }
    assert actual == {name: pytest.approx(totals) for name, totals in expected.items()}


def test_batched_backfill_matches_sequential_monthly_runs(spark, tmp_path):
    rows = make_monthly_trips("2025-01", 9, 1) + make_monthly_trips("2025-02", 10, 1)
    rows += make_monthly_trips("2025-03", 2, 2)
    batched_warehouse, sequential_warehouse = (
        loaded(Warehouse(spark, str(tmp_path / name)), rows) for name in "ab"
    )
    # Simulate an earlier March run whose stricter threshold produced different statuses.
    for warehouse in (batched_warehouse, sequential_warehouse):
        monthly.process_month(
            warehouse, "2025-03", replace(DEFAULT_SETTINGS, max_trip_duration_min=1)
        )

    results = monthly.backfill_months(batched_warehouse, "2025-01", "2025-04")
    assert [result.outcome for result in results] == [
        "too_many_rejects",
        "published",
        "too_many_rejects",
        "month_missing",
    ]
    assert results[0].figures == {"nb_rows": 10, "nb_rejected": 1, "rejected_pct": 10}
    assert (
        monthly.backfill_months(
            sequential_warehouse, "2025-01", "2025-04", months_per_pass=1
        )
        == results
    )
    for table in monthly.TRIP_TABLES + tables.MARTS:
        assert_same_rows(
            batched_warehouse.read(table), sequential_warehouse.read(table)
        )
    assert spark.table(f"{batched_warehouse.name}_staging.stg_trips").count() == len(
        rows
    )


def test_failed_gates_leave_downstream_tables_unchanged(warehouse, monkeypatch):
    loaded(
        warehouse,
        make_monthly_trips("2025-01", 5) + make_monthly_trips("2025-02", 19, 1),
    )
    assert monthly.process_month(warehouse, JANUARY).published

    all_files = list_table_files(warehouse, *tables.ALL)
    assert (
        monthly.process_month(warehouse, "2025-03").failed_gate == "check_month_loaded"
    )
    assert list_table_files(warehouse, *tables.ALL) == all_files

    downstream_tables = (
        tables.ENRICHED,
        tables.FACTS,
        *tables.DIMENSIONS,
        *tables.MARTS,
    )
    downstream_files = list_table_files(warehouse, *downstream_tables)
    mart_files = list_table_files(warehouse, *tables.MARTS)
    rejection_rate_settings = replace(DEFAULT_SETTINGS, max_rejected_pct=5)
    assert (
        monthly.process_month(warehouse, FEBRUARY, rejection_rate_settings).failed_gate
        == "check_rejection_rate"
    )
    daily_volume_settings = replace(DEFAULT_SETTINGS, min_day_share=0.25)
    assert (
        monthly.process_month(warehouse, FEBRUARY, daily_volume_settings).outcome
        == "thin_days"
    )
    assert list_table_files(warehouse, *downstream_tables) == downstream_files

    custom_gate_settings = replace(
        DEFAULT_SETTINGS,
        extra_gates=(ShareGate("off_map", "NOT pickup_zone_known", 50),),
    )
    result = monthly.process_month(warehouse, FEBRUARY, custom_gate_settings)
    assert (result.outcome, result.figures["gate_name"]) == (
        "custom_gate_failed",
        "off_map",
    )

    monkeypatch.setattr(monthly, "fct_trips", lambda df: fct_trips(df.union(df)))
    result = monthly.process_month(warehouse, FEBRUARY)
    assert (result.outcome, result.figures) == (
        "duplicate_keys",
        {"nb_rows": 38, "nb_keys": 19},
    )
    assert list_table_files(warehouse, *tables.MARTS) == mart_files


def test_run_month_publishes_all_stored_facts_and_is_idempotent(
    spark, warehouse, tmp_path
):
    corrections.recompute_facts(
        warehouse, make_raw_df(spark, make_monthly_trips("2025-01", 7)), [JANUARY]
    )
    write_trips(
        tmp_path / "yellow_tripdata_2025-02.parquet", make_monthly_trips("2025-02", 5)
    )
    output_tables = monthly.TRIP_TABLES + tables.DIMENSIONS + tables.MARTS
    snapshots = []
    for _ in range(2):
        assert monthly.run_month(warehouse, Inbox(str(tmp_path)), FEBRUARY).published
        snapshots.append(
            {table: warehouse.read(table).toArrow() for table in output_tables}
        )
        snapshots[-1]["january"] = warehouse.files(tables.DEMAND_SUMMARY, JANUARY)
    first, second = snapshots
    for mart in (tables.DAILY_REVENUE, tables.ZONE_HOURLY_DEMAND):
        assert sum(first[mart]["nb_trips"].to_pylist()) == 12
    for table in output_tables:
        assert_same_rows(first[table], second[table])
    assert first["january"] == second["january"]


def test_publish_raises_before_quality_gates_run(warehouse):
    with pytest.raises(RuntimeError, match="clean"):
        monthly.MonthlyRun(warehouse, [JANUARY]).publish()


def test_late_arriving_files_restate_only_affected_months_and_refresh_marts(
    spark, warehouse
):
    initial_rows = make_monthly_trips("2025-01", 4) + make_monthly_trips("2025-02", 4)
    monthly.backfill_months(loaded(warehouse, initial_rows), JANUARY, FEBRUARY)
    january_files = {
        file
        for file in list_table_files(warehouse, tables.FACTS)
        if str(JANUARY) in str(file)
    }

    late_rows = [
        initial_rows[-1] | {"_source_file": "resent_2025-02.parquet"},
        trip("2025-02-20 10:00:00", _source_file="resent_2025-02.parquet"),
        trip(_source_file="undated.parquet"),
    ]
    existing_raw_df = warehouse.read(tables.RAW_TRIPS)
    restated_months = corrections.restate_after_late_files(
        warehouse, existing_raw_df, make_raw_df(spark, late_rows)
    )
    assert restated_months == [FEBRUARY]
    facts_df = warehouse.read(tables.FACTS)
    assert facts_df.count() == 9
    assert january_files < list_table_files(warehouse, tables.FACTS)
    dates_df = warehouse.read(tables.DIM_DATE)
    zones_df = warehouse.read(tables.DIM_ZONE)
    assert_same_rows(
        warehouse.read(tables.DAILY_REVENUE),
        marts.mart_daily_revenue(facts_df, dates_df),
    )
    assert_same_rows(
        warehouse.read(tables.ZONE_HOURLY_DEMAND),
        marts.mart_zone_hourly_demand(facts_df, zones_df),
    )


def test_cli_runs_monthly_pipeline_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "zones.csv").write_text("LocationID,Borough,Zone\n10,North,Docks\n")
    write_trips(
        tmp_path / "yellow_tripdata_2025-01.parquet",
        make_monthly_trips("2025-01", 19, 1),
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    load_args = ["--inbox", str(tmp_path), *warehouse_args]

    def run_cli(*args: str) -> tuple[int, str]:
        return cli.main(args), capsys.readouterr().out

    assert (
        run_cli("load-zones", str(tmp_path / "zones.csv"), *warehouse_args)[0]
        == cli.DONE
    )
    assert run_cli("run-month", "2025-01", *load_args) == (
        cli.DONE,
        "2025-01 published\n",
    )
    assert (
        "skipped: 0 rows added, 20 held"
        in run_cli("load-month", "2025-01", *load_args)[1]
    )
    write_trips(tmp_path / "late_2025-03.parquet", [trip()])
    file_names = ("late_2025-03.parquet", "yellow_tripdata_2025-01.parquet")
    assert (
        run_cli("load-files", *file_names, *load_args)[1]
        == "1 rows added, 1 file(s) skipped\n"
    )
    assert "Docks" in run_cli("show-report", *warehouse_args)[1]
    assert (
        run_cli("load-zones", str(tmp_path / "absent.csv"), *warehouse_args)[0]
        == cli.REFUSED
    )
    assert run_cli("run-month", "2025-02", *load_args)[0] == cli.REFUSED
    assert run_cli(
        "backfill", "2025-01", "2025-01", "--max-rejected-pct", "5", *warehouse_args
    ) == (
        cli.REFUSED,
        "2025-01 too_many_rejects nb_rows=20 nb_rejected=1 rejected_pct=5.0\n",
    )
    with pytest.raises(SystemExit):
        run_cli("replay", "2025-13", *warehouse_args)


def test_cli_writes_named_query_result_to_parquet(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "check_month_loaded", small_dir, "--output", output_path])
        == cli.DONE
    )
    assert spark.read.parquet(output_path).count() == 9
