"""Tests for ingesting trip Parquet files and zone lookup CSVs."""

import csv
import math
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_matches_sql, run_sql
from tests.trips import (
    make_monthly_trips,
    make_raw_zones_df,
    collect_sorted_rows,
    trip,
    write_trips,
)
from tripmill import Inbox, Warehouse, schemas
from tripmill.definitions import definition
from tripmill.functions.literals import create_literal_df
from tripmill.sources import conform, loader, queries, tables, zone_lists
from tripmill.sources.csv_lines import read_lines
from tripmill.sources.files import SourceFile


def make_delivery(directory, name: str, **columns) -> SourceFile:
    pq.write_table(pa.table(columns), directory / name)
    return SourceFile(name, str(directory / name))


def test_load_with_schema_drift_preserves_all_rows(spark, rough_dir):
    raw_df = queries.load_files_with_schema_drift(spark, rough_dir)
    assert raw_df.dtypes == list(schemas.RAW_TRIPS.items())
    assert raw_df.select("_source_file", "_loaded_at").dropna().distinct().count() == 2
    expected_sql = """
        SELECT *, 'yellow_tripdata_2025-06.parquet' AS _source_file FROM trip_file_standard
        UNION ALL BY NAME
        SELECT * EXCLUDE (dispatch_note) REPLACE (
                round(passenger_count)::BIGINT AS passenger_count,
                round(ratecodeid)::BIGINT AS ratecodeid),
            'yellow_tripdata_2024-10.parquet' AS _source_file
        FROM trip_file_legacy
    """
    assert_matches_sql(raw_df.drop("_loaded_at"), expected_sql, rough_dir)


def test_load_matches_columns_case_insensitively_and_casts_types(warehouse, tmp_path):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 7)
    source_file = make_delivery(
        tmp_path,
        "it's 100% = odd.parquet",
        VendorID=pa.array([1, 2, 3], pa.int32()),
        Passenger_Count=[1.5, 2.5, -0.5],
        RatecodeID=[" 1 ", "+2.5", None],
        fare_amount=["12.50", " -3", None],
        tpep_pickup_datetime=[dst_gap_time.replace(tzinfo=timezone.utc)] * 3,
        remark=["a", "b", "c"],
    )
    assert loader.load_new_files(warehouse, [source_file, source_file]).rows_added == 3
    columns = ("vendorid", "passenger_count", "ratecodeid", "fare_amount", "tip_amount")
    raw_df = warehouse.read(tables.RAW_TRIPS)
    assert collect_sorted_rows(raw_df, *columns) == [
        (1, 2, 1, 12.5, None),
        (2, 3, 3, -3, None),
        (3, -1, None, None, None),
    ]
    assert set(collect_sorted_rows(raw_df, "_source_file", "tpep_pickup_datetime")) == {
        (source_file.name, dst_gap_time)
    }

    loader.delete_file_rows(warehouse, source_file.name)
    assert loader.load_new_files(warehouse, [source_file]).skipped == (
        source_file.name,
    )
    assert warehouse.read(tables.RAW_TRIPS).isEmpty()
    assert loader.truncate_and_reload(warehouse, [source_file]).rows_added == 3


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_values_are_reported_and_fail_the_cast(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    # Synthetic values, deliberately malformed.
    invalid_values = [
        "",
        " ",
        "1e3",
        ".5",
        "5.",
        "12,50",
        "NaN",
        "１２",
        "7\n",
        "\t7",
        "--1",
    ]
    rows = [(text, 1.0, None) for text in invalid_values] + [
        ("7", math.nan, None),
        ("x", 1e30, True),
    ]
    source_df = create_literal_df(
        spark, rows, {"fare": "string", "riders": "double", "zone": "boolean"}
    )
    target_schema = {"fare": "double", "riders": "bigint", "zone": "bigint"}
    assert set(
        collect_sorted_rows(conform.invalid_value_report(source_df, target_schema))
    ) == {
        *(("fare", text, 1, 1) for text in invalid_values),
        ("riders", "NaN", 1, 1),
        ("fare", "x", 1, 0),
        ("riders", "1.0E30", 1, 0),
        ("zone", "true", 1, 0),
    }
    with pytest.raises(SparkRuntimeException, match="bad value in"):
        conform.conform_schema(source_df, target_schema).collect()


def test_aborted_load_writes_only_ledger_entries(warehouse, tmp_path):
    valid_file = make_delivery(tmp_path, "good.parquet", fare_amount=[1.0, 2.0])
    # Both corrupt files are synthetic.
    invalid_file = make_delivery(
        tmp_path, "damaged.parquet", fare_amount=["1", "n/a", "n/a"]
    )
    (tmp_path / "torn.parquet").write_text("not Parquet")

    with pytest.raises(
        loader.LoadAborted, match='damaged.parquet: fare_amount cannot hold "n/a"'
    ):
        loader.load_new_files(warehouse, [valid_file, invalid_file])
    with pytest.raises(loader.LoadAborted, match="torn.parquet"):
        loader.load_new_files(
            warehouse, [Inbox(str(tmp_path)).delivery("torn.parquet")]
        )

    assert warehouse.read(tables.RAW_TRIPS).isEmpty()
    columns = ("file_name", "status", "row_count", "row_parsed", "error_count")
    assert collect_sorted_rows(warehouse.read(tables.LOAD_LEDGER), *columns) == [
        ("damaged.parquet", "failed", 0, 3, 2),
        ("good.parquet", "failed", 0, 2, 0),
        ("torn.parquet", "failed", 0, None, None),
    ]
    assert loader.load_new_files(warehouse, [valid_file]).added == {"good.parquet": 2}


def test_retry_overwrites_interrupted_load_even_with_empty_file(warehouse, tmp_path):
    original_file = SourceFile(
        "late.parquet", write_trips(tmp_path / "first.parquet", [trip()])
    )
    loader.validate_and_write_files(warehouse, [original_file])
    resent_file = SourceFile(
        "late.parquet", write_trips(tmp_path / "second.parquet", [])
    )
    assert loader.load_new_files(warehouse.reopened(), [resent_file]).added == {
        "late.parquet": 0
    }
    assert collect_sorted_rows(loader.read_load_metrics(warehouse, "late.parquet")) == [
        (0, 0, 1)
    ]
    with pytest.raises(ValueError, match="one name"):
        loader.load_new_files(warehouse, [original_file, resent_file])


def test_archive_is_treated_as_loaded_and_read_only(spark, tmp_path):
    archive_path = write_trips(
        tmp_path / "old.parquet", make_monthly_trips("2025-01", 3), schemas.RAW_TRIPS
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), archives={tables.RAW_TRIPS: archive_path}
    )
    inbox = Inbox(str(tmp_path))
    write_trips(tmp_path / "yellow_tripdata_2025-01.parquet", [trip()])
    assert loader.load_month(warehouse, inbox, "2025-01").outcome == "skipped"
    with pytest.raises(FileNotFoundError):
        loader.load_month(warehouse, inbox, "2025-02")
    with pytest.raises(ValueError, match="archive"):
        loader.truncate_raw(warehouse)
    with pytest.raises(ValueError, match="archive"):
        loader.delete_file_rows(warehouse, "yellow_tripdata_2025-01.parquet")
    assert warehouse.read(tables.RAW_TRIPS).count() == 3


def accepted_zone_lines(data_dir: str) -> list[tuple]:
    """Return rows from valid zone files in file and line order, parsed with Python's CSV reader."""
    lines_by_file = defaultdict(list)
    for line in run_sql(
        "FROM zone_csv_lines ORDER BY file_name, line_no", data_dir
    ).to_pylist():
        lines_by_file[line["file_name"]].append(line["line_text"])
    valid_rows = []
    for file_name, (header, *lines) in lines_by_file.items():
        records = csv.DictReader([header.lower(), *lines])
        rows = [
            [record.get(column) or None for column in schemas.ZONE_FILE]
            for record in records
        ]
        if all(key is None or key.isdigit() for key, *_ in rows):
            valid_rows += [
                (key and int(key), *attributes, file_name) for key, *attributes in rows
            ]
    return valid_rows


def test_zone_csv_load_matches_python_csv_reader(spark, rough_dir):
    loaded_df = queries.load_zone_csv(spark, rough_dir).filter("_loaded_at IS NOT NULL")
    assert sorted(collect_sorted_rows(loaded_df.drop("_loaded_at")), key=str) == sorted(
        accepted_zone_lines(rough_dir), key=str
    )


def test_zone_upsert_keeps_last_row_per_key(spark, rough_dir):
    lookup = run_sql(
        "SELECT locationid, borough, zone, service_zone FROM taxi_zone_lookup",
        rough_dir,
    )
    zones_before = {
        key: attributes
        for key, *attributes in (row.values() for row in lookup.to_pylist())
    }
    updates = accepted_zone_lines(rough_dir)
    zones_after = zones_before | {
        key: attributes for key, *attributes, _ in updates if key is not None
    }
    pickup_zone_keys = run_sql(definition("fct_trips"), rough_dir)[
        "pickup_zone_key"
    ].to_pylist()

    def get_change_type(key: int) -> str:
        if key not in zones_before:
            return "inserted"
        return "unchanged" if zones_before[key] == zones_after[key] else "updated"

    columns = (
        "zone_key",
        "borough",
        "zone_name",
        "service_zone",
        "change_type",
        "nb_trips",
    )
    assert collect_sorted_rows(
        queries.upsert_zone_lookup(spark, rough_dir), *columns
    ) == [
        (key, *zones_after[key], get_change_type(key), pickup_zone_keys.count(key))
        for key in sorted(zones_after)
    ]


def test_zone_csv_load_and_upsert_are_idempotent(spark, warehouse, tmp_path):
    # Synthetic CSVs with deliberately inconsistent field counts and malformed values.
    csv_contents = {
        "a list+1.csv": (
            '\ufeffZONE,x,"LocationID"\r\n"Mill, ""Old""",,1,surplus\r\n\r\n N/A ,"",2\r\n""\r\n'
        ),
        "b.csv": "locationid,zone,borough\n2,First,North\n2,Last\n3,Docks,South\n",
        "c.csv": "locationid,zone\n4,Fine\n1.5,Half\n",
    }
    for name, text in csv_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    paths = [str(tmp_path / name) for name in csv_contents]
    assert collect_sorted_rows(
        zone_lists.read_zone_csv(spark, paths[:1]), "locationid", "zone"
    ) == [
        (None, None),
        (1, 'Mill, "Old"'),
        (2, " N/A "),
    ]

    warehouse.rebuild_table(
        tables.RAW_ZONES,
        make_raw_zones_df(spark, (1, "North", "Mill"), (9, "East", "Fen")),
    )
    ledger_df = zone_lists.load_zone_lists(warehouse, read_lines(spark, paths))
    assert collect_sorted_rows(ledger_df, "file_name", "status", "row_count") == [
        ("a list+1.csv", "loaded", 3),
        ("b.csv", "loaded", 3),
        ("c.csv", "failed", 0),
    ]
    changes = dict(collect_sorted_rows(zone_lists.upsert_zones(warehouse)))
    assert changes == {1: "updated", 2: "inserted", 3: "inserted", 9: "unchanged"}
    zone_rows = collect_sorted_rows(warehouse.read(tables.RAW_ZONES))
    assert zone_rows[1][:3] == (2, None, "Last")

    rerun_ledger_df = zone_lists.load_zone_lists(warehouse, read_lines(spark, paths))
    assert collect_sorted_rows(rerun_ledger_df, "file_name") == [("c.csv",)]
    assert set(
        collect_sorted_rows(zone_lists.upsert_zones(warehouse), "change_type")
    ) == {("unchanged",)}
    assert collect_sorted_rows(warehouse.read(tables.RAW_ZONES)) == zone_rows


def test_read_lines_preserves_order_across_input_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 64)
    lines = [str(n) if n % 5 == 0 else "" for n in range(400)]
    (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
    actual = collect_sorted_rows(
        read_lines(spark, [str(tmp_path / "long.csv")]), "line_no", "line_text"
    )
    assert [text for _, text in actual] == lines
    assert len({line_no for line_no, _ in actual}) == len(lines)
