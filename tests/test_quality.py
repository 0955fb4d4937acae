"""Test edge cases of quality gates and audits, and reports that have no SQL reference result."""

import math
import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from tests.compare import run_sql
from tests.trips import (
    make_facts_df,
    make_flagged_df,
    make_monthly_trips,
    make_raw_df,
    make_raw_zones_df,
    collect_sorted_rows,
    trip,
)
from tripmill.definitions import definition
from tripmill.functions.literals import create_literal_df
from tripmill.months import month_range
from tripmill.quality import gates, queries, repeats
from tripmill.schemas import BUSINESS_KEY

QUARTER = JANUARY, FEBRUARY, MARCH = month_range("2025-01", "2025-03")


def test_rejection_rate_check_fails_at_threshold_and_is_null_for_empty_month(spark):
    flagged_df = make_flagged_df(
        spark,
        make_monthly_trips("2025-01", 9, 1) + make_monthly_trips("2025-02", 10, 1),
    )
    result_df = gates.check_rejection_rate(flagged_df, QUARTER, max_pct=10)
    assert collect_sorted_rows(result_df, "run_month", "passed") == list(
        zip(QUARTER, [False, True, None])
    )


def test_unique_key_checks_detect_nulls_and_cross_month_duplicates(spark):
    keys = [(JANUARY, "a"), (JANUARY, None), (FEBRUARY, "a")]
    keys_df = create_literal_df(
        spark, keys, {"source_file_month": "date", "trip_sk": "string"}
    )
    per_month_df = gates.check_unique_key(keys_df, QUARTER)
    assert collect_sorted_rows(per_month_df, "run_month", "passed") == list(
        zip(QUARTER, [False, True, True])
    )
    overall_df = gates.check_unique_key_overall(keys_df.dropna())
    assert collect_sorted_rows(overall_df) == [
        ("2025-01", 1, 1, True),
        ("2025-02", 1, 1, True),
        ("all", 2, 1, False),
    ]


def test_raw_contract_reports_missing_columns_without_raising(spark):
    trips_df = make_raw_df(spark, [trip()]).drop("extra", "_loaded_at")
    trips_df = trips_df.withColumnRenamed("vendorid", "VendorID")
    zones_df = make_raw_zones_df(spark, (1, "North", "Docks"), (1, "North", "Quay"))
    failed_df = gates.check_raw_contract(trips_df, zones_df, listed_zones=2).filter(
        "NOT passed"
    )
    assert collect_sorted_rows(failed_df.drop("passed")) == [
        ("taxi_zone_lookup", "id_repeated", 1),
        ("yellow_tripdata", "columns_missing", 2),
        ("yellow_tripdata", "loaded_at_null", 1),
    ]


def test_decimals_check_counts_fractional_amounts_and_takes_examples_from_one_row(
    spark,
):
    amounts_by_file = {
        "kept": [(12.0, 20.5), (12.5, 21.0), (7.25, 9.75), (None, None)],
        "lost": [(12.0, 20.0), (math.inf, 21.0)],
        None: [(1.5, None)],
    }
    rows = [
        trip(_source_file=name, fare_amount=fare, total_amount=total)
        for name, pairs in amounts_by_file.items()
        for fare, total in pairs
    ]
    null_file_row, preserved_row, truncated_row = collect_sorted_rows(
        gates.check_amount_decimals(make_raw_df(spark, rows))
    )
    assert null_file_row == (None, 1, 1, 0, False, 1.5, None)
    assert preserved_row == ("kept", 4, 2, 2, True, 7.25, 9.75)
    assert truncated_row[:5] == ("lost", 2, 0, 0, False)
    assert truncated_row[5:] in amounts_by_file["lost"]


def test_example_and_preview_amounts_exist_in_source_table(spark, rough_dir):
    columns = ("_source_file", "fare_amount", "total_amount")
    source_rows = set(
        collect_sorted_rows(
            spark.read.parquet(f"{rough_dir}/yellow_tripdata.parquet"), *columns
        )
    )
    examples_df = queries.check_amount_decimals(spark, rough_dir)
    assert (
        set(
            collect_sorted_rows(
                examples_df, "source_file", "example_fare", "example_total"
            )
        )
        <= source_rows
    )
    preview = collect_sorted_rows(queries.preview_rows(spark, rough_dir), *columns)
    assert len(preview) == 5
    assert set(preview) <= source_rows


def test_source_profile_matches_parquet_files(spark, rough_dir):
    profile_df = queries.profile_source(spark, rough_dir)
    expected = []
    for name in ("trip_file_damaged", "trip_file_legacy", "trip_file_standard"):
        path = f"{rough_dir}/{name}.parquet"
        table = pq.read_table(path)
        expected += [
            (
                name,
                position,
                column,
                table[column].null_count,
                *table.shape,
                os.path.getsize(path),
            )
            for position, column in enumerate(table.column_names, start=1)
        ]
    metric_columns = ("nb_nulls", "nb_rows", "nb_columns", "file_bytes")
    assert (
        collect_sorted_rows(
            profile_df, "table_name", "column_no", "column_name", *metric_columns
        )
        == expected
    )
    legacy_drift_df = profile_df.filter("has_drift AND table_name = 'trip_file_legacy'")
    assert dict(collect_sorted_rows(legacy_drift_df, "column_name", "column_type")) == {
        "airport_fee": "int",
        "dispatch_note": "string",
        "fare_amount": "double",
        "passenger_count": "double",
        "payment_type": "int",
        "ratecodeid": "double",
        "total_amount": "double",
    }
    assert (
        profile_df.filter("has_drift AND column_name = 'cbd_congestion_fee'").count()
        == 2
    )


def test_audit_sample_is_subset_of_population_with_exact_stratum_sizes(
    spark, rough_dir
):
    population = Counter(
        (
            row["source_file"],
            row["rejection_reason"] or "valid",
            *map(row.get, BUSINESS_KEY),
        )
        for row in run_sql(definition("flag_trips"), rough_dir).to_pylist()
    )
    sample = collect_sorted_rows(queries.stratified_audit_sample(spark, rough_dir))
    assert not Counter(row[:2] + row[5:] for row in sample) - population
    strata = Counter(row[:2] for row in population.elements())
    assert [row[:5] for row in sample] == [
        (*stratum, rank, size, size / min(size, 20))
        for stratum, size in sorted(strata.items())
        for rank in range(1, min(size, 20) + 1)
    ]


def test_near_duplicates_cluster_transitively_across_months_with_microsecond_precision(
    spark,
):
    pickups = [
        "2025-01-31 23:58:30",
        "2025-01-31 23:59:30",
        "2025-02-01 00:00:30",
        "2025-02-01 00:01:30.000001",
    ]
    zero_fares = [0.0, -0.0, 0.0, 0.0]
    rows = [
        trip(pickup, vendorid=None, fare_amount=fare)
        for pickup, fare in zip(pickups, zero_fares)
    ]
    rows += [
        trip(pickups[0], vendorid=1),
        trip(pickups[0], seconds=660.000001, vendorid=1),
    ]
    clusters_df = repeats.near_duplicate_trips(make_facts_df(spark, rows))
    assert collect_sorted_rows(
        clusters_df, "pickup_at", "last_pickup_at", "nb_trips"
    ) == [(datetime.fromisoformat(pickups[0]), datetime.fromisoformat(pickups[2]), 3)]
