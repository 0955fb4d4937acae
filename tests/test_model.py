"""Edge case tests for the trip model, using handwritten rows."""

import math
import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_same_rows
from tests.trips import (
    make_facts_df,
    make_flagged_df,
    make_raw_df,
    collect_sorted_rows,
    trip,
    make_zones_df,
)
from tripmill import Rule, schemas
from tripmill.analytics.demand import top_demand
from tripmill.config import DEFAULT_SETTINGS
from tripmill.functions.literals import create_literal_df
from tripmill.model import marts
from tripmill.model.cleaning import flag_trips
from tripmill.model.dimensions import dim_date
from tripmill.model.facts import (
    DETAIL_COLUMN_SOURCES,
    enrich_trips,
    build_facts_from_raw,
)
from tripmill.model.staging import (
    filter_by_month_range,
    filter_raw_by_months,
    source_month_sql,
    stage_trips,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def with_row_index(rows: list[dict]) -> list[dict]:
    """Return rows with their index in passenger_count so results can be sorted in input order."""
    return [row | {"passenger_count": index} for index, row in enumerate(rows)]


def test_layers_match_declared_schemas(spark):
    flagged_df = make_flagged_df(spark, [trip()])
    assert stage_trips(make_raw_df(spark, [trip()])).dtypes == list(
        schemas.STAGED_TRIPS.items()
    )
    assert flagged_df.dtypes == list(schemas.FLAGGED_TRIPS.items())
    assert enrich_trips(flagged_df).dtypes == list(schemas.ENRICHED_TRIPS.items())
    assert make_facts_df(spark, [trip()]).dtypes == list(schemas.FACTS.items())


def test_source_month_uses_first_match_in_file_name(spark):
    expected = {
        "yellow_tripdata_2025-01.parquet": JANUARY,
        "yellow_tripdata_2025-012.parquet": JANUARY,
        "yellow_tripdata_12025-02.parquet": FEBRUARY,
        "inbox/resend_2025-02_issued_2025-06": FEBRUARY,
        "yellow_tripdata_late-ok_2025-02": FEBRUARY,
        "yellow_tripdata_2025-1 .parquet": None,
        "yellow_tripdata_2025-1": None,
        "yellow_tripdata_+025-01.parquet": None,
        "yellow_tripdata_２０２５-01.parquet": None,
        "yellow_tripdata_latest.parquet": None,
        "": None,
        None: None,
    }
    file_names_df = create_literal_df(spark, zip(expected), {"name": "string"})
    assert (
        dict(
            collect_sorted_rows(
                file_names_df.selectExpr("name", source_month_sql("name"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_staging_raises_on_invalid_source_month(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    with pytest.raises(SparkRuntimeException, match="impossible month"):
        stage_trips(
            make_raw_df(spark, [trip(_source_file="yellow_tripdata_2025-13.parquet")])
        ).collect()


def test_staging_raises_on_missing_raw_column(spark):
    with pytest.raises(ValueError, match="airport_fee"):
        stage_trips(make_raw_df(spark, [trip()]).drop("airport_fee"))


def test_staging_fills_nulls_only_in_columns_with_defaults(spark):
    null_row = dict.fromkeys(schemas.RAW_TRIPS)
    staged_row = (
        stage_trips(make_raw_df(spark, [null_row | {"airport_fee": math.nan}]))
        .first()
        .asDict()
    )
    assert math.isnan(staged_row.pop("airport_fee_amount"))
    assert {name: value for name, value in staged_row.items() if value is not None} == {
        "rate_code_key": 99,
        "congestion_surcharge_amount": 0,
        "cbd_congestion_fee_amount": 0,
    }


def test_month_filters_use_source_file_month_not_pickup_time(spark):
    file_names = ["a_2025-01", "b_2025-02", "c_2025-03_for_2025-02", "d", None]
    raw_df = make_raw_df(spark, [trip(_source_file=name) for name in file_names])
    assert collect_sorted_rows(
        filter_raw_by_months(raw_df, [FEBRUARY]), "_source_file"
    ) == [("b_2025-02",)]
    assert filter_raw_by_months(raw_df, []).isEmpty()
    assert collect_sorted_rows(
        filter_by_month_range(stage_trips(raw_df), "2025-02"), "source_file"
    ) == [("b_2025-02",)]
    assert filter_by_month_range(stage_trips(raw_df), "2025-01", "2025-03").count() == 2


def test_rejection_reason_is_first_violated_rule(spark):
    january_metadata = {"_source_file": "yellow_tripdata_2025-01.parquet"}
    cases = [
        (trip(), None),
        (trip(tpep_dropoff_datetime=None, trip_distance=0.0), "timestamp_null"),
        (trip(seconds=0), "duration_non_positive"),
        (trip("2025-01-15 08:00:00.100", seconds=0.8), None),
        (trip(seconds=10_800.9), None),
        (trip("2025-01-15 08:00:00.900", seconds=10_800.2), "duration_too_long"),
        (trip(seconds=10_801), "duration_too_long"),
        (trip("2024-12-31 23:55:00", **january_metadata), "pickup_outside_file_month"),
        (trip("2025-01-31 23:55:00"), None),
        (trip(trip_distance=0.0, fare_amount=-1.0), "distance_out_of_range"),
        (trip(trip_distance=100.0), None),
        (trip(trip_distance=100.01), "distance_out_of_range"),
        (trip(trip_distance=math.nan), "distance_out_of_range"),
        (trip(trip_distance=None, fare_amount=None, total_amount=None), None),
        (trip(fare_amount=0.0), None),
        (trip(fare_amount=-1.0, total_amount=None), "amount_non_positive"),
        (trip(total_amount=0.0), "amount_non_positive"),
        (trip(dolocationid=None), "zone_null"),
        (trip(pulocationid=999), None),
    ]
    flagged_df = make_flagged_df(spark, with_row_index([row for row, _ in cases]))
    reasons = collect_sorted_rows(flagged_df, "passenger_count", "rejection_reason")
    assert reasons == [(index, reason) for index, (_, reason) in enumerate(cases)]


def test_thresholds_and_extra_rules_are_configurable(spark):
    settings = replace(
        DEFAULT_SETTINGS,
        max_trip_distance_miles=2.5,
        max_trip_duration_min=10.25,
        extra_rules=(Rule("big_tip", "tip_amount > fare_amount"),),
    )
    rows = [
        trip(seconds=615),
        trip(seconds=616),
        trip(trip_distance=2.6),
        trip(tip_amount=13.0),
    ]
    flagged_df = flag_trips(
        stage_trips(make_raw_df(spark, with_row_index(rows))), settings
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            flagged_df, "passenger_count", "rejection_reason"
        )
    ]
    assert reasons == [None, "duration_too_long", "distance_out_of_range", "big_tip"]
    with pytest.raises(ValueError, match="taken"):
        flag_trips(
            flagged_df,
            replace(DEFAULT_SETTINGS, extra_rules=(Rule("zone_null", "true"),)),
        )


def test_derived_measures(spark):
    cases = [
        (trip(), (10.0, 12.0, 25.0, 5.75)),
        (trip(seconds=100, vendorid=1), (1.67, 72.0, 25.0, 2.5)),
        (trip(vendorid=None, payment_type=2), (10.0, 12.0, None, 5.75)),
        (trip(seconds=0.5, fare_amount=0.0, extra=None), (0.0, None, None, None)),
        (
            trip(seconds=7200, trip_distance=2.01, fare_amount=200.0, tip_amount=2.01),
            (120.0, 1.01, 1.01, 5.75),
        ),
    ]
    facts_df = make_facts_df(spark, with_row_index([row for row, _ in cases]))
    measures = (
        "trip_duration_min",
        "avg_speed_mph",
        "tip_rate_pct",
        "surcharges_amount",
    )
    actual = [
        row[1:] for row in collect_sorted_rows(facts_df, "passenger_count", *measures)
    ]
    assert actual == [expected for _, expected in cases]


def test_deduplication_keeps_earliest_loaded_row_with_nulls_last(spark):
    earlier_load_time = datetime(2025, 3, 1)
    later_load_time = datetime(2025, 4, 1)
    rows = [
        trip(_loaded_at=None, tip_amount=1.0),
        trip(_loaded_at=later_load_time, tip_amount=2.0),
        trip(_loaded_at=earlier_load_time, tip_amount=None),
        trip(_loaded_at=earlier_load_time, tip_amount=4.0),
        trip(_loaded_at=earlier_load_time, tip_amount=3.0, payment_type=2),
    ]
    assert collect_sorted_rows(make_facts_df(spark, rows), "tip_amount") == [(4.0,)]


@pytest.mark.parametrize("details", [(), tuple(DETAIL_COLUMN_SOURCES)])
def test_deduplicates_null_signed_zero_and_nan_keys(spark, details):
    fares = [None, None, 0.0, -0.0, math.nan, -math.nan]
    raw_df = make_raw_df(
        spark, [trip(vendorid=None, fare_amount=fare) for fare in fares]
    )
    assert build_facts_from_raw(raw_df, details=details).count() == 3


def test_column_pruned_facts_match_full_fact_table(spark):
    rng = random.Random(3)
    values_by_column = {
        "_loaded_at": [None, datetime(2025, 3, 1)],
        "_source_file": ["a_2025-01", "b_2025-01"],
        "store_and_fwd_flag": ["Y", "N"],
        **dict.fromkeys(["ratecodeid", "payment_type", "passenger_count"], [None, 1]),
        **dict.fromkeys(
            ["extra", "tip_amount", "tolls_amount", "airport_fee"], [None, 1.0, 2.0]
        ),
    }
    duplicate_rows = [
        trip(
            seconds=rng.randint(1, 60),
            **{name: rng.choice(values_by_column[name]) for name in values_by_column},
        )
        for _ in range(3000)
    ]
    raw_df = make_raw_df(spark, duplicate_rows)
    full_table = build_facts_from_raw(raw_df).toArrow()
    for detail_column in DETAIL_COLUMN_SOURCES:
        pruned_df = build_facts_from_raw(raw_df, details=[detail_column])
        assert_same_rows(pruned_df, full_table.select(pruned_df.columns))


def test_dim_date_range_and_attributes(spark):
    dates_df = dim_date(spark, date(2024, 1, 1), date(2026, 1, 1))
    assert dates_df.count() == 731
    assert collect_sorted_rows(dates_df.filter("date_key = 20250309")) == [
        (20250309, date(2025, 3, 9), 2025, 1, 3, "Mar", 9, 7, "Sun", True)
    ]
    assert dim_date(spark, FEBRUARY, JANUARY).isEmpty()


def test_is_airport_is_null_when_missing_attribute_makes_it_unknown(spark):
    zones_df = make_zones_df(
        spark,
        (1, "EWR", None),
        (2, None, "Old AIRPORT"),
        (3, "ewr", "Docks"),
        (264, None, "N/A"),
    )
    assert collect_sorted_rows(
        zones_df, "zone_key", "is_airport", "is_unknown_zone"
    ) == [
        (1, True, False),
        (2, True, False),
        (3, False, False),
        (264, None, True),
    ]


def test_unknown_payment_codes_are_grouped_in_mart_but_not_in_ranking(spark):
    rows = [
        trip(seconds=60 + n, payment_type=code) for n, code in enumerate([8, 9, None])
    ]
    facts_df = make_facts_df(
        spark, [*rows, trip("2025-02-01 08:00:00", total_amount=None)]
    )
    daily_revenue_df = marts.mart_daily_revenue(
        facts_df, dim_date(spark, JANUARY, FEBRUARY)
    )
    assert collect_sorted_rows(
        daily_revenue_df, "payment_type_label", "nb_trips", "total_revenue"
    ) == [(None, 3, 62.25)]
    top_demand_df = top_demand(
        facts_df, make_zones_df(spark, (11, "North", "Docks")), count=3
    )
    assert [tuple(row) for row in top_demand_df.collect()] == [
        (1, "Inconnue", "Inconnu", 8, "Credit card", 1, None, None),
        (2, "Inconnue", "Inconnu", 8, "Inconnu", 1, 20.75, 20.75),
        (3, "Inconnue", "Inconnu", 8, "Inconnu", 1, 20.75, 20.75),
    ]


def test_active_days_are_counted_across_months(spark):
    days = ["2025-01-03", "2025-01-31", "2025-01-31", "2025-02-03", "2025-03-31"]
    facts_df = make_facts_df(
        spark, [trip(f"{day} 08:0{n}:00") for n, day in enumerate(days)]
    )
    demand_df = marts.mart_zone_hourly_demand(
        facts_df, make_zones_df(spark, (10, "North", "Docks"))
    )
    measures = ("nb_trips", "nb_days", "avg_trips_per_day", "revenue_per_hour_driven")
    assert collect_sorted_rows(demand_df, *measures) == [(5, 4, 1.3, 124.5)]
