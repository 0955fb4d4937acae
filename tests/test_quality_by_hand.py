"""Test audits and profiles on a few synthetic trips against hand-computed expected results."""

import math
from datetime import date, datetime

import pytest

from tests.trips import make_facts_df, make_raw_df, collect_sorted_rows, trip
from tripmill.model.staging import stage_trips
from tripmill.quality import queries, reconciliation

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))
MAIN = "yellow_tripdata_2025-01.parquet"
LATE = "late_2025-01.parquet"
EARLY = datetime(2025, 2, 1)
USUAL = datetime(2025, 8, 1)
EIGHT_AM = datetime(2025, 1, 15, 8)

# One trip duplicated across two files (LATE was loaded first), a rejected row,
# and a row with a null source file.
DUPLICATE_TRIPS = [
    trip(),
    trip(),
    trip(_source_file=LATE, _loaded_at=EARLY, tip_amount=None),
    trip(trip_distance=0.0),
    trip(_source_file=None, _loaded_at=None),
]
RULE_VIOLATION_TRIPS = [
    trip(seconds=10_800, trip_distance=100.0, fare_amount=0.0),
    trip(tpep_dropoff_datetime=None, trip_distance=0.0, pulocationid=None),
    trip(seconds=0, fare_amount=None, total_amount=0.0),
    trip(seconds=10_801, trip_distance=100.5),
    trip("2024-12-31 23:59:59", _source_file=MAIN, trip_distance=None),
]


def test_day_coverage_fails_for_mostly_low_volume_or_fully_rejected_months(answer):
    def make_daily_trips(month: str, counts: list[int], **overrides) -> list[dict]:
        daily_counts = enumerate(counts, 1)
        return [
            trip(f"{month}-{day:02} 08:00", **overrides)
            for day, n in daily_counts
            for _ in range(n)
        ]

    rows = make_daily_trips("2025-01", [100] * 10 + [1] * 21) + make_daily_trips(
        "2025-02", [8] * 27 + [2]
    )
    rows += make_daily_trips("2025-03", [5] * 31, trip_distance=0.0) + make_daily_trips(
        "2025-04", [8] * 29 + [0]
    )
    result_df = answer(
        queries.check_day_coverage, rows, months=[JANUARY, FEBRUARY, MARCH, APRIL]
    )
    assert collect_sorted_rows(result_df) == [
        (JANUARY, 100, 21, date(2025, 1, 11), False),
        (FEBRUARY, 8, 0, None, True),
        (MARCH, None, 31, MARCH, False),
        (APRIL, 8, 1, date(2025, 4, 30), False),
    ]


def test_reconcile_counts_compares_actual_and_expected(answer):
    expected = dict.fromkeys(queries.FIRST_QUARTER_ROWS, 1)
    assert collect_sorted_rows(
        answer(queries.reconcile_counts, DUPLICATE_TRIPS, expected=expected)
    ) == [
        ("fct_trips", 1, 1, True),
        ("flagged", 4, 1, False),
        ("mart_data_quality", 3, 1, False),
        ("mart_zone_hourly_demand", 1, 1, True),
        ("raw", 5, 1, False),
        ("zones", 5, 1, False),
    ]


def test_dropped_duplicates_are_attributed_to_their_source_file(answer):
    assert collect_sorted_rows(answer(queries.layer_balance, DUPLICATE_TRIPS)) == [
        (None, 1, 1, 0, 0, 0, None),
        (LATE, 1, 0, 0, 0, 1, 20.75),
        (MAIN, 3, 0, 1, 2, 0, None),
    ]


def test_layer_reconciliation_does_not_count_missing_facts_as_duplicates(spark):
    rows = [trip(), trip(), trip(vendorid=1)]
    staged_df = stage_trips(make_raw_df(spark, rows))
    incomplete_facts_df = make_facts_df(spark, rows[:1])
    result_df = reconciliation.reconcile_layer_counts(staged_df, incomplete_facts_df)
    assert collect_sorted_rows(result_df, "nb_raw", "nb_duplicates", "nb_facts") == [
        (3, 1, 1)
    ]


def test_surcharge_discrepancies_are_rounded_to_cents_and_classified_by_sign(answer):
    totals = [20.75, 20.7549996, 20.755, 20.745, 19.75, None]
    rows = [trip(total_amount=total) for total in totals] + [trip(vendorid=1)]
    rows += [trip(vendorid=None, total_amount=total) for total in (1e18, math.inf)]
    assert collect_sorted_rows(answer(queries.surcharge_reconciliation, rows)) == [
        (JANUARY, None, 2, 0, 2, 0, 0, None, None),
        (JANUARY, 1, 1, 0, 1, 0, 0, 325, 325),
        (JANUARY, 2, 6, 2, 1, 2, 1, -100, 102),
    ]


def test_null_and_unmatched_foreign_keys_are_orphans(answer):
    april = datetime(2025, 4, 1)
    rows = [
        trip(ratecodeid=None),
        trip(vendorid=None, pulocationid=999, total_amount=None),
        trip(april, vendorid=None, payment_type=7),
    ]
    assert collect_sorted_rows(answer(queries.orphan_key_report, rows)) == [
        ("payment_type_key", 7, 1, 20.75, april, april),
        ("pickup_date_key", 20250401, 1, 20.75, april, april),
        ("pickup_zone_key", 999, 1, None, EIGHT_AM, EIGHT_AM),
        ("vendor_key", None, 2, 20.75, EIGHT_AM, april),
    ]


def test_rule_violations_are_counted_independently(answer):
    result_df = answer(queries.rule_violation_counts, RULE_VIOLATION_TRIPS)
    assert collect_sorted_rows(result_df) == [(JANUARY, 5, 1, 1, 1, 1, 2, 1, 1)]


def test_earlier_rules_mask_later_ones(answer):
    result_df = answer(queries.rule_overlap_report, RULE_VIOLATION_TRIPS)
    assert collect_sorted_rows(
        result_df, "rule_no", "nb_independent", "nb_first_match", "nb_masked"
    ) == [
        *((rule, 1, 1, 0) for rule in (1, 2, 3, 4)),
        (5, 2, 0, 2),
        (6, 1, 0, 1),
        (7, 1, 0, 1),
    ]


def test_trip_limits_are_inclusive_and_ten_percent_rejection_rate_fails(answer):
    rows = [trip(seconds=1800, trip_distance=10.0)] * 9 + [
        trip(seconds=1801, trip_distance=10.5)
    ]
    result_df = answer(
        queries.threshold_sensitivity,
        rows,
        distance_limits=(10, 25),
        duration_limits=(30, 60),
    )
    assert collect_sorted_rows(result_df.drop("source_file_month")) == [
        (10, 30, 10, 1, 1, 0, 10, False),
        (10, 60, 10, 1, 0, 1, 10, False),
        (25, 30, 10, 1, 1, 0, 10, False),
        (25, 60, 10, 0, 0, 0, 0, True),
    ]


def test_quality_for_file_includes_duplicates_and_excludes_other_files(answer):
    assert collect_sorted_rows(answer(queries.quality_for_file, DUPLICATE_TRIPS)) == [
        ("distance_out_of_range", 1, 33.333),
        ("valid", 2, 66.667),
    ]


def test_source_file_names_are_case_sensitive(answer):
    rows = [*DUPLICATE_TRIPS, trip(_loaded_at=None), trip(_source_file=MAIN.upper())]
    assert collect_sorted_rows(answer(queries.source_file_summary, rows)) == [
        (None, 1, None),
        (MAIN.upper(), 1, USUAL),
        (LATE, 1, EARLY),
        (MAIN, 4, USUAL),
    ]


def test_observed_codes_reports_raw_values_without_defaults(answer):
    rows = [
        trip(store_and_fwd_flag=" Y"),
        trip(seconds=0, store_and_fwd_flag="", ratecodeid=None),
    ]
    assert collect_sorted_rows(answer(queries.observed_codes, rows)) == [
        ("payment_type", "1", 2),
        ("ratecodeid", None, 1),
        ("ratecodeid", "1", 1),
        ("store_and_fwd_flag", "", 1),
        ("store_and_fwd_flag", " Y", 1),
        ("vendorid", "2", 2),
    ]


def test_only_strictly_negative_totals_and_durations_are_anomalies(answer):
    before_month = datetime(2024, 12, 31, 23, 59, 59)
    after_month = datetime(2025, 2, 1)
    rows = [
        trip(before_month, _source_file=MAIN, total_amount=-0.01),
        trip(after_month, _source_file=MAIN, seconds=-1e-6, total_amount=-5.0),
        trip(after_month, seconds=0, total_amount=0.0),
    ]
    assert collect_sorted_rows(answer(queries.profile_anomalies, rows)) == [
        (JANUARY, 2, 2, before_month, after_month, 2, -5, 1),
        (FEBRUARY, 1, 0, None, None, 0, None, 0),
    ]


def test_duplicate_audit_counts_files_and_versions(answer):
    rows = [
        *DUPLICATE_TRIPS,
        trip(vendorid=6),
        *[trip(vendorid=None, _loaded_at=None)] * 2,
    ]
    result_df = answer(queries.duplicate_trip_audit, rows)
    assert collect_sorted_rows(result_df, "vendor_key", *result_df.columns[8:]) == [
        (None, 2, 1, 1, None, None, MAIN),
        (2, 3, 2, 2, EARLY, USUAL, LATE),
    ]


REVERSAL_TRIPS = [
    *[trip()] * 2,
    trip(fare_amount=11.0),
    trip(total_amount=-20.75),
    *[trip(vendorid=None, total_amount=-9.0)] * 2,
    trip(vendorid=None, total_amount=9.0, trip_distance=0.0),
    trip("2025-01-16 08:00", total_amount=None),
]


def test_reversal_cancels_one_charge(answer):
    result_df = answer(queries.reversal_matching, REVERSAL_TRIPS)
    assert collect_sorted_rows(result_df, "vendor_key", *result_df.columns[5:]) == [
        (None, 9, 2, 1, 1, 0),
        (2, 20.75, 1, 3, 0, 2),
    ]


def test_net_revenue_deducts_one_fact_per_reversal(answer):
    assert collect_sorted_rows(answer(queries.net_daily_revenue, REVERSAL_TRIPS)) == [
        (date(2025, 1, 15), 2, 1, 41.5, 20.75, 20.75),
        (date(2025, 1, 16), 1, 0, 0, 0, 0),
    ]


def test_drift_requires_previous_calendar_month_and_treats_null_as_category(answer):
    rows = [trip(vendorid=vendor) for vendor in (1, 2)] + [trip("2025-04-01 08:00")]
    rows += [
        trip(f"2025-02-0{day} 09:00", vendorid=v)
        for day, v in enumerate([2, 2, 2, None], 1)
    ]
    result_df = answer(queries.month_distribution_drift, rows)
    assert result_df.count() == 6
    assert collect_sorted_rows(result_df.filter("drift > 0")) == [
        (FEBRUARY, "pickup_hour", 1, 1, 1),
        (FEBRUARY, "vendor_key", pytest.approx(0.5), 1, 1),
    ]


def test_fare_exactly_at_three_iqr_bound_is_not_outlier(answer):
    fares = [9.79, 9.8, 10.1, 10.1, 10.1, 10.2, 10.2, 10.2, 10.5, 10.5000001]
    rows = [
        trip(seconds=600 + n, fare_amount=fare) for n, fare in enumerate([*fares, None])
    ]
    rows += [row | {"pulocationid": 11} for row in rows[:9]]
    result_df = answer(queries.fare_outliers, rows)
    assert collect_sorted_rows(result_df, "fare_amount", *result_df.columns[8:]) == [
        (9.79, 10, 10.1, 10.2, "low"),
        (10.5000001, 10, 10.1, 10.2, "high"),
    ]
