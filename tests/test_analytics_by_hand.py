"""Test analytics queries and cost reports on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timedelta

from pytest import approx

from tests.trips import collect_sorted_rows, trip
from tripmill.analytics import queries
from tripmill.functions.literals import create_literal_df
from tripmill.monitoring import reports
from tripmill.plans.queries import incremental_demand_mart
from tripmill.sources.tables import LOAD_LEDGER
from tripmill.streaming.queries import stream_rejection_alerts

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))


def trips(
    count: int, pickup: str = "2025-01-15 08:00", zone: int = 10, **overrides
) -> list[dict]:
    """Build `count` distinct trips from one zone, with pickups one second apart."""
    start = datetime.fromisoformat(pickup)
    return [
        trip(start + timedelta(seconds=n), pulocationid=zone, **overrides)
        for n in range(count)
    ]


def test_zone_ranking_breaks_ties_by_zone_key(answer):
    rows = trips(2, zone=999, total_amount=None) + trips(1, zone=11) + trips(1) * 2
    assert collect_sorted_rows(answer(queries.zone_ranking, rows)) == [
        (10, "Docks", "North", 1, 20.75, 20.75, 2, 1, 25, 75),
        (11, "City Airport", "North", 1, 20.75, 20.75, 3, 2, 25, 100),
        (999, None, None, 2, None, None, 1, 1, 50, 50),
    ]


def test_peak_hours_break_ties_by_earlier_hour_and_report_share_of_full_day(answer):
    rows = [row for hour in (7, 8, 9) for row in trips(1, f"2025-01-15 0{hour}:00")]
    rows += trips(2, "2025-01-16 22:00") + trips(
        1, "2025-01-18 03:00", total_amount=None
    )
    assert collect_sorted_rows(answer(queries.zone_peak_hours, rows)) == [
        (10, False, 1, 22, 2, 40, 20.75),
        (10, False, 2, 7, 1, 20, 20.75),
        (10, False, 3, 8, 1, 20, 20.75),
        (10, True, 1, 3, 1, 100, None),
    ]


def test_month_over_month_compares_daily_averages_of_consecutive_months_only(answer):
    rows = trips(31) + trips(14, "2025-02-03") + trips(14, "2025-02-03", zone=11)
    rows += trips(15, "2025-04-01", zone=11)
    assert collect_sorted_rows(answer(queries.zone_month_over_month, rows)) == [
        (10, JANUARY, 31, 1, None, 1, None),
        (10, FEBRUARY, 14, 0.5, 0.5, 1, 0),
        (10, APRIL, 0, 0, None, 2, None),
        (11, JANUARY, 0, 0, None, 2, None),
        (11, FEBRUARY, 14, 0.5, None, 1, 1),
        (11, APRIL, 15, 0.5, None, 1, None),
    ]


def test_demand_spike_requires_four_weeks_of_history_and_min_score_of_three(answer):
    rows = trips(12, "2025-01-01 08:00") + trips(50, "2025-01-28 08:00")
    rows += trips(9, "2025-01-29 08:00") + trips(3, "2025-01-29 09:00")
    rows += trips(2, "2025-01-29 10:00")
    assert collect_sorted_rows(answer(queries.demand_spikes, rows)) == [
        (10, datetime(2025, 1, 29, 8), 9, 3, 3),
        (10, datetime(2025, 1, 29, 9), 3, 0, 3),
    ]


def test_cube_distinguishes_null_labels_from_subtotals(answer):
    rows = [trip(vendorid=7), trip(vendorid=9), trip(vendorid=None, total_amount=None)]
    cube_df = answer(queries.vendor_rate_revenue_cube, rows)
    assert cube_df.count() == 4 * 2 + 4
    assert collect_sorted_rows(cube_df.filter("subtotal_level IN (3, 6, 7)")) == [
        (3, None, None, None, 2, 20.75, 20.75, 11.5),
        (3, "Helix", None, None, 1, 20.75, 20.75, 5.75),
        (6, None, None, "Credit card", 3, 41.5, 20.75, 17.25),
        (7, None, None, None, 3, 41.5, 20.75, 17.25),
    ]


def test_tip_share_includes_only_card_trips_with_fare_and_tip(answer):
    rows = [
        trip(),
        trip(fare_amount=0.0, total_amount=10.25),
        trip(fare_amount=50.0, tip_amount=None, total_amount=None),
        trip(seconds=601, payment_type=2),
        trip(pulocationid=11, payment_type=None),
    ]
    assert collect_sorted_rows(answer(queries.payment_mix_by_zone, rows)) == [
        (10, 0, 3, 1, 0, None, 15.5, 20.75, 25),
        (11, 0, 0, 0, 1, None, None, None, None),
    ]


def test_revenue_trend_fills_missing_days_and_resets_running_total_monthly(answer):
    rows = [
        trip(day, total_amount=14.0)
        for day in ("2025-01-01", "2025-01-31", "2025-04-01")
    ]
    trend_df = answer(queries.daily_revenue_trend, rows)
    metrics_by_day = {
        row[1].isoformat()[5:]: row[2:] for row in collect_sorted_rows(trend_df)
    }
    assert len(metrics_by_day) == 90
    assert [
        metrics_by_day[day]
        for day in ("01-01", "01-02", "01-07", "01-08", "01-31", "02-01")
    ] == [
        (1, 14, 14, 14, None),
        (0, 0, 7, 14, None),
        (0, 0, 2, 14, None),
        (0, 0, 0, 14, 1),
        (1, 14, 2, 28, 0),
        (0, 0, 2, 0, 0),
    ]


def test_intra_airport_trip_counts_in_both_directions(answer):
    rows = [
        trip(pulocationid=11, dolocationid=11, total_amount=30.0, tolls_amount=4.0),
        trip(pulocationid=11, total_amount=None, seconds=1200),
        trip("2025-01-15 09:00", dolocationid=11, seconds=0.5),
        trip(),
    ]
    assert collect_sorted_rows(answer(queries.airport_trip_earnings, rows)) == [
        (11, "City Airport", "from", 8, 2, 30, 2, 60),
        (11, "City Airport", "to", 8, 1, 30, 4, 180),
        (11, "City Airport", "to", 9, 1, 20.75, 0, None),
    ]


def test_fleet_allocation_breaks_remainder_ties_by_higher_demand(answer):
    rows = trips(1) + trips(3, zone=11) + trips(5, zone=264) + trips(5, zone=999)
    rows += [
        row for zone in (237, 11, 10) for row in trips(1, "2025-01-15 09:00", zone)
    ]
    assert collect_sorted_rows(
        answer(queries.fleet_allocation, rows, fleet_size=2)
    ) == [
        (8, False, 11, 3, 2),
        (9, False, 10, 1, 1),
        (9, False, 11, 1, 1),
    ]


def test_cumulative_net_flow_resets_at_midnight(answer):
    rows = [trip("2025-01-15 22:00"), trip("2025-01-15 23:55", dolocationid=10)]
    assert collect_sorted_rows(answer(queries.zone_net_flow, rows)) == [
        (10, datetime(2025, 1, 15, 22), 1, 0, -1, -1),
        (10, datetime(2025, 1, 15, 23), 1, 0, -1, -2),
        (10, datetime(2025, 1, 16), 0, 1, 1, 1),
        (237, datetime(2025, 1, 15, 22), 0, 1, 1, 1),
    ]


def test_export_keeps_trips_with_unmatched_dimension_keys(answer):
    unmatched_keys = {
        "vendorid": None,
        "ratecodeid": 8,
        "payment_type": 9,
        "dolocationid": 0,
    }
    rows = [trip(vendorid=7)] * 2 + trips(1, "2025-04-01", zone=999, **unmatched_keys)
    export_df = answer(queries.star_trip_export, rows)
    assert collect_sorted_rows(export_df, *export_df.columns[10:]) == [
        (None,) * 8,
        (
            "Docks",
            "North",
            "Market",
            "South",
            "Helix",
            "Standard rate",
            "Credit card",
            "Wed",
        ),
    ]


def test_fee_impact_uses_trips_outside_district_as_control_group(answer):
    no_fee = {"cbd_congestion_fee": None}
    pre_fee_pickup = "2025-01-03 08:00"
    rows = (
        trips(9, seconds=300)
        + trips(1, trip_distance=None, **no_fee)
        + trips(10, pre_fee_pickup, **no_fee)
    )
    rows += trips(7, zone=11) + trips(1, zone=11, seconds=3000, **no_fee)
    rows += trips(2, pre_fee_pickup, 11, **no_fee)
    rows += trips(1, "2025-01-05 00:00", zone=264, dolocationid=10, **no_fee)
    assert collect_sorted_rows(answer(queries.district_fee_impact, rows)) == [
        (False, False, 8, 2, 8, 20.75, 20.75, approx(12), approx(8), 5.25, None),
        (True, False, 8, 10, 10, 20.75, 20.75, approx(12), approx(24), 6.75, 0.25),
        (True, True, 0, 0, 1, None, 20.75, None, approx(12), 0, None),
    ]


def test_incremental_mart_counts_replayed_month_once_and_excludes_retracted_month(
    answer,
):
    rows = trips(1, total_amount=1.0) + trips(1, "2025-02-12 08:00", total_amount=1.01)
    rows += trips(5, "2025-04-02 08:00") + trips(1, "2025-04-02 09:00")
    mart_df = answer(incremental_demand_mart, rows)
    columns = (
        "pickup_hour",
        "nb_trips",
        "nb_days",
        "total_revenue",
        "avg_revenue_per_trip",
    )
    assert collect_sorted_rows(mart_df, *columns) == [(8, 2, 2, 2.01, 1.01)]


def test_rejection_window_alerts_at_ten_percent_and_is_end_exclusive(answer):
    rows = [trip("2025-01-15 05:59:59")] * 9 + [trip("2025-01-15 06:00", seconds=0)]
    rows += [trip(tpep_pickup_datetime=None), trip(_source_file=None)]
    window_starts = [
        datetime(2025, 1, 14, 6) + timedelta(hours=6 * n) for n in range(5)
    ]
    assert collect_sorted_rows(answer(stream_rejection_alerts, rows)) == [
        (2, window_starts[0], 9, 0, 0, False),
        *((2, start, 10, 1, 10, True) for start in window_starts[1:4]),
        (2, window_starts[4], 1, 1, 100, True),
    ]


def make_metering_df(spark, *readings: tuple[str, datetime, float | None]):
    rows = [
        (name, start, start + timedelta(hours=1), usage, usage, None)
        for name, start, usage in readings
    ]
    time_fields = dict.fromkeys(["start_time", "end_time"], "timestamp_ntz")
    credit_fields = {
        f"credits_used{suffix}": "double"
        for suffix in ("", "_compute", "_cloud_services")
    }
    return create_literal_df(
        spark, rows, {"warehouse_name": "string", **time_fields, **credit_fields}
    )


def test_usage_rollup_sums_half_open_year_for_exact_warehouse_name(spark):
    start = datetime(2024, 8, 1)
    end = datetime(2025, 8, 1)
    readings = [("W", start, 1.5)] * 2 + [
        ("W", end, 8.0),
        ("w", start, 8.0),
        ("W ", start, 8.0),
    ]
    assert collect_sorted_rows(
        reports.usage_rollup(make_metering_df(spark, *readings), "W", end)
    ) == [("W", start, datetime(2024, 8, 1, 1), 3, 3, None)]


def test_daily_load_cost_includes_days_from_either_table(spark):
    days = [datetime(2025, 3, day) for day in (1, 2, 3)]
    attempts = [
        (days[0], "loaded", 500_000),
        (days[0], "failed", 7),
        (days[2], "LOADED", 9),
    ]
    rows = [("a", "trips", *attempt, None, None, None) for attempt in attempts]
    metering_df = make_metering_df(
        spark, ("W", days[0], 2.0), ("W", days[1], None), ("X", days[0], 5.0)
    )
    cost_df = reports.daily_load_cost(
        metering_df, create_literal_df(spark, rows, LOAD_LEDGER.schema), "W"
    )
    assert [row[1:] for row in collect_sorted_rows(cost_df)] == [
        (2, 2, 1, 500_000, approx(4)),
        (0, 0, 0, 0, None),
        (0, 1, 0, 0, None),
    ]
