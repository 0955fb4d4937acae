"""Test that sketches, rankings and models match exact results within their stated error bounds."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.trips import make_facts_df, make_flagged_df, collect_sorted_rows, trip
from tripmill.analytics import queries as analytics
from tripmill.analytics import sketches
from tripmill.definitions import definition
from tripmill.learning import anomalies, forecast, tariff, trip_models, zone_clusters
from tripmill.learning import queries as learning
from tripmill.schemas import ROUTE_KEY
from tripmill.sources.data_folder import DataFolder


def reference_facts(data_dir: str) -> pd.DataFrame:
    return run_sql(definition("fct_trips"), data_dir).to_pandas()


@pytest.fixture(scope="module")
def facts(medium_dir) -> pd.DataFrame:
    return reference_facts(medium_dir)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2025, 1, 6) + timedelta(minutes=minute)


def test_revenue_quantiles_are_observed_values_within_rank_error(
    spark, medium_dir, facts
):
    billed_trips = facts.dropna(subset="total_amount").fillna({"payment_type_key": -1})
    groups = billed_trips.groupby(["pickup_zone_key", "payment_type_key"]).total_amount
    quantiles_df = analytics.approx_revenue_quantiles(spark, medium_dir)
    actual = collect_sorted_rows(quantiles_df.fillna(-1, "payment_type_key"))
    assert len(actual) == groups.ngroups
    for zone, payment_type, n, *estimates in actual:
        amounts = np.sort(groups.get_group((zone, payment_type)))
        assert n == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(amounts == estimate) + 1
            assert np.abs(ranks - quantile * n).min() <= 0.0005 * n + 1


def test_distinct_counts_are_within_five_percent(spark, medium_dir, facts):
    valid_count = run_sql(definition("valid_trips"), medium_dir).num_rows
    scopes = {
        f"{month:%Y-%m}": rows for month, rows in facts.groupby("source_file_month")
    }
    scopes["all"] = facts
    actual = table(analytics.approx_distinct_trips(spark, medium_dir)).set_index(
        "month_scope"
    )
    assert actual.nb_rows["all"] == actual.nb_rows.drop("all").sum() == valid_count
    trip_counts = {scope: len(rows) for scope, rows in scopes.items()}
    route_counts = {
        scope: rows.groupby(list(ROUTE_KEY)).ngroups for scope, rows in scopes.items()
    }
    assert actual.approx_trips.to_dict() == pytest.approx(trip_counts, rel=0.05)
    assert actual.approx_routes.to_dict() == pytest.approx(route_counts, rel=0.05)


@pytest.mark.parametrize("share", [0.002, 0.008])
def test_frequent_routes_have_full_recall_and_bounded_count_error(
    spark, medium_dir, facts, share
):
    exact_counts = facts.groupby(list(ROUTE_KEY)).size()
    threshold = share * len(facts)
    routes_df = sketches.approx_frequent_routes(
        DataFolder(spark, medium_dir).facts(), share
    )
    actual = table(routes_df).set_index(list(ROUTE_KEY))
    assert set(actual.nb_all_trips) == {len(facts)}
    assert set(exact_counts[exact_counts >= threshold].index) <= set(actual.index)
    assert exact_counts[actual.index].min() >= threshold / 2
    assert (
        actual.approx_trips - exact_counts[actual.index]
    ).abs().max() <= threshold / 4


def test_sketches_are_exact_on_small_edge_case_input(spark):
    rows = [
        trip(total_amount=10.0),
        trip(total_amount=10.0),
        trip(total_amount=30.0),
        trip(total_amount=20.0, vendorid=None),
        trip(total_amount=5.0, fare_amount=None, payment_type=None, dolocationid=-1),
        trip(total_amount=None, fare_amount=5.0, payment_type=None, dolocationid=-1),
        trip(total_amount=-10.0, dolocationid=3),
    ]
    trips_df = make_facts_df(spark, rows)
    assert collect_sorted_rows(sketches.approx_revenue_quantiles(trips_df)) == [
        (10, None, 1, 5, 5, 5),
        (10, 1, 3, 20, 30, 30),
    ]
    assert collect_sorted_rows(sketches.approx_frequent_routes(trips_df)) == [
        (10, -1, 2, 5),
        (10, 237, 3, 5),
    ]
    monthly_sketches = sketches.build_monthly_sketches(make_flagged_df(spark, rows))
    assert collect_sorted_rows(sketches.approx_distinct_trips(monthly_sketches)) == [
        ("2025-01", 6, 5, 2),
        ("all", 6, 5, 2),
    ]


def test_sketches_handle_empty_input(spark, empty_dir):
    assert collect_sorted_rows(analytics.approx_distinct_trips(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]
    assert collect_sorted_rows(analytics.approx_frequent_routes(spark, empty_dir)) == []


def test_flow_rank_matches_pagerank_stationary_distribution(spark, rough_dir):
    trips = reference_facts(rough_dir)
    actual = table(analytics.zone_flow_rank(spark, rough_dir)).set_index("zone_key")
    trip_counts = pd.crosstab(trips.pickup_zone_key, trips.dropoff_zone_key)
    trip_counts = trip_counts.reindex(
        index=actual.index, columns=actual.index, fill_value=0
    ).to_numpy()
    assert trip_counts.sum() == len(trips)
    assert list(actual.nb_departures) == list(trip_counts.sum(axis=1))
    assert list(actual.nb_arrivals) == list(trip_counts.sum(axis=0))
    trip_counts[trip_counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * trip_counts / trip_counts.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(actual)
    assert list(actual.flow_score) == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 256)[0], rel=1e-4
    )


def test_tariffs_match_least_squares(spark, medium_dir, facts):
    eligible_trips = facts[facts.rate_code_key == 1].dropna(
        subset=["fare_amount", "trip_distance_miles"]
    )
    expected = {}
    for month, rows in eligible_trips.groupby("source_file_month"):
        design_matrix = np.c_[
            np.ones(len(rows)), rows.trip_distance_miles, rows.trip_duration_min
        ]
        coefficients, (rss,), *_ = np.linalg.lstsq(
            design_matrix, rows.fare_amount, rcond=None
        )
        rmse = np.sqrt(rss / len(rows))
        expected[month] = pytest.approx([len(rows), *coefficients, rmse], rel=1e-9)
    actual = collect_sorted_rows(learning.fare_model(spark, medium_dir))
    assert {month: fit for month, *fit in actual} == expected


def test_tariff_fit_requires_enough_trips_and_unique_solution(spark):
    def make_month_trips(month: str, count: int, minutes_fn) -> list[dict]:
        return [
            trip(
                f"{month}-02 08:00:00",
                seconds=60 * minutes_fn(n),
                trip_distance=n / 10,
                fare_amount=3 + n / 4 + minutes_fn(n) / 2,
            )
            for n in range(1, count + 1)
        ]

    rows = make_month_trips("2025-01", 10, lambda n: n * n) + make_month_trips(
        "2025-02", 9, lambda n: n * n
    )
    rows += make_month_trips("2025-03", 12, lambda n: 3 * n + 1) + make_month_trips(
        "2025-04", 12, lambda n: 7
    )
    exact_fit, *unsolvable_fits = collect_sorted_rows(
        tariff.fit_tariffs(make_facts_df(spark, rows))
    )
    assert exact_fit[1:] == pytest.approx((10, 3, 2.5, 0.5, 0), abs=1e-5)
    assert [row[1:] for row in unsolvable_fits] == [
        (n, None, None, None, None) for n in (9, 12, 12)
    ]


def test_duration_model_beats_median_baseline_on_holdout(spark, small_dir):
    trips = reference_facts(small_dir).dropna(subset="trip_distance_miles")
    train_trips = trips[trips.pickup_at < "2025-03-01"]
    predictions = table(learning.trip_duration_model(spark, small_dir))
    assert len(predictions) == len(trips) - len(train_trips)
    assert (
        np.isfinite(predictions.predicted_min).all()
        and (predictions.predicted_min > 0).all()
    )
    model_mae = (predictions.predicted_min - predictions.trip_duration_min).abs().mean()
    baseline_mae = (
        (predictions.trip_duration_min - train_trips.trip_duration_min.median())
        .abs()
        .mean()
    )
    assert model_mae <= 0.6 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, medium_dir, facts
):
    holdout_tip_rates = facts[facts.pickup_at >= "2025-03-01"].tip_rate_pct.dropna()
    predictions = table(learning.generous_tip_model(spark, medium_dir))
    num_positive = predictions.is_generous.sum()
    num_negative = (~predictions.is_generous).sum()
    assert (num_positive, num_negative) == (
        (holdout_tip_rates >= 20).sum(),
        (holdout_tip_rates < 20).sum(),
    )
    rank_sum = predictions.generous_probability.rank()[predictions.is_generous].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.67
    assert predictions.generous_probability.mean() == pytest.approx(
        predictions.is_generous.mean(), abs=0.05
    )


def test_saved_models_learn_synthetic_pattern_without_target_leakage(spark, tmp_path):
    def make_zone_trip(minute: int, zone: int, **overrides) -> dict:
        defaults = (
            {"seconds": 1200, "tip_amount": 3.0}
            if zone == 1
            else {"seconds": 300, "tip_amount": 0.0}
        )
        return trip(
            timestamp_at_minute(minute), pulocationid=zone, **defaults | overrides
        )

    train_rows = [make_zone_trip(n, zone=n % 2) for n in range(400)]
    train_rows += [
        make_zone_trip(0, 1, seconds=0.1),
        make_zone_trip(0, 1, trip_distance=None),
        make_zone_trip(0, 1, tip_amount=None),
    ]
    duration_model_path = str(tmp_path / "durations")
    tip_model_path = str(tmp_path / "tips")
    trip_models.train_duration_model(
        make_facts_df(spark, train_rows), duration_model_path
    )
    trip_models.train_tip_model(make_facts_df(spark, train_rows), tip_model_path)

    counterexample = make_zone_trip(
        30, 1, seconds=60, tip_amount=0.0, total_amount=17.75
    )
    holdout_df = make_facts_df(
        spark, [make_zone_trip(30, 0), make_zone_trip(30, 1), counterexample]
    )
    durations = collect_sorted_rows(
        trip_models.predict_durations(holdout_df, duration_model_path),
        "pickup_zone_key",
        "predicted_min",
    )
    assert [value for _, value in durations] == pytest.approx([5, 20, 20], rel=0.1)
    assert durations[1] == durations[2]
    probabilities = collect_sorted_rows(
        trip_models.predict_generous_tips(holdout_df, tip_model_path),
        "pickup_zone_key",
        "generous_probability",
    )
    assert [value for _, value in probabilities] == pytest.approx([0, 1, 1], abs=0.1)
    assert probabilities[1] == probabilities[2]


def test_models_trained_on_empty_input_score_edge_case_trips(spark, tmp_path):
    edge_case_df = make_facts_df(
        spark, [trip(vendorid=None, pulocationid=-5, ratecodeid=None, fare_amount=1e9)]
    )
    duration_model_path = str(tmp_path / "durations")
    tip_model_path = str(tmp_path / "tips")
    trip_models.train_duration_model(edge_case_df.limit(0), duration_model_path)
    trip_models.train_tip_model(edge_case_df.limit(0), tip_model_path)
    assert (
        8
        < trip_models.predict_durations(edge_case_df, duration_model_path)
        .first()
        .predicted_min
        < 12
    )
    assert (
        trip_models.predict_generous_tips(edge_case_df, tip_model_path)
        .first()
        .generous_probability
        == 0.5
    )


def test_training_raises_if_not_converged_within_max_passes(
    spark, small_dir, tmp_path, monkeypatch
):
    trips_df = DataFolder(spark, small_dir).facts("rate_code_key", "tip_rate_pct")
    monkeypatch.setattr(trip_models, "MAX_PASSES", 3)
    for train in (trip_models.train_duration_model, trip_models.train_tip_model):
        with pytest.raises(RuntimeError, match="did not converge"):
            train(trips_df, str(tmp_path / "model"))


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, medium_dir, facts):
    predictions = table(learning.zone_demand_forecast(spark, medium_dir))
    history = facts[facts.pickup_at < "2025-03-25"]
    hourly_counts = facts.groupby(
        ["pickup_zone_key", facts.pickup_at.dt.floor("h")]
    ).size()

    def get_lagged_counts(lag_days: int) -> np.ndarray:
        hours = predictions.hour_start - pd.Timedelta(days=lag_days)
        return hourly_counts.reindex(
            zip(predictions.pickup_zone_key, hours), fill_value=0
        ).to_numpy()

    def sum_squared_errors(predicted) -> float:
        return ((np.asarray(predicted) - get_lagged_counts(0)) ** 2).sum()

    assert len(predictions) == 168 * history.pickup_zone_key.nunique()
    assert list(predictions.nb_trips) == list(get_lagged_counts(0))
    recent_counts = history[
        history.pickup_at >= "2025-02-25"
    ].pickup_zone_key.value_counts()
    mean_baseline = recent_counts.reindex(predictions.pickup_zone_key, fill_value=0) / (
        28 * 24
    )
    assert sum_squared_errors(predictions.predicted_trips) <= 0.8 * sum_squared_errors(
        get_lagged_counts(7)
    )
    assert sum_squared_errors(predictions.predicted_trips) <= 0.97 * sum_squared_errors(
        mean_baseline
    )


def test_forecast_reproduces_constant_weekly_pattern(spark):
    monday_trips = [
        trip(timestamp_at_minute(week * 7 * 1440 + 480 + n))
        for week in range(3)
        for n in (0, 1, 1)
    ]
    new_zone_trip = trip("2025-01-27 08:00", pulocationid=11)
    trips_df = make_facts_df(
        spark,
        [*monday_trips, new_zone_trip, trip("2025-01-27 08:30", total_amount=None)],
    )
    forecast_df = forecast.forecast_week(trips_df, date(2025, 1, 25))
    assert forecast_df.count() == 168
    assert collect_sorted_rows(
        forecast_df.where("nb_trips > 0 OR predicted_trips != 0")
    ) == [(10, datetime(2025, 1, 27, 8), 1, pytest.approx(2))]


def test_forecast_does_not_use_future_data(spark, rough_dir):
    trips_df = DataFolder(spark, rough_dir).facts()
    first_day = date(2025, 3, 4)
    with_future_df, history_only_df = (
        forecast.forecast_week(input_df, first_day).drop("nb_trips")
        for input_df in (trips_df, trips_df.where(trips_df.pickup_date < first_day))
    )
    assert_same_rows(with_future_df, history_only_df)


def test_zone_clusters_are_compact_and_converged(spark, medium_dir, facts):
    actual = table(learning.zone_profile_clusters(spark, medium_dir)).set_index(
        "pickup_zone_key"
    )
    trip_counts = facts.pickup_zone_key.value_counts()
    assert actual.nb_trips.to_dict() == trip_counts[trip_counts >= 50].to_dict()
    profiles = pd.crosstab(facts.pickup_zone_key, facts.pickup_hour, normalize="index")
    profiles = profiles.loc[actual.index]
    centroids = profiles.groupby(actual.cluster_key).mean()
    assert list(centroids.index) == [
        zones.index.min() for _, zones in actual.groupby("cluster_key")
    ]
    assert len(centroids) == 4
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual.centre_distance) == pytest.approx(distances.min(axis=1))
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (actual.centre_distance**2).sum() <= 0.3 * total_sum_of_squares


@pytest.mark.parametrize(
    ("busy_hours", "expected"),
    [([], []), ([8, 8], [0, 0]), ([8, 20, 8, 3], [0, 1, 0, 3])],
)
def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(
    spark, busy_hours, expected
):
    rows = [
        trip(timestamp_at_minute(60 * hour), pulocationid=zone)
        for zone, hour in enumerate(busy_hours)
    ]
    clusters_df = zone_clusters.cluster_zones(make_facts_df(spark, rows), min_trips=1)
    assert collect_sorted_rows(clusters_df) == [
        (zone, 1, cluster, 0) for zone, cluster in enumerate(expected)
    ]


def test_only_injected_anomalies_are_flagged_with_expected_reasons(spark):
    normal_rows = [
        trip(timestamp_at_minute(n), seconds=540 + n, dolocationid=0)
        for n in range(120)
    ]
    normal_rows.append(
        trip(dolocationid=0, fare_amount=None, passenger_count=None, ratecodeid=7)
    )
    anomalous_rows = [
        trip(dolocationid=1, seconds=20),
        trip(
            dolocationid=2,
            fare_amount=120.0,
            tip_amount=27.0,
            total_amount=152.75,
            ratecodeid=5,
        ),
        trip(dolocationid=3, total_amount=95.0),
        trip(dolocationid=4, passenger_count=112),
        trip(dolocationid=5, seconds=0.4),
        trip(
            dolocationid=6,
            seconds=60,
            trip_distance=95,
            fare_amount=400,
            total_amount=408.75,
        ),
    ]
    trips_df = make_facts_df(spark, normal_rows + anomalous_rows)
    scores_df = anomalies.score_trips(trips_df, anomalies.fit_trip_baselines(trips_df))
    actual = collect_sorted_rows(
        scores_df, "dropoff_zone_key", "main_reason", "is_suspect"
    )
    assert len(actual) == len(normal_rows + anomalous_rows)
    assert [(zone, reason) for zone, reason, is_suspect in actual if is_suspect] == [
        (1, "speed"),
        (2, "fare"),
        (3, "unexplained_total"),
        (4, "riders"),
        (5, "speed"),
        (6, "speed"),
    ]


def test_all_trips_are_scored_and_anomaly_rate_is_low(spark, medium_dir, facts):
    scores = table(learning.trip_anomaly_scores(spark, medium_dir))
    assert len(scores) == scores.anomaly_score.count() == len(facts)
    assert 0 < scores.is_suspect.mean() < 0.01
    subsecond_trips = scores[
        scores.dropoff_at - scores.pickup_at < pd.Timedelta(seconds=1)
    ]
    assert set(
        subsecond_trips[subsecond_trips.trip_distance_miles >= 0.5].is_suspect
    ) == {True}
