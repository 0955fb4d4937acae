"""Named queries that train and apply the models on the trip facts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.learning import anomalies, forecast, tariff, trip_models, zone_clusters
from tripmill.schemas import BUSINESS_KEY
from tripmill.session import materialize, create_scratch_path
from tripmill.sources.data_folder import DataFolder
from tripmill.sources.warehouse import stored

FIRST_SCORED_DAY = date(2025, 3, 1)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective standard tariff: base fare, per-mile and per-minute rates."""
    return tariff.fit_tariffs(DataFolder(spark, data_dir).facts("rate_code_key"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a duration model on trips before `first_scored_day`, then score the rest."""
    train_df, test_df = _train_test_split(
        DataFolder(spark, data_dir).facts("rate_code_key"), first_scored_day
    )
    model_path = create_scratch_path(spark, "duration-model")
    trip_models.train_duration_model(train_df, model_path)
    return trip_models.predict_durations(test_df, model_path)


def generous_tip_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train and save a generous-tip classifier on earlier card trips, then score the later ones."""
    facts_df = DataFolder(spark, data_dir).facts("rate_code_key", "tip_rate_pct")
    train_df, test_df = _train_test_split(facts_df, first_scored_day)
    model_path = create_scratch_path(spark, "tip-model")
    trip_models.train_tip_model(train_df, model_path)
    return trip_models.predict_generous_tips(test_df, model_path)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2025, 3, 25)
) -> DataFrame:
    """Forecast one week of hourly pickups per zone, alongside the actual counts."""
    return forecast.forecast_week(DataFolder(spark, data_dir).facts(), start_date)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones by hourly pickup profile, e.g. into commuter, office and nightlife zones."""
    return zone_clusters.cluster_zones(DataFolder(spark, data_dir).facts())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the peer group baselines, then score every trip against them."""
    extra_cols = "rate_code_key passenger_count tip_amount tolls_amount surcharges_amount".split()
    facts_df = materialize(
        DataFolder(spark, data_dir)
        .facts(*extra_cols)
        .select(*BUSINESS_KEY, *extra_cols)
    )
    baselines_df = stored(
        anomalies.TRIP_BASELINES, anomalies.fit_trip_baselines(facts_df)
    )
    return anomalies.score_trips(facts_df, baselines_df)


def _train_test_split(
    facts_df: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    cutoff = f"TIMESTAMP_NTZ '{split_date}'"
    return facts_df.filter(f"pickup_at < {cutoff}"), facts_df.filter(
        f"pickup_at >= {cutoff}"
    )
