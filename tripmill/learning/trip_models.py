"""Models that predict trip duration and the probability of a generous tip.

Both are linear models over a few coarse features. Trips with identical features are aggregated into
weighted rows before training, so the solver iterates over those instead of individual trips.
Feature hashing needs no vocabulary and lets a saved model score unseen zones and codes.
"""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from tripmill.schemas import BUSINESS_KEY
from tripmill.session import cut_lineage

GENEROUS_TIP_PCT = 20

# The only non-categorical feature. It lets sparse distance bands follow the overall trend.
_TREND_FEATURE = "distance_trend"

_TRIP_FEATURES = {
    "origin": "pickup_zone_key",
    "destination": "dropoff_zone_key",
    "time_slot": "pickup_hour + if(is_weekend, 24, 0)",
    "distance_band": "floor(3 * log2(trip_distance_miles))",
    _TREND_FEATURE: "coalesce(floor(3 * log2(trip_distance_miles)), 0) / 6",
}
_TIP_FEATURES = _TRIP_FEATURES | {
    "vendor": "vendor_key",
    "tariff": "rate_code_key",
    "fare_band": "floor(3 * log2(fare_amount))",
}
_NUM_HASHED_FEATURES = 1 << 14
_SHRINKAGE = 3

# Training stops when the relative loss improvement is below this, and fails if it never converges.
TOLERANCE = 1e-6
MAX_PASSES = 5000

# Priors: a pace of 4 to 6 minutes per mile, and a 50% probability of a generous tip.
_PRIOR_LOG_PACES = (math.log(4), math.log(6))
_PRIOR_TIP_LABELS = (0.0, 1.0)


def _with_features(facts: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return facts.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in features.items())
    )


def _hash_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=[name for name in features if name != _TREND_FEATURE],
        outputCol="features",
    )
    return hasher.transform(df)


def _fit_regression(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Mapping[str, str],
    prior_labels: tuple[float, ...],
) -> LinearRegressionModel | LogisticRegressionModel:
    """Fit a model on weighted rows. The prior labels keep the fit well defined with little data."""
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(prior_labels))).alias("label"), lit(1).alias("weight")
    )
    train_df = cut_lineage(train_df.unionByName(prior_df, allowMissingColumns=True))
    (total_weight,) = train_df.agg(F.sum("weight")).first()
    # With unstandardized features, regularization that decreases with sample size shrinks the
    # coefficients of rare zones and codes while barely affecting common ones.
    estimator.setParams(
        weightCol="weight",
        standardization=False,
        regParam=_SHRINKAGE / total_weight,
        tol=TOLERANCE,
        maxIter=MAX_PASSES,
    )
    model = estimator.fit(_hash_features(train_df, features))
    if model.summary.totalIterations >= MAX_PASSES:
        raise RuntimeError(f"training did not converge in {MAX_PASSES} passes")
    return model


def train_duration_model(
    facts: DataFrame, path: str, believable_paces: tuple[float, float] = (0.75, 30)
) -> None:
    """Train a regression on log pace (minutes per mile) and save the model to a new `path`.

    A pace outside `believable_paces` (by default 80 down to 2 mph) is treated as a meter fault and
    clipped to the nearest bound. This keeps every trip without letting an outlier skew its zone.
    """
    min_pace, max_pace = believable_paces
    clipped_pace = f"least(greatest(trip_duration_min / trip_distance_miles, {min_pace}), {max_pace})"
    train_df = (
        _with_features(facts.filter("trip_distance_miles > 0"), _TRIP_FEATURES)
        .groupBy(*_TRIP_FEATURES)
        .agg(F.expr(f"avg(ln({clipped_pace})) AS label"), F.expr("count(*) AS weight"))
    )
    _fit_regression(
        LinearRegression(solver="l-bfgs"), train_df, _TRIP_FEATURES, _PRIOR_LOG_PACES
    ).save(path)


def predict_durations(facts: DataFrame, path: str) -> DataFrame:
    """Return `predicted_min` for each trip with a distance, using features known at pickup."""
    features_df = _with_features(
        facts.filter("trip_distance_miles IS NOT NULL"), _TRIP_FEATURES
    )
    scored_df = LinearRegressionModel.load(path).transform(
        _hash_features(features_df, _TRIP_FEATURES)
    )
    return scored_df.selectExpr(
        *BUSINESS_KEY,
        "trip_duration_min",
        "exp(prediction) * trip_distance_miles AS predicted_min",
    )


def _labeled_card_trips(facts: DataFrame) -> DataFrame:
    card_trips_df = facts.filter("tip_rate_pct IS NOT NULL")
    is_generous = col("tip_rate_pct") >= GENEROUS_TIP_PCT
    return _with_features(card_trips_df, _TIP_FEATURES).withColumn(
        "is_generous", is_generous
    )


def train_tip_model(facts: DataFrame, path: str) -> None:
    """Train a generous-tip classifier on card trips and save the model to a new `path`."""
    train_df = (
        _labeled_card_trips(facts)
        .groupBy(*_TIP_FEATURES, F.expr("double(is_generous) AS label"))
        .agg(F.expr("count(*) AS weight"))
    )
    _fit_regression(
        LogisticRegression(), train_df, _TIP_FEATURES, _PRIOR_TIP_LABELS
    ).save(path)


def predict_generous_tips(facts: DataFrame, path: str) -> DataFrame:
    """Return `generous_probability` and the actual `is_generous` label for each card trip."""
    scored_df = LogisticRegressionModel.load(path).transform(
        _hash_features(_labeled_card_trips(facts), _TIP_FEATURES)
    )
    probability = vector_to_array(col("probability"))[1].alias("generous_probability")
    return scored_df.select(*BUSINESS_KEY, "is_generous", probability)
