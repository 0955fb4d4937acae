"""Estimation of the effective metered tariff by linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.model.dimensions import STANDARD_RATE

# Distance and duration are treated as collinear below this fraction of unexplained variance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(facts_df: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit a monthly least-squares regression of standard-rate fares on distance and duration.

    Covariances are computed in a single pass, and the normal equations are solved in closed form.
    The intercept is the base fare. The fit is null for a month with fewer than `min_trips` trips
    or without a unique solution.
    """
    trips_df = facts_df.filter(f"rate_code_key = {STANDARD_RATE}").selectExpr(
        "source_file_month",
        "trip_distance_miles AS d",
        "trip_duration_min AS t",
        "fare_amount AS f",
    )
    moments_df = (
        trips_df.filter("d IS NOT NULL AND f IS NOT NULL")
        .groupBy("source_file_month")
        .agg(
            expr("count(*) AS nb_trips"),
            *(expr(f"avg({x}) AS {x}") for x in "dtf"),
            *(
                expr(f"covar_pop({x}, {y}) AS {x}{y}")
                for x, y in "dd dt tt df tf ff".split()
            ),
        )
    )
    is_solvable = f"nb_trips >= {min_trips} AND dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE} * dd * tt"
    coefficients_df = moments_df.selectExpr(
        "*",
        f"if({is_solvable}, dd * tt - dt * dt, NULL) AS determinant",
        "(df * tt - tf * dt) / determinant AS per_mile",
        "(tf * dd - df * dt) / determinant AS per_minute",
        "ff - per_mile * df - per_minute * tf AS unexplained",
    )
    return coefficients_df.selectExpr(
        "source_file_month",
        "nb_trips",
        "f - per_mile * d - per_minute * t AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(if(unexplained < 0, 0, unexplained)) AS rmse",
    )
