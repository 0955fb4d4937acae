"""Anomaly detection for trips that pass validation but are outliers in their peer group.

Peer groups are defined by rate code and distance band. Small groups fall back to the whole band,
and then to all trips. Baselines use medians and spreads that are robust to outliers, and every
score can be attributed to a single metric.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.operators.combine import broadcast_if_small
from tripmill.operators.quantiles import ranked_histogram, value_at
from tripmill.schemas import BUSINESS_KEY
from tripmill.sources.tables import Table


class AnomalyMetric(NamedTuple):
    """A SQL expression over the fact columns, with a minimum spread for low-variance groups."""

    value: str
    min_spread: float


# The published speed uses whole-second durations, so it is null for the very fastest trips.
_DURATION_SECONDS_SQL = "double(CAST(dropoff_at - pickup_at AS DECIMAL(18, 6)))"

# The fare is normalized per mile so that trips of any length are comparable.
ANOMALY_METRICS = {
    "speed": AnomalyMetric(
        f"ln(try_divide(trip_distance_miles * 3600, {_DURATION_SECONDS_SQL}) + 0.1)",
        0.1,
    ),
    "fare": AnomalyMetric(
        "ln((fare_amount + 1) / (coalesce(trip_distance_miles, 0) + 1))", 0.1
    ),
    "tip": AnomalyMetric("tip_amount / (fare_amount + 1)", 0.1),
    "tolls": AnomalyMetric("tolls_amount", 4.0),
    "unexplained_total": AnomalyMetric(
        "total_amount - fare_amount - tip_amount - tolls_amount - surcharges_amount",
        1.0,
    ),
    "riders": AnomalyMetric("double(passenger_count)", 1.5),
}

TRIP_BASELINES = Table(
    "marts",
    "normal_trips",
    "The median and spread of each measure among peers; a null band or rate code stands for all",
    {
        "distance_band": "bigint",
        "rate_code_key": "bigint",
        **dict.fromkeys(ANOMALY_METRICS, "struct<median: double, spread: double>"),
    },
)

# The range from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


def _with_distance_band(facts_df: DataFrame) -> DataFrame:
    """Add `distance_band`: buckets growing by about 40% from 0.25 miles, or -1 for null."""
    band = "greatest(floor(2 * log2(trip_distance_miles / 0.25)), 0)"
    return facts_df.selectExpr(
        "*", f"if(trip_distance_miles IS NULL, -1, {band}) AS distance_band"
    )


def fit_trip_baselines(facts_df: DataFrame, min_peers: int = 30) -> DataFrame:
    """Compute `TRIP_BASELINES`, omitting rate code and band groups smaller than `min_peers`."""
    # Bin values at a tenth of the minimum spread to keep the histograms small.
    bin_widths = {
        name: f"{metric.min_spread / 10}D" for name, metric in ANOMALY_METRICS.items()
    }
    binned_metrics = ", ".join(
        f"rint(({ANOMALY_METRICS[name].value}) / {width}) * {width}"
        for name, width in bin_widths.items()
    )
    group_cols = ("distance_band", "rate_code_key")
    # Aggregate before expanding to the three rollup levels, to avoid tripling the trip rows.
    rollup_levels = "stack(3, 0, distance_band, rate_code_key, 1, distance_band, NULL, 2, NULL, NULL)"
    counts_df = (
        _with_distance_band(facts_df)
        .selectExpr(*group_cols, f"posexplode(array({binned_metrics})) AS (no, value)")
        .filter("NOT isnan(value)")
        .groupBy(*group_cols, "no", "value")
        .count()
        .selectExpr(
            f"{rollup_levels} AS (circle, {', '.join(group_cols)})",
            "no",
            "value",
            "count",
        )
        .filter("circle > 0 OR rate_code_key IS NOT NULL")
    )
    p10, median, p90 = (
        value_at("value", f"group_size * {quantile}") for quantile in (0.1, 0.5, 0.9)
    )
    metric_stats_df = (
        ranked_histogram(counts_df, [*group_cols, "no"], "value", weight="count")
        .filter(f"group_size >= {min_peers} OR distance_band IS NULL")
        .groupBy(*group_cols, "no")
        .agg(
            median.alias("median"),
            ((p90 - p10) / _INTERDECILE_RANGE_SIGMAS).alias("spread"),
        )
    )
    return metric_stats_df.groupBy(*group_cols).agg(
        *(
            expr(f"max(struct(median, spread)) FILTER (WHERE no = {index}) AS {name}")
            for index, name in enumerate(ANOMALY_METRICS)
        )
    )


def score_trips(
    facts_df: DataFrame, baselines_df: DataFrame, threshold: float = 6
) -> DataFrame:
    """Compute each trip's `anomaly_score`: the largest absolute robust z-score of its metrics.

    `main_reason` names that metric. A null metric scores zero, and a NaN metric scores infinity.
    """
    baselines_df = broadcast_if_small(baselines_df)
    stats_struct = f"struct({', '.join(ANOMALY_METRICS)})"
    rate_baselines_df = baselines_df.selectExpr(
        "distance_band", "rate_code_key", f"{stats_struct} AS close_peers"
    )
    all_rates_df = baselines_df.filter("rate_code_key IS NULL")
    band_baselines_df = all_rates_df.selectExpr(
        "distance_band", f"{stats_struct} AS peers"
    )
    global_baseline = (
        baselines_df.filter("distance_band IS NULL").selectExpr(stats_struct).scalar()
    )
    joined_df = (
        _with_distance_band(facts_df)
        .join(rate_baselines_df, ["distance_band", "rate_code_key"], "left")
        .join(band_baselines_df, "distance_band", "left")
        .withColumn("everyone", global_baseline)
    )

    def build_z_score_sql(name: str, metric: AnomalyMetric) -> str:
        baseline = f"coalesce(close_peers.{name}, peers.{name}, everyone.{name})"
        spread = f"greatest({baseline}.spread, {metric.min_spread})"
        z_score = f"abs({metric.value} - {baseline}.median) / {spread}"
        return f"coalesce(nanvl({z_score}, double('inf')), 0) AS {name}"

    reason_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in ANOMALY_METRICS)
    z_scores_df = joined_df.selectExpr(
        *BUSINESS_KEY, *(build_z_score_sql(*item) for item in ANOMALY_METRICS.items())
    )
    return z_scores_df.selectExpr(
        *BUSINESS_KEY,
        f"greatest({', '.join(ANOMALY_METRICS)}) AS anomaly_score",
        f"CASE anomaly_score {reason_cases} END AS main_reason",
        f"anomaly_score >= {threshold} AS is_suspect",
    )
