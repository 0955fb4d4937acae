"""Approximate aggregations using fixed-size sketches to avoid the large shuffles of exact ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit, percentile_approx

from tripmill.functions.keys import fingerprint
from tripmill.model.cleaning import valid_trips
from tripmill.schemas import BUSINESS_KEY, ROUTE_KEY
from tripmill.sources.tables import MONTH, Table

DISTINCT_SKETCHES = Table(
    "marts",
    "distinct_sketches",
    "HyperLogLog sketches of each month's trips and routes",
    {MONTH: "date", "nb_rows": "bigint", "trips": "binary", "routes": "binary"},
    MONTH,
)

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_TASKS = 256


def approx_revenue_quantiles(facts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 of `total_amount` per pickup zone and payment type.

    Each estimate is a value from its group, with a relative rank error of at most `rank_error`.
    """
    estimates = percentile_approx(
        "total_amount", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        facts.filter("total_amount IS NOT NULL")
        .groupBy("pickup_zone_key", "payment_type_key")
        .agg(expr("count(*) AS nb_trips"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            "estimates[0] AS p50_revenue",
            "estimates[1] AS p90_revenue",
            "estimates[2] AS p99_revenue",
        )
    )


def build_monthly_sketches(flagged: DataFrame) -> DataFrame:
    """Build the `DISTINCT_SKETCHES` rows. HLL ignores duplicates, so no deduplication is needed."""
    sketches = (
        hll_sketch_agg(fingerprint(key), _HLL_LG_CONFIG_K).alias(name)
        for name, key in (("trips", BUSINESS_KEY), ("routes", ROUTE_KEY))
    )
    return (
        valid_trips(flagged).groupBy(MONTH).agg(expr("count(*) AS nb_rows"), *sketches)
    )


def approx_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month and across all months (scope `all`)."""
    monthly = sketches.selectExpr(
        f"substr(string({MONTH}), 1, 7) AS month_scope",
        "nb_rows",
        "hll_sketch_estimate(trips) AS approx_trips",
        "hll_sketch_estimate(routes) AS approx_routes",
    )
    overall = sketches.selectExpr(
        "'all'",
        "coalesce(sum(nb_rows), 0)",
        "hll_sketch_estimate(hll_union_agg(trips))",
        "hll_sketch_estimate(hll_union_agg(routes))",
    )
    return monthly.union(overall)


def approx_frequent_routes(facts: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find routes with at least `min_share` of all trips, using a frequent-items sketch.

    The count error is less than `min_share / 4` of all trips, and routes with a share below
    `min_share / 2` are never returned.
    """
    top_k = round(2 / min_share)
    # The sketch's count error is bounded by 3.5 / capacity of all trips.
    capacity = round(20 / min_share)
    route = f"concat_ws(' ', {', '.join(ROUTE_KEY)})"
    # Merge the per-partition sketches in two stages so that no single task receives all of them.
    partial_sketches = facts.groupBy(
        expr(f"pmod(spark_partition_id(), {_MERGE_TASKS})")
    ).agg(
        expr(f"approx_top_k_accumulate({route}, {capacity}) AS sketch"),
        expr("count(*) AS nb_trips"),
    )
    top_routes = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {top_k})"
    )
    # Spark fails when combining zero sketches. Group by a constant key so empty tasks skip it.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(expr(f"{top_routes} AS routes"), expr("sum(nb_trips) AS nb_all_trips"))
        .selectExpr("inline(routes)", "nb_all_trips")
        .filter(f"count >= {0.75 * min_share}D * nb_all_trips")
        .selectExpr(
            "bigint(split_part(item, ' ', 1)) AS pickup_zone_key",
            "bigint(split_part(item, ' ', 2)) AS dropoff_zone_key",
            "count AS approx_trips",
            "nb_all_trips",
        )
    )
