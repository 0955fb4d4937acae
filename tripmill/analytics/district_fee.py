"""Impact of the business district fee, using trips entirely outside it as the control group."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripmill.schemas import ROUTE_KEY
from tripmill.session import materialize

FEE_START = date(2025, 1, 5)


def district_fee_impact(
    enriched: DataFrame, fee_start: date = FEE_START, min_charged_pct: int = 90
) -> DataFrame:
    """Compare pre- and post-fee demand, revenue and speed by day type, hour and `in_district`.

    There is no lookup table for the district, so it is inferred as the zones where at least
    `min_charged_pct` percent of post-fee pickups were charged. `demand_effect` is the ratio of trip
    growth inside the district to growth outside for the same day type and hour; a value below 1
    means the fee reduced demand.
    """
    is_after = (col("pickup_date") >= fee_start).alias("is_after")
    distance_filter = "FILTER (WHERE trip_distance_miles IS NOT NULL)"
    # Scan the trips once; later steps use one row per route, day type, hour and period.
    route_stats = materialize(
        enriched.groupBy(*ROUTE_KEY, "is_weekend", "pickup_hour", is_after).agg(
            expr("count(*) AS trips"),
            expr("count_if(cbd_congestion_fee_amount > 0) AS charged"),
            expr("sum(cbd_congestion_fee_amount) AS fees"),
            expr("count(total_amount) AS billed"),
            expr("sum(total_amount) AS revenue"),
            expr("sum(trip_distance_miles) AS miles"),
            expr(f"sum(trip_duration_min) {distance_filter} AS minutes"),
        )
    )
    district_flags = (
        route_stats.filter("is_after")
        .groupBy("pickup_zone_key")
        .agg(expr(f"100 * sum(charged) >= {min_charged_pct} * sum(trips)"))
    )
    for key in ROUTE_KEY:
        route_stats = route_stats.join(
            district_flags.toDF(key, f"{key}_inside"), key, "left"
        )
    in_district = " OR ".join(f"{key}_inside IS TRUE" for key in ROUTE_KEY)

    period_filters = {
        "before": "FILTER (WHERE NOT is_after)",
        "after": "FILTER (WHERE is_after)",
    }
    measures = {
        "trips": "coalesce(sum(trips) {0}, 0)",
        "avg_revenue": "try_divide(sum(revenue) {0}, sum(billed) {0})",
        "mph": "try_divide(sum(miles) {0}, sum(minutes) {0}) * 60",
    }
    comparison = route_stats.groupBy(
        expr(in_district).alias("in_district"), "is_weekend", "pickup_hour"
    ).agg(
        *(
            expr(f"{measure.format(filter_clause)} AS {name}_{period}")
            for name, measure in measures.items()
            for period, filter_clause in period_filters.items()
        ),
        expr(f"sum(fees) {period_filters['after']} AS fee_collected"),
    )
    growth = "try_divide(trips_after, trips_before)"
    control_growth = f"max(if(in_district, NULL, {growth})) OVER (PARTITION BY is_weekend, pickup_hour)"
    effect = expr(f"if(in_district, try_divide({growth}, {control_growth}), NULL)")
    return comparison.withColumn("demand_effect", effect)
