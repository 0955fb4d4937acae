"""Revenue reports by vendor, rate code, payment type, day and airport."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.model.dimensions import (
    CARD,
    CASH,
    FLEX_FARE,
    PAYMENT_TYPES,
    RATE_CODES,
    VENDORS,
    join_code_labels,
    join_zone,
)


def vendor_rate_revenue_cube(facts: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by vendor, rate and payment label, with all subtotals.

    `subtotal_level` is a bitmask of the rolled-up dimensions (vendor = 4, rate = 2, payment = 1).
    It distinguishes subtotal nulls from the null labels of unmapped codes.
    """
    dimensions = (VENDORS, RATE_CODES, PAYMENT_TYPES)
    label_cols = [dim.label_column for dim in dimensions]
    # Pre-aggregate because the cube expands each input row into eight.
    aggregated = facts.groupBy(*(dim.key_column for dim in dimensions)).agg(
        expr("count(*) AS nb_trips"),
        expr("count(total_amount) AS nb_billed"),
        expr("sum(total_amount) AS revenue"),
        expr("sum(surcharges_amount) AS surcharges"),
    )
    totals = (
        join_code_labels(aggregated, *dimensions)
        .cube(*label_cols)
        .agg(
            expr("int(grouping_id()) AS subtotal_level"),
            expr("sum(nb_trips) AS nb_trips"),
            expr("sum(revenue) AS total_revenue"),
            expr("try_divide(sum(revenue), sum(nb_billed)) AS avg_revenue_per_trip"),
            expr("sum(surcharges) AS total_surcharges"),
        )
    )
    return totals.selectExpr("subtotal_level", "* EXCEPT (subtotal_level)")


def payment_mix_by_zone(facts: DataFrame) -> DataFrame:
    """Compute each pickup zone's trips and mean revenue by payment type, and its card tip rate."""
    payment_codes = {"flex": FLEX_FARE, "card": CARD, "cash": CASH}
    filters = {
        name: f"FILTER (WHERE payment_type_key = {code})"
        for name, code in payment_codes.items()
    }
    tip_is_known = f"payment_type_key = {CARD} AND tip_amount IS NOT NULL"
    tip_filter = f"FILTER (WHERE {tip_is_known} AND fare_amount > 0)"
    measures = [
        *(f"count(*) {clause} AS nb_{name}" for name, clause in filters.items()),
        f"count(*) - count_if(payment_type_key IN {tuple(payment_codes.values())}) AS nb_other",
        *(
            f"avg(total_amount) {clause} AS avg_revenue_{name}"
            for name, clause in filters.items()
        ),
        f"sum(tip_amount) {tip_filter} / sum(fare_amount) {tip_filter} * 100 AS card_tip_pct",
    ]
    return facts.groupBy("pickup_zone_key").agg(*map(expr, measures))


def daily_revenue_trend(
    facts: DataFrame, zones: DataFrame, start: date, end: date
) -> DataFrame:
    """Build a gap-filled daily revenue series per pickup borough for dates in `[start, end)`."""
    per_zone = (
        facts.filter(f"pickup_date >= DATE '{start}' AND pickup_date < DATE '{end}'")
        .groupBy("pickup_zone_key", expr("pickup_date AS full_date"))
        .agg(expr("count(*) AS nb_trips"), expr("sum(total_amount) AS revenue"))
    )
    # Each borough's map is bounded to one entry per day in the range.
    per_borough = (
        join_zone(per_zone, zones, "pickup_zone_key", borough="borough")
        .groupBy("borough", "full_date")
        .agg(
            expr(
                "struct(sum(nb_trips) AS nb_trips, sum(revenue) AS revenue) AS figures"
            )
        )
        .groupBy("borough")
        .agg(
            expr("map_from_entries(collect_list(struct(full_date, figures))) AS on_day")
        )
    )
    daily_totals = per_borough.selectExpr(
        "*",
        f"explode(sequence(DATE '{start}', date_sub(DATE '{end}', 1))) AS full_date",
    ).selectExpr(
        "borough",
        "full_date",
        "coalesce(on_day[full_date].nb_trips, 0) AS nb_trips",
        "coalesce(on_day[full_date].revenue, 0) AS total_revenue",
    )
    borough_window = "PARTITION BY borough ORDER BY full_date"
    mtd_window = "PARTITION BY borough, trunc(full_date, 'month') ORDER BY full_date"
    return daily_totals.selectExpr(
        "*",
        f"avg(total_revenue) OVER ({borough_window} ROWS 6 PRECEDING) AS avg_revenue_7d",
        f"sum(total_revenue) OVER ({mtd_window}) AS month_to_date_revenue",
        f"lag(nb_trips, 7) OVER ({borough_window}) AS trips_week_before",
    )


def airport_trip_earnings(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue for trips from and to each airport, by pickup hour."""
    endpoints = facts.selectExpr(
        "*",
        "stack(2, pickup_zone_key, 'from', dropoff_zone_key, 'to') AS (zone_key, direction)",
    )
    earnings = endpoints.groupBy(
        expr("zone_key AS airport_zone_key"), "direction", "pickup_hour"
    ).agg(
        expr("count(*) AS nb_trips"),
        expr("avg(total_amount) AS avg_revenue_per_trip"),
        expr("avg(tolls_amount) AS avg_tolls"),
        expr("try_divide(sum(total_amount), sum(trip_duration_min)) * 60").alias(
            "revenue_per_hour_driven"
        ),
    )
    airports = zones.filter("is_airport").selectExpr(
        "zone_key AS airport_zone_key", "zone_name AS airport_name"
    )
    return airports.join(earnings, "airport_zone_key")
