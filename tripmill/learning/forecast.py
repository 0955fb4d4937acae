"""One-week forecast of hourly pickups per zone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.analytics.demand import hourly_pickups
from tripmill.functions.wallclock import hour_start

HOURS_PER_WEEK = 168


def forecast_week(
    facts_df: DataFrame,
    start_date: date,
    half_life_days: float = 42,
    prior_trips: float = 3,
) -> DataFrame:
    """Return `predicted_trips` and the actual `nb_trips` for the 168 hours from `start_date`.

    The forecast uses only earlier trips, weighted by exponential decay. It is the product of the
    citywide mean for that hour of the week, the zone's share of all trips, and the zone's seasonal
    factor for that hour and day type. `prior_trips` is a pseudocount that shrinks the factor
    towards 1 for low-volume zones.
    """
    counts_df = hourly_pickups(facts_df).selectExpr(
        "pickup_zone_key",
        "nb_trips",
        f"datediff(pickup_date, DATE '{start_date}') AS day_no",
        "pmod(day_no, 7) * 24 + pickup_hour AS slot",
        f"if(day_no < 0, pow(2, day_no / {half_life_days}), NULL) AS weight",
    )
    # Total historical weight per day of the week. Days with no trips are treated as missing data.
    weekday_weights = ", ".join(
        f"sum(weight) FILTER (WHERE pmod(day_no, 7) = {n})" for n in range(7)
    )
    day_weights_df = (
        counts_df.filter("day_no < 0").select("day_no", "weight").distinct()
    )
    exposure_df = day_weights_df.selectExpr(f"array({weekday_weights})")
    zone_counts_df = (
        counts_df.groupBy("pickup_zone_key", "slot")
        .agg(
            expr("sum(nb_trips * weight) AS seen"),
            expr("sum(nb_trips) FILTER (WHERE day_no BETWEEN 0 AND 6) AS actual"),
        )
        .groupBy("pickup_zone_key")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(slot, struct(seen, actual)))) AS in_slot"
            ),
            expr("sum(seen) AS zone_seen"),
        )
    )
    zone_hours_df = (
        zone_counts_df.filter("zone_seen IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot")
        .withColumns(
            {
                "hour_start": hour_start(f"DATE '{start_date}'", "slot"),
                "exposure": exposure_df.scalar(),
            }
        )
        .selectExpr(
            "* EXCEPT (in_slot, exposure)",
            "exposure[slot DIV 24] AS exposure",
            "coalesce(in_slot[slot].actual, 0) AS nb_trips",
            "coalesce(in_slot[slot].seen, 0) AS seen",
        )
        .selectExpr("*", "sum(seen) OVER (PARTITION BY slot) AS city_seen")
    )
    seasonal_window = (
        "OVER (PARTITION BY pickup_zone_key, slot % 24, weekday(hour_start) >= 5)"
    )
    zone_share = (
        "try_divide(zone_seen, sum(city_seen) OVER (PARTITION BY pickup_zone_key))"
    )
    seasonal_factor = (
        f"(sum(seen) {seasonal_window} + {prior_trips})"
        f" / (share * sum(city_seen) {seasonal_window} + {prior_trips})"
    )
    return zone_hours_df.selectExpr("*", f"{zone_share} AS share").selectExpr(
        "pickup_zone_key",
        "hour_start",
        "nb_trips",
        f"coalesce(try_divide(city_seen, exposure) * share * {seasonal_factor}, 0) AS predicted_trips",
    )
