"""Fleet analytics: allocation, occupancy, net flow and wait times."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.functions.wallclock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    hour_start,
    to_micros,
)
from tripmill.model.dimensions import join_zone
from tripmill.operators.combine import broadcast_if_small
from tripmill.operators.timeline import overlap_per_period, match_asof_forward


def fleet_allocation(facts: DataFrame, zones: DataFrame, fleet_size: int) -> DataFrame:
    """Allocate the fleet across known zones in proportion to demand, per hour and day type.

    Uses the largest remainder method so that the allocations in each time slot sum to
    `fleet_size`.
    """
    known_zones = zones.filter("NOT is_unknown_zone").selectExpr(
        "zone_key AS pickup_zone_key"
    )
    demand = (
        facts.groupBy("pickup_hour", "is_weekend", "pickup_zone_key")
        .agg(expr("count(*) AS nb_trips"))
        .join(known_zones, "pickup_zone_key")
    )
    partition_by = "PARTITION BY pickup_hour, is_weekend"
    quotas = demand.selectExpr(
        "*",
        f"{fleet_size} * nb_trips DIV sum(nb_trips) OVER ({partition_by}) AS whole",
        f"{fleet_size} * nb_trips % sum(nb_trips) OVER ({partition_by}) AS remainder",
    )
    remainder_rank = f"row_number() OVER ({partition_by} ORDER BY remainder DESC, nb_trips DESC, pickup_zone_key)"
    num_unallocated = f"{fleet_size} - sum(whole) OVER ({partition_by})"
    return quotas.selectExpr(
        "pickup_hour",
        "is_weekend",
        "pickup_zone_key",
        "nb_trips",
        f"int(whole) + int({remainder_rank} <= {num_unallocated}) AS nb_taxis",
    ).filter("nb_taxis > 0")


def trips_in_progress(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and occupied minutes per pickup borough and hour."""
    enriched = join_zone(
        facts, broadcast_if_small(zones), "pickup_zone_key", borough="borough"
    )
    intervals = enriched.select(
        "borough",
        to_micros("pickup_at").alias("start"),
        to_micros("dropoff_at").alias("end"),
    )
    return overlap_per_period(intervals, ["borough"], MICROS_PER_HOUR).select(
        "borough",
        from_micros("period_start").alias("hour_start"),
        expr("nb_open AS nb_trips"),
        expr("peak AS peak_trips"),
        expr(f"covered / {MICROS_PER_MINUTE} AS occupied_minutes"),
    )


def _trip_events(facts: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup event and a dropoff event."""
    return facts.selectExpr(
        "stack(2, pickup_zone_key, pickup_at, true, dropoff_zone_key, dropoff_at, false)"
        " AS (zone_key, stopped_at, is_pickup)"
    )


def zone_net_flow(facts: DataFrame) -> DataFrame:
    """Compute hourly dropoffs minus pickups per zone, with a running total since midnight."""
    hourly_counts = (
        _trip_events(facts)
        .groupBy(
            "zone_key",
            expr("date(stopped_at) AS day"),
            expr("hour(stopped_at) AS hour"),
        )
        .agg(
            expr("count_if(is_pickup) AS nb_pickups"),
            expr("count_if(NOT is_pickup) AS nb_dropoffs"),
        )
    )
    running_window = "OVER (PARTITION BY zone_key, day ORDER BY hour)"
    return hourly_counts.select(
        "zone_key",
        hour_start("day", "hour").alias("hour_start"),
        "nb_pickups",
        "nb_dropoffs",
        expr("nb_dropoffs - nb_pickups AS net_arrivals"),
        expr(f"sum(nb_dropoffs - nb_pickups) {running_window} AS day_balance"),
    )


def next_pickup_wait(facts: DataFrame, max_wait_min: int = 60) -> DataFrame:
    """Aggregate the wait from a dropoff to the zone's next pickup, by zone and hour of day."""
    events = _trip_events(facts).select(
        "zone_key", to_micros("stopped_at").alias("at"), expr("is_pickup AS is_awaited")
    )
    num_matched = "sum(if(wait IS NULL, 0, nb_waiting))"
    mean_wait = f"try_divide(sum(double(wait) * nb_waiting), {num_matched})"
    return (
        match_asof_forward(events, ["zone_key"], max_wait_min * MICROS_PER_MINUTE)
        .groupBy(
            expr("zone_key AS dropoff_zone_key"),
            expr(f"int(at DIV {MICROS_PER_HOUR} % 24) AS dropoff_hour"),
        )
        .agg(
            expr("sum(nb_waiting) AS nb_dropoffs"),
            expr(f"{num_matched} AS nb_followed"),
            expr(f"{mean_wait} / {MICROS_PER_MINUTE} AS avg_wait_min"),
            expr(f"max(wait) / {MICROS_PER_MINUTE} AS max_wait_min"),
        )
    )
