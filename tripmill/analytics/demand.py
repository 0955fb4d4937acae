"""Demand reports by pickup zone and time period.

Every report aggregates before ranking or joining labels, so its windows and joins process one row
per zone and period and are unaffected by skew in the trip counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    date_add,
    desc,
    expr,
    row_number,
    unix_date,
    weekday,
)

from tripmill.functions.exact import rounded_mean, rounded_sum, tally
from tripmill.functions.wallclock import hour_start
from tripmill.model.dimensions import PAYMENT_TYPES, join_code_labels, join_zone
from tripmill.session import cut_lineage

# Placeholders in the management report for a missing zone name and for any other missing label.
MISSING_ZONE = "Inconnue"
MISSING_LABEL = "Inconnu"


def top_demand(facts: DataFrame, zones: DataFrame, count: int = 10) -> DataFrame:
    """Return the top (pickup zone, hour, payment type) groups by trip count, with their revenue."""
    grain = ("pickup_zone_key", "pickup_hour", "payment_type_key")
    rank_order = [desc("nb_trips"), *map(asc_nulls_last, grain)]
    top_groups = (
        facts.groupBy(*grain)
        .agg(expr("count(*) AS nb_trips"), tally("total_amount"))
        .orderBy(rank_order)
        .limit(count)
        .withColumn("demand_rank", row_number().over(Window.orderBy(rank_order)))
    )
    enriched = join_zone(
        top_groups, zones, "pickup_zone_key", zone_name="zone_name", borough="borough"
    )
    return (
        join_code_labels(enriched, PAYMENT_TYPES)
        .select(
            "demand_rank",
            expr(f"coalesce(zone_name, '{MISSING_ZONE}') AS pickup_zone"),
            expr(f"coalesce(borough, '{MISSING_LABEL}') AS borough"),
            "pickup_hour",
            expr(f"coalesce(payment_type_label, '{MISSING_LABEL}') AS payment_type"),
            "nb_trips",
            rounded_sum("total_amount", 2).alias("total_revenue"),
            rounded_mean("total_amount", 2).alias("avg_revenue_per_trip"),
        )
        .orderBy("demand_rank")
    )


def zone_ranking(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank pickup zones by demand, overall and per borough, with their share of all trips."""
    per_zone = facts.groupBy("pickup_zone_key").agg(
        expr("count(*) AS nb_trips"),
        expr("sum(total_amount) AS total_revenue"),
        expr("avg(total_amount) AS avg_revenue_per_trip"),
    )
    enriched = join_zone(
        per_zone, zones, "pickup_zone_key", zone_name="zone_name", borough="borough"
    )
    # The overall ranking uses an unpartitioned window, but its input is only one row per zone.
    rank_order = "ORDER BY nb_trips DESC, pickup_zone_key"
    return enriched.selectExpr(
        "pickup_zone_key",
        "zone_name",
        "borough",
        "nb_trips",
        "total_revenue",
        "avg_revenue_per_trip",
        f"row_number() OVER ({rank_order}) AS demand_rank",
        f"row_number() OVER (PARTITION BY borough {rank_order}) AS borough_rank",
        "nb_trips * 100 / sum(nb_trips) OVER () AS share_pct",
        f"sum(nb_trips) OVER ({rank_order}) * 100 / sum(nb_trips) OVER () AS cumulative_pct",
    )


def zone_peak_hours(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each zone's `top_n` hours by trip count, separately for weekdays and weekends."""
    partition_by = "PARTITION BY pickup_zone_key, is_weekend"
    return (
        facts.groupBy("pickup_zone_key", "is_weekend", "pickup_hour")
        .agg(
            expr("count(*) AS nb_trips"),
            expr("avg(total_amount) AS avg_revenue_per_trip"),
        )
        .selectExpr(
            "pickup_zone_key",
            "is_weekend",
            f"row_number() OVER ({partition_by} ORDER BY nb_trips DESC, pickup_hour) AS peak_rank",
            "pickup_hour",
            "nb_trips",
            f"nb_trips * 100 / sum(nb_trips) OVER ({partition_by}) AS share_pct",
            "avg_revenue_per_trip",
        )
        .filter(f"peak_rank <= {top_n}")
    )


def zone_month_over_month(facts: DataFrame) -> DataFrame:
    """Compare each zone's trips per day and rank with the prior month, for all months with data."""
    counts = cut_lineage(facts.groupBy("pickup_zone_key", "source_file_month").count())
    # Both collections are bounded to one entry per calendar month.
    all_months = counts.agg(collect_set("source_file_month")).scalar()
    per_zone = counts.groupBy("pickup_zone_key").agg(
        expr(
            "map_from_entries(collect_list(struct(source_file_month, count))) AS trips_in"
        )
    )
    ranked = (
        per_zone.withColumn("months", all_months)
        .selectExpr(
            "pickup_zone_key", "trips_in", "explode(months) AS source_file_month"
        )
        .withColumn("nb_trips", expr("coalesce(trips_in[source_file_month], 0)"))
        .selectExpr(
            "* EXCEPT (trips_in)",
            "nb_trips / day(last_day(source_file_month)) AS trips_per_day",
            "rank() OVER (PARTITION BY source_file_month ORDER BY nb_trips DESC) AS demand_rank",
        )
    )
    prev_month_window = (
        "OVER (PARTITION BY pickup_zone_key"
        " ORDER BY year(source_file_month) * 12 + month(source_file_month)"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return ranked.selectExpr(
        "* EXCEPT (demand_rank)",
        f"try_divide(trips_per_day, max(trips_per_day) {prev_month_window}) AS demand_ratio",
        "demand_rank",
        f"max(demand_rank) {prev_month_window} - demand_rank AS rank_gain",
    )


def hourly_pickups(facts: DataFrame) -> DataFrame:
    """Count trips per pickup zone, date and hour, computed once for reuse. Omits empty hours."""
    grouped = facts.groupBy("pickup_zone_key", "pickup_date", "pickup_hour")
    return cut_lineage(grouped.agg(expr("count(*) AS nb_trips")))


def demand_spikes(
    facts: DataFrame, lookback_weeks: int = 4, min_score: float = 3
) -> DataFrame:
    """Detect hourly pickup spikes per zone, relative to the same weekday and hour in prior weeks.

    The score is a Poisson z-score, smoothed for low-volume zones. Days with less than
    `lookback_weeks` of history are excluded.
    """
    counts = hourly_pickups(facts)
    lookback_window = (
        Window.partitionBy("pickup_zone_key", "pickup_hour", weekday("pickup_date"))
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    first_scored_date = counts.agg(
        date_add(F.min("pickup_date"), 7 * lookback_weeks)
    ).scalar()
    return (
        counts.withColumn("earlier_trips", F.sum("nb_trips").over(lookback_window))
        .filter(col("pickup_date") >= first_scored_date)
        .withColumn("hour_start", hour_start("pickup_date", "pickup_hour"))
        .selectExpr(
            "pickup_zone_key",
            "hour_start",
            "nb_trips",
            f"coalesce(earlier_trips, 0) / {lookback_weeks} AS baseline",
            "(nb_trips - baseline) / sqrt(baseline + 1) AS score",
        )
        .filter(col("score") >= min_score)
    )
