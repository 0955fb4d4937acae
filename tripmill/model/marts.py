"""Build the daily revenue, zone hourly demand and data quality marts.

Each mart is built in two steps. A *summary* holds partial aggregates per file month, and its size
does not depend on the number of trips. The summaries are then merged into the mart, and dimensions
are joined only in this second step. The monthly run stores the summaries, so publishing one month
never reads another month's trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripmill.functions.exact import (
    merge_tallies,
    rounded_mean,
    rounded_quotient,
    rounded_ratio_of_sums,
    rounded_sum,
    tally,
)
from tripmill.model.cleaning import trip_status
from tripmill.model.dimensions import (
    PAYMENT_TYPES,
    join_calendar,
    join_code_labels,
    join_zone,
)

REVENUE_MEASURES = (
    "total_amount",
    "fare_amount",
    "tip_amount",
    "surcharges_amount",
    "trip_distance_miles",
)
DEMAND_MEASURES = (
    "total_amount",
    "fare_amount",
    "trip_distance_miles",
    "trip_duration_min",
    "avg_speed_mph",
    "tip_rate_pct",
)
DEMAND_GRAIN = ("pickup_zone_key", "pickup_hour", "is_weekend")


def revenue_summary(facts: DataFrame) -> DataFrame:
    """Pre-aggregate trip counts and revenue measures by file month, date and payment type."""
    return facts.groupBy(
        "source_file_month", "pickup_date_key", "payment_type_key"
    ).agg(expr("count(*) AS nb_trips"), *map(tally, REVENUE_MEASURES))


def assemble_daily_revenue(summary: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the daily revenue mart from revenue summaries."""
    date_columns = ("full_date", "day_name", "is_weekend")
    labelled = join_code_labels(
        join_calendar(summary, dates, *date_columns), PAYMENT_TYPES
    )
    aggregated = labelled.groupBy(*date_columns, "payment_type_label").agg(
        expr("sum(nb_trips) AS nb_trips"), *map(merge_tallies, REVENUE_MEASURES)
    )
    return aggregated.select(
        *date_columns,
        "payment_type_label",
        "nb_trips",
        rounded_sum("total_amount", 2).alias("total_revenue"),
        rounded_sum("fare_amount", 2).alias("total_fare"),
        rounded_sum("tip_amount", 2).alias("total_tips"),
        rounded_sum("surcharges_amount", 2).alias("total_surcharges"),
        rounded_mean("total_amount", 2).alias("avg_revenue_per_trip"),
        rounded_sum("trip_distance_miles", 1).alias("total_distance_miles"),
    )


def mart_daily_revenue(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate trip counts, revenue and distance by date and payment type label.

    Dates missing from `dates` are dropped. Null and unmatched payment codes share a null label.
    """
    return assemble_daily_revenue(revenue_summary(facts), dates)


def demand_summary(facts: DataFrame) -> DataFrame:
    """Pre-aggregate trip counts, active days and measures by file month, zone, hour and day type.

    Every fact falls within its file month, so a bitmap with one bit per day of the month counts
    distinct days without a second shuffle, and the counts are additive across months.
    """
    return facts.groupBy("source_file_month", *DEMAND_GRAIN).agg(
        expr("count(*) AS nb_trips"),
        expr("bigint(bit_count(bit_or(shiftleft(1L, day(pickup_date))))) AS nb_days"),
        *map(tally, DEMAND_MEASURES),
    )


def assemble_zone_hourly_demand(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the zone hourly demand mart from demand summaries."""
    aggregated = summary.groupBy(*DEMAND_GRAIN).agg(
        expr("sum(nb_trips) AS nb_trips"),
        expr("sum(nb_days) AS nb_days"),
        *map(merge_tallies, DEMAND_MEASURES),
    )
    zone_attributes = {
        "pickup_zone_name": "zone_name",
        "pickup_borough": "borough",
        "pickup_is_airport": "is_airport",
    }
    hourly_revenue = rounded_ratio_of_sums(
        "total_amount", "trip_duration_min", 2, times=60
    )
    return join_zone(aggregated, zones, "pickup_zone_key", **zone_attributes).select(
        "pickup_zone_key",
        *zone_attributes,
        "pickup_hour",
        "is_weekend",
        "nb_trips",
        "nb_days",
        rounded_quotient("nb_trips", "nb_days", 1).alias("avg_trips_per_day"),
        rounded_sum("total_amount", 2).alias("total_revenue"),
        rounded_mean("total_amount", 2).alias("avg_revenue_per_trip"),
        rounded_mean("fare_amount", 2).alias("avg_fare"),
        rounded_mean("trip_distance_miles", 2).alias("avg_distance_miles"),
        rounded_mean("trip_duration_min", 1).alias("avg_duration_min"),
        rounded_mean("avg_speed_mph", 1).alias("avg_speed_mph"),
        rounded_mean("tip_rate_pct", 1).alias("avg_tip_rate_pct_card"),
        hourly_revenue.alias("revenue_per_hour_driven"),
    )


def mart_zone_hourly_demand(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate demand and revenue by pickup zone, hour and day type.

    `nb_days` counts the days on which the group had a trip. Unmatched zones get null attributes.
    """
    return assemble_zone_hourly_demand(demand_summary(facts), zones)


def status_summary(flagged: DataFrame) -> DataFrame:
    """Count rows by source file and status, before deduplication."""
    return flagged.groupBy("source_file", "source_file_month", trip_status()).agg(
        expr("count(*) AS nb_rows")
    )


def with_share_of_total(counts: DataFrame, by: str, share: str) -> DataFrame:
    """Add `nb_rows_total` per `by` group, and `nb_rows` as a percentage of it in column `share`."""
    with_totals = counts.withColumn(
        "nb_rows_total", F.sum("nb_rows").over(Window.partitionBy(by))
    )
    return with_totals.withColumn(
        share, rounded_quotient("nb_rows", "nb_rows_total", 3, times=100)
    )


def assemble_data_quality(summary: DataFrame) -> DataFrame:
    """Build the data quality mart from status summaries."""
    return with_share_of_total(summary, by="source_file", share="pct_of_file")


def mart_data_quality(flagged: DataFrame) -> DataFrame:
    """Return the count and percentage of rows valid or rejected by each rule, per source file."""
    return assemble_data_quality(status_summary(flagged))
