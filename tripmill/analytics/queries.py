"""Entry points that run each analysis on facts derived from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import (
    demand,
    district_fee,
    export,
    fleet,
    network,
    revenue,
    sketches,
)
from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.model.dimensions import dim_date
from tripmill.model.facts import enrich_trips, build_facts_from_raw
from tripmill.sources.data_folder import DataFolder
from tripmill.sources.warehouse import Warehouse, stored


def top_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ten busiest (pickup zone, hour, payment type) groups in the reporting range."""
    source = DataFolder(spark, data_dir)
    facts = source.facts("payment_type_key", months=settings.calendar_months)
    return demand.top_demand(facts, source.zones())


def zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by demand, with their individual and cumulative share of trips."""
    source = DataFolder(spark, data_dir)
    return demand.zone_ranking(source.facts(), source.zones())


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's three busiest hours, separately for weekdays and weekends."""
    return demand.zone_peak_hours(DataFolder(spark, data_dir).facts())


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in demand per zone, normalized by month length."""
    return demand.zone_month_over_month(DataFolder(spark, data_dir).facts())


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly pickup spikes per zone, relative to the same time in recent weeks."""
    return demand.demand_spikes(DataFolder(spark, data_dir).facts())


def vendor_rate_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by vendor, rate and payment type, with all subtotals."""
    detail_cols = ("rate_code_key", "payment_type_key", "surcharges_amount")
    return revenue.vendor_rate_revenue_cube(
        DataFolder(spark, data_dir).facts(*detail_cols)
    )


def payment_mix_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each pickup zone's trip counts and mean revenue by payment type."""
    facts = DataFolder(spark, data_dir).facts("payment_type_key", "tip_amount")
    return revenue.payment_mix_by_zone(facts)


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily borough revenue with a 7-day mean, month-to-date total and prior-week trips."""
    source = DataFolder(spark, data_dir)
    facts = source.facts(months=settings.calendar_months)
    return revenue.daily_revenue_trend(
        facts, source.zones(), settings.calendar_start, settings.calendar_end
    )


def airport_trip_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue for trips from and to each airport, by hour of day."""
    source = DataFolder(spark, data_dir)
    raw, zones = source.raw_trips(), source.zones()
    # Duplicates share both zone keys, so it is safe to filter before deduplication.
    airport_keys = [row.zone_key for row in zones.filter("is_airport").collect()]
    airport_trips = raw.filter(
        raw["pulocationid"].isin(airport_keys) | raw["dolocationid"].isin(airport_keys)
    )
    return revenue.airport_trip_earnings(
        build_facts_from_raw(airport_trips, details=["tolls_amount"]), zones
    )


def district_fee_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre- and post-fee demand, revenue and speed in and outside the business district."""
    return district_fee.district_fee_impact(
        enrich_trips(DataFolder(spark, data_dir).flagged())
    )


def fleet_allocation(
    spark: SparkSession, data_dir: str, fleet_size: int = 180
) -> DataFrame:
    """Allocate the fleet across pickup zones in proportion to demand, per hour and day type."""
    source = DataFolder(spark, data_dir)
    return fleet.fleet_allocation(source.facts(), source.zones(), fleet_size)


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent trips per borough and clock hour."""
    source = DataFolder(spark, data_dir)
    return fleet.trips_in_progress(source.facts(), source.zones())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net arrivals per zone, with a running total for each day."""
    return fleet.zone_net_flow(DataFolder(spark, data_dir).facts())


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wait from a dropoff to the next pickup, by zone and hour."""
    return fleet.next_pickup_wait(DataFolder(spark, data_dir).facts())


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips each way, revenue and duration percentiles."""
    return network.route_matrix(DataFolder(spark, data_dir).facts())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the route graph, weighted by trip count."""
    return network.zone_flow_rank(DataFolder(spark, data_dir).facts())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the travel-time matrix from shortest paths over observed routes."""
    return network.zone_travel_times(DataFolder(spark, data_dir).facts())


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into service areas by the trip volume between them."""
    return network.zone_service_areas(DataFolder(spark, data_dir).facts())


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 trip revenue per zone and payment type."""
    return sketches.approx_revenue_quantiles(
        DataFolder(spark, data_dir).facts("payment_type_key")
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts from persisted monthly sketches."""
    monthly_sketches = sketches.build_monthly_sketches(
        DataFolder(spark, data_dir).flagged()
    )
    return sketches.approx_distinct_trips(
        stored(sketches.DISTINCT_SKETCHES, monthly_sketches)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes with approximate trip counts."""
    return sketches.approx_frequent_routes(DataFolder(spark, data_dir).facts())


def star_trip_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export trips joined to all five dimensions, partitioned by file month, and read them back."""
    source = DataFolder(spark, data_dir)
    facts = source.facts("rate_code_key", "payment_type_key", "tip_amount")
    dates = dim_date(spark, settings.calendar_start, settings.calendar_end)
    return export.export_trips(Warehouse.scratch(spark), facts, source.zones(), dates)
