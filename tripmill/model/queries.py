"""Queries that build each layer of the trip model from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.model import cleaning, dimensions, facts, marts, staging
from tripmill.operators.combine import union_all
from tripmill.sources import tables
from tripmill.sources.data_folder import DataFolder
from tripmill.sources.warehouse import Warehouse, register_temp_view, stored


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all raw trips with business column names and register the `stg_trips` view."""
    return register_temp_view(DataFolder(spark, data_dir).staged(), "stg_trips")


def flag_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all trips that have a file month, flagged with the first quality rule they violate."""
    return cleaning.flag_trips(DataFolder(spark, data_dir).staged(), settings)


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that pass every quality rule, including duplicates."""
    return cleaning.valid_trips(DataFolder(spark, data_dir).flagged())


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trips and add the surrogate key, calendar columns, speed and tip rate."""
    return facts.enrich_trips(DataFolder(spark, data_dir).flagged())


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by file month and read it back."""
    trips = facts.build_facts_from_raw(DataFolder(spark, data_dir).raw_trips())
    return stored(tables.FACTS, trips)


def dim_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the date dimension and return it with the trip count for each date."""
    calendar = stored(tables.DIM_DATE, _build_date_dimension(spark, settings))
    trips = DataFolder(spark, data_dir).facts(months=settings.calendar_months)
    trip_counts = trips.groupBy("pickup_date_key").count().toDF("date_key", "nb_trips")
    return calendar.join(trip_counts, "date_key", "left").fillna(0, "nb_trips")


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone dimension, built from the `stg_zones` view."""
    staged = register_temp_view(
        staging.stage_zones(DataFolder(spark, data_dir).raw_zones()), "stg_zones"
    )
    return stored(tables.DIM_ZONE, dimensions.dim_zone(staged))


def code_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment, rate and vendor dimensions and return each code with its trip count."""
    warehouse = Warehouse.scratch(spark)
    warehouse.rebuild_tables(
        {
            tables.CODE_DIMENSIONS[name]: df
            for name, df in dimensions.build_code_dimensions(spark).items()
        }
    )
    all_codes = union_all(
        warehouse.read(table)
        .select(lit(name), "*")
        .toDF("dimension_name", "code_key", "code_label")
        for name, table in tables.CODE_DIMENSIONS.items()
    )
    trips = DataFolder(spark, data_dir).facts("payment_type_key", "rate_code_key")
    key_columns = [
        col(lookup.key_column).alias(lookup.name) for lookup in dimensions.CODE_LOOKUPS
    ]
    trip_counts = (
        trips.groupBy(*key_columns)
        .count()
        .unpivot("count", None, "dimension_name", "code_key")
        .groupBy("dimension_name", "code_key")
        .agg(F.sum("count").alias("nb_trips"))
    )
    return all_codes.join(trip_counts, ["dimension_name", "code_key"], "left").fillna(
        0, "nb_trips"
    )


def mart_daily_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return the mart of trip counts, revenue and distance by date and payment type."""
    trips = DataFolder(spark, data_dir).facts(
        "payment_type_key",
        "tip_amount",
        "surcharges_amount",
        months=settings.calendar_months,
    )
    return stored(
        tables.DAILY_REVENUE,
        marts.mart_daily_revenue(trips, _build_date_dimension(spark, settings)),
    )


def mart_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of demand and revenue by pickup zone, hour and day type."""
    data_folder = DataFolder(spark, data_dir)
    mart = marts.mart_zone_hourly_demand(
        data_folder.facts("tip_rate_pct"), data_folder.zones()
    )
    return stored(tables.ZONE_HOURLY_DEMAND, mart)


def mart_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of valid and rejected row counts by source file."""
    mart = marts.mart_data_quality(DataFolder(spark, data_dir).flagged())
    return stored(tables.DATA_QUALITY, mart)


def _build_date_dimension(spark: SparkSession, settings: Settings) -> DataFrame:
    return dimensions.dim_date(spark, settings.calendar_start, settings.calendar_end)
