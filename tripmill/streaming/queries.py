"""Run the streaming jobs on a data folder's raw trips, restarting them between input batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tripmill.operators.combine import union_all
from tripmill.sources import tables
from tripmill.sources.data_folder import DataFolder
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming import intake, live_tables
from tripmill.streaming.arrivals import replay
from tripmill.streaming.journal import DAY
from tripmill.streaming.spells import DEMAND_SESSIONS


def stream_load_raw(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Append streamed trips to a raw table exactly once and return statistics per source file."""
    warehouse = _replay_into_warehouse(spark, data_dir, intake.load_raw, deliveries)
    return (
        intake.read_streamed_raw(warehouse)
        .groupBy(expr("_source_file AS source_file"))
        .agg(
            expr("count(*) AS nb_rows"),
            expr("min(tpep_pickup_datetime) AS first_pickup_at"),
            expr("max(tpep_pickup_datetime) AS last_pickup_at"),
            expr("sum(trip_distance) AS total_distance_miles"),
        )
    )


def stream_flag_quarantine(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Route streamed trips to the accepted or quarantine table and summarize each by month and status."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, intake.flag_and_quarantine, deliveries
    )
    routed_trips = union_all(
        warehouse.read(table).withColumn("destination", lit(table.name))
        for table in (intake.ACCEPTED, intake.QUARANTINE)
    )
    return routed_trips.groupBy("destination", tables.MONTH, "status").agg(
        expr("count(*) AS nb_rows"),
        expr("min(pickup_at) AS first_pickup_at"),
        expr("max(pickup_at) AS last_pickup_at"),
    )


def stream_rejection_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Compute each vendor's rejection rate over sliding day windows to detect meter faults early."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, intake.watch_rejections, deliveries
    )
    return warehouse.read(intake.REJECTION_ALERTS).drop(intake.WINDOW_MONTH)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert streamed trips into the fact table and return it, deduplicated to one row per trip."""
    return _replay_into_warehouse(
        spark, data_dir, live_tables.upsert_facts, deliveries
    ).read(tables.FACTS)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Build the daily revenue mart from a stream, handling late-arriving rows and duplicates."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, live_tables.track_daily_revenue, deliveries
    )
    return warehouse.read(live_tables.LIVE_DAILY_REVENUE)


def stream_zone_demand(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Aggregate streamed pickups and revenue by zone and wall-clock hour."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, live_tables.track_zone_demand, deliveries
    )
    return warehouse.read(live_tables.LIVE_ZONE_DEMAND).drop(DAY)


def stream_demand_sessions(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Sessionize streamed pickups and return each zone's demand sessions."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, live_tables.track_busy_spells, deliveries
    )
    return warehouse.read(DEMAND_SESSIONS).drop(DAY)


def _replay_into_warehouse(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    deliveries: int,
) -> Warehouse:
    """Replay all raw trips into a new warehouse, starting each run from persisted state only."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, {tables.RAW_ZONES: data_folder.path(tables.RAW_ZONES.name)}
    )
    replay(
        data_folder.raw_trips(),
        lambda stream: start_query(stream, warehouse.reopened()),
        deliveries,
    )
    return warehouse
