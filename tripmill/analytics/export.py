"""Denormalized export of the star schema as one wide table for analysts."""

from pyspark.sql import DataFrame

from tripmill.model.dimensions import (
    CODE_LOOKUPS,
    join_calendar,
    join_code_labels,
    join_zone,
)
from tripmill.operators.combine import broadcast_if_small
from tripmill.schemas import BUSINESS_KEY
from tripmill.sources.tables import MONTH, Table
from tripmill.sources.warehouse import Warehouse

TRIP_EXPORT = Table(
    "marts",
    "trip_export",
    "Every trip with the labels of its dimensions",
    {
        **BUSINESS_KEY,
        "tip_amount": "double",
        MONTH: "date",
        "pickup_zone_name": "string",
        "pickup_borough": "string",
        "dropoff_zone_name": "string",
        "dropoff_borough": "string",
        "vendor_name": "string",
        "rate_code_label": "string",
        "payment_type_label": "string",
        "day_name": "string",
    },
    MONTH,
)


def label_trips(facts: DataFrame, zones: DataFrame, dates: DataFrame) -> DataFrame:
    """Join dimension labels to build one `TRIP_EXPORT` row per fact. Unmatched labels are null."""
    zones = broadcast_if_small(zones)
    dates = broadcast_if_small(dates)
    trips = join_calendar(
        join_code_labels(facts, *CODE_LOOKUPS), dates, "day_name", how="left"
    )
    for prefix in ("pickup", "dropoff"):
        aliases = {f"{prefix}_zone_name": "zone_name", f"{prefix}_borough": "borough"}
        trips = join_zone(trips, zones, f"{prefix}_zone_key", **aliases)
    return trips.selectExpr(*TRIP_EXPORT.schema)


def export_trips(
    warehouse: Warehouse, facts: DataFrame, zones: DataFrame, dates: DataFrame
) -> DataFrame:
    """Overwrite the export table, partitioned by source file month, and read it back."""
    warehouse.rebuild_table(TRIP_EXPORT, label_trips(facts, zones, dates))
    return warehouse.read(TRIP_EXPORT)
