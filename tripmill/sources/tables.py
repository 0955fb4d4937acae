"""Table definitions for the four warehouse layers: raw, staging, intermediate and marts."""

from dataclasses import dataclass, field

from tripmill import schemas
from tripmill.functions.exact import SUM_ACCUMULATOR_TYPE
from tripmill.model.dimensions import CODE_LOOKUPS
from tripmill.model.marts import DEMAND_MEASURES, REVENUE_MEASURES

MONTH = "source_file_month"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a fixed schema. Any partitions can be overwritten individually."""

    layer: str
    name: str
    comment: str
    schema: schemas.Schema = field(compare=False, repr=False)
    partition_column: str | None = None


RAW_TRIPS = Table(
    "raw",
    "yellow_tripdata",
    "Every row of every loaded trip file",
    schemas.RAW_TRIPS,
    "_source_file",
)
IMPORTED_TRIPS = Table(
    "raw",
    "imported_trips",
    "Raw trips that were taken over in bulk; they are read as part of the raw table",
    schemas.RAW_TRIPS | {MONTH: "date"},
    MONTH,
)
RAW_ZONE_LISTS = Table(
    "raw",
    "zone_lists",
    "Every line of every loaded zone list",
    schemas.RAW_ZONES | {"_line_no": "bigint"},
    "_source_file",
)
RAW_ZONES = Table(
    "raw", "taxi_zone_lookup", "The current entry of each zone", schemas.RAW_ZONES
)
LOAD_LEDGER = Table(
    "raw",
    "load_ledger",
    "One row per attempt to load a file",
    {
        "file_name": "string",
        "table_name": "string",
        "last_load_time": "timestamp_ntz",
        "status": "string",
        "row_count": "bigint",
        "row_parsed": "bigint",
        "error_count": "bigint",
        "first_error": "string",
    },
    "table_name",
)

CODE_TABLES = {
    lookup.name: Table(
        "staging", f"{lookup.name}_codes", "Codes with their labels", lookup.schema
    )
    for lookup in CODE_LOOKUPS
}

FLAGGED = Table(
    "intermediate",
    "flagged",
    "Every trip row with the first rule that it breaks, if any",
    schemas.FLAGGED_TRIPS,
    MONTH,
)
ENRICHED = Table(
    "intermediate",
    "enriched",
    "One row per valid trip with all of its columns",
    schemas.ENRICHED_TRIPS,
    MONTH,
)
STATUS_SUMMARY = Table(
    "intermediate",
    "status_summary",
    "Flagged rows per file and status",
    {"source_file": "string", MONTH: "date", "status": "string", "nb_rows": "bigint"},
    MONTH,
)
REVENUE_SUMMARY = Table(
    "intermediate",
    "revenue_summary",
    "What each published month adds to the daily revenue mart",
    {
        MONTH: "date",
        "pickup_date_key": "int",
        "payment_type_key": "bigint",
        "nb_trips": "bigint",
        **dict.fromkeys(REVENUE_MEASURES, SUM_ACCUMULATOR_TYPE),
    },
    MONTH,
)
DEMAND_SUMMARY = Table(
    "intermediate",
    "demand_summary",
    "What each published month adds to the demand mart",
    {
        MONTH: "date",
        "pickup_zone_key": "bigint",
        "pickup_hour": "int",
        "is_weekend": "boolean",
        "nb_trips": "bigint",
        "nb_days": "bigint",
        **dict.fromkeys(DEMAND_MEASURES, SUM_ACCUMULATOR_TYPE),
    },
    MONTH,
)

FACTS = Table("marts", "fct_trips", "One row per valid trip", schemas.FACTS, MONTH)
DIM_DATE = Table(
    "marts",
    "dim_date",
    "One row per day of the reporting range",
    {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day_of_month": "int",
        "day_of_week_iso": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)
DIM_ZONE = Table(
    "marts",
    "dim_zone",
    "One row per listed zone",
    {
        "zone_key": "bigint",
        "zone_name": "string",
        "borough": "string",
        "service_zone": "string",
        "is_airport": "boolean",
        "is_unknown_zone": "boolean",
    },
)
CODE_DIMENSIONS = {
    lookup.name: Table(
        "marts", f"dim_{lookup.name}", "One row per listed code", lookup.schema
    )
    for lookup in CODE_LOOKUPS
}
DAILY_REVENUE = Table(
    "marts",
    "mart_daily_revenue",
    "Trips, money and miles per day and payment type",
    {
        "full_date": "date",
        "day_name": "string",
        "is_weekend": "boolean",
        "payment_type_label": "string",
        "nb_trips": "bigint",
        "total_revenue": "double",
        "total_fare": "double",
        "total_tips": "double",
        "total_surcharges": "double",
        "avg_revenue_per_trip": "double",
        "total_distance_miles": "double",
    },
)
ZONE_HOURLY_DEMAND = Table(
    "marts",
    "mart_zone_hourly_demand",
    "Demand and earnings per pickup zone, hour and day type",
    {
        "pickup_zone_key": "bigint",
        "pickup_zone_name": "string",
        "pickup_borough": "string",
        "pickup_is_airport": "boolean",
        "pickup_hour": "int",
        "is_weekend": "boolean",
        "nb_trips": "bigint",
        "nb_days": "bigint",
        "avg_trips_per_day": "double",
        "total_revenue": "double",
        "avg_revenue_per_trip": "double",
        "avg_fare": "double",
        "avg_distance_miles": "double",
        "avg_duration_min": "double",
        "avg_speed_mph": "double",
        "avg_tip_rate_pct_card": "double",
        "revenue_per_hour_driven": "double",
    },
)
DATA_QUALITY = Table(
    "marts",
    "mart_data_quality",
    "Valid and rejected rows per source file",
    {**STATUS_SUMMARY.schema, "nb_rows_total": "bigint", "pct_of_file": "double"},
)

DIMENSIONS = (DIM_DATE, DIM_ZONE, *CODE_DIMENSIONS.values())
MARTS = (DAILY_REVENUE, ZONE_HOURLY_DEMAND, DATA_QUALITY)
ALL = (
    RAW_TRIPS,
    RAW_ZONE_LISTS,
    RAW_ZONES,
    LOAD_LEDGER,
    *CODE_TABLES.values(),
    FLAGGED,
    ENRICHED,
    STATUS_SUMMARY,
    REVENUE_SUMMARY,
    DEMAND_SUMMARY,
    FACTS,
    *DIMENSIONS,
    *MARTS,
)
