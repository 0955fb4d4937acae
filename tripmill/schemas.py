"""Schemas of the row-level tables: column names and Spark types, in output order."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

TRIP_FILE = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}
ZONE_FILE = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
LINEAGE = {"_source_file": "string", "_loaded_at": "timestamp_ntz"}

RAW_TRIPS = TRIP_FILE | LINEAGE
RAW_ZONES = ZONE_FILE | LINEAGE

STAGED_TRIPS = {
    "vendor_key": "bigint",
    "rate_code_key": "bigint",
    "payment_type_key": "bigint",
    "pickup_zone_key": "bigint",
    "dropoff_zone_key": "bigint",
    "pickup_at": "timestamp_ntz",
    "dropoff_at": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance_miles": "double",
    "is_store_and_forward": "boolean",
    "fare_amount": "double",
    "extra_amount": "double",
    "mta_tax_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge_amount": "double",
    "congestion_surcharge_amount": "double",
    "airport_fee_amount": "double",
    "cbd_congestion_fee_amount": "double",
    "total_amount": "double",
    "source_file": "string",
    "source_file_month": "date",
    "loaded_at": "timestamp_ntz",
}

FLAGGED_TRIPS = STAGED_TRIPS | {
    "trip_duration_min": "double",
    "rejection_reason": "string",
}

_TRIP_COLUMN_TYPES = FLAGGED_TRIPS | {
    "trip_sk": "string",
    "pickup_date": "date",
    "pickup_date_key": "int",
    "pickup_hour": "int",
    "pickup_day_of_week_iso": "int",
    "is_weekend": "boolean",
    "avg_speed_mph": "double",
    "tip_rate_pct": "double",
    "surcharges_amount": "double",
}


def _build_trip_schema(column_names: str) -> dict[str, str]:
    return {name: _TRIP_COLUMN_TYPES[name] for name in column_names.split()}


ENRICHED_TRIPS = _build_trip_schema("""
    trip_sk vendor_key rate_code_key payment_type_key pickup_zone_key dropoff_zone_key
    pickup_at dropoff_at pickup_date pickup_date_key pickup_hour pickup_day_of_week_iso is_weekend
    passenger_count is_store_and_forward trip_distance_miles trip_duration_min avg_speed_mph
    fare_amount extra_amount mta_tax_amount tip_amount tolls_amount improvement_surcharge_amount
    congestion_surcharge_amount airport_fee_amount cbd_congestion_fee_amount total_amount
    tip_rate_pct source_file source_file_month loaded_at
""")

FACTS = _build_trip_schema("""
    trip_sk pickup_date_key pickup_zone_key dropoff_zone_key payment_type_key rate_code_key
    vendor_key pickup_at dropoff_at pickup_date pickup_hour is_weekend passenger_count
    trip_distance_miles trip_duration_min avg_speed_mph fare_amount tip_amount tolls_amount
    surcharges_amount total_amount tip_rate_pct source_file source_file_month loaded_at
""")

# Trips have no source ID. Rows that match on these columns (null-safe) are duplicates.
BUSINESS_KEY = _build_trip_schema("""
    vendor_key pickup_at dropoff_at pickup_zone_key dropoff_zone_key
    trip_distance_miles fare_amount total_amount
""")

ROUTE_KEY = ("pickup_zone_key", "dropoff_zone_key")


def to_ddl(schema: Schema) -> str:
    """Format the schema as the column list of a `CREATE TABLE` statement."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def find_missing_columns(columns: Iterable[str], schema: Schema) -> list[str]:
    """Return the `schema` columns missing from `columns`, ignoring the case of `columns`."""
    existing_columns = {column.lower() for column in columns}
    return [name for name in schema if name not in existing_columns]
