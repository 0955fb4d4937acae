"""Staging renames raw columns to their business names and casts their types. It never drops a row."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill import schemas
from tripmill.functions.literals import isin_dates
from tripmill.months import MONTH_PATTERN, TRIP_FILE_PREFIX, as_month, format_month

# Staged column name -> raw column name, for the columns that are renamed.
RAW_COLUMN_MAPPING = {
    "vendor_key": "vendorid",
    "rate_code_key": "ratecodeid",
    "payment_type_key": "payment_type",
    "pickup_zone_key": "pulocationid",
    "dropoff_zone_key": "dolocationid",
    "pickup_at": "tpep_pickup_datetime",
    "dropoff_at": "tpep_dropoff_datetime",
    "trip_distance_miles": "trip_distance",
    "extra_amount": "extra",
    "mta_tax_amount": "mta_tax",
    "improvement_surcharge_amount": "improvement_surcharge",
    "congestion_surcharge_amount": "congestion_surcharge",
    "airport_fee_amount": "airport_fee",
    "cbd_congestion_fee_amount": "cbd_congestion_fee",
    "source_file": "_source_file",
    "loaded_at": "_loaded_at",
}

# Defaults for nulls: 99 is the unknown rate code, and a null fee means it was not charged.
NULL_DEFAULTS = {
    "rate_code_key": 99,
    "congestion_surcharge_amount": 0,
    "airport_fee_amount": 0,
    "cbd_congestion_fee_amount": 0,
}

STAGED_ZONE_COLUMNS = (
    "CAST(locationid AS BIGINT) AS zone_key",
    "zone AS zone_name",
    "borough",
    "service_zone",
    "_source_file AS source_file",
    "_loaded_at AS loaded_at",
)


def source_month_sql(file_col: str) -> str:
    """Return SQL that parses the first `YYYY-MM` in a file name, yielding null if there is none.

    An invalid month, such as 2025-13, fails the job.
    """
    # Fast path: nearly all rows have the standard file name, with the month at a fixed offset.
    start = len(TRIP_FILE_PREFIX) + 1
    is_standard_name = (
        f"startswith({file_col}, '{TRIP_FILE_PREFIX}')"
        f" AND octet_length({file_col}) >= {start + 6}"
        f" AND substr({file_col}, {start + 4}, 1) = '-'"
    )
    return f"""coalesce(
        if({is_standard_name}, try_cast(substr({file_col}, {start}, 7) || '-01' AS DATE), NULL),
        try_cast(regexp_substr({file_col}, '{MONTH_PATTERN}') || '-01' AS DATE),
        if({file_col} RLIKE '{MONTH_PATTERN}',
           raise_error('impossible month in file name ' || {file_col}), NULL)
    )"""


def fill_defaults(
    column_exprs: Mapping[str, str], defaults: Mapping[str, int]
) -> dict[str, str]:
    """Coalesce each column's SQL expression with its default, if any. Unlike `fillna`, keep NaN."""
    return {
        name: f"coalesce({expr}, {defaults[name]})" if name in defaults else expr
        for name, expr in column_exprs.items()
    }


def staged_trip_select_exprs() -> list[str]:
    """Return the select expressions that stage raw trips, for a DataFrame or a catalog view."""
    source_exprs = {
        name: RAW_COLUMN_MAPPING.get(name, name) for name in schemas.STAGED_TRIPS
    } | {
        "is_store_and_forward": "store_and_fwd_flag = 'Y'",
        "source_file_month": source_month_sql("_source_file"),
    }
    filled_exprs = fill_defaults(source_exprs, NULL_DEFAULTS)
    return [
        f"CAST({filled_exprs[name]} AS {dtype}) AS {name}"
        for name, dtype in schemas.STAGED_TRIPS.items()
    ]


def _require_columns(raw_df: DataFrame, schema: schemas.Schema) -> None:
    if missing := schemas.find_missing_columns(raw_df.columns, schema):
        raise ValueError(f"the raw table lacks the columns {', '.join(missing)}")


def stage_trips(raw_df: DataFrame) -> DataFrame:
    """Rename and cast the raw trip columns, fill in defaults and add the file month."""
    _require_columns(raw_df, schemas.RAW_TRIPS)
    return raw_df.selectExpr(*staged_trip_select_exprs())


def stage_zones(raw_zones_df: DataFrame) -> DataFrame:
    """Rename the raw zone columns to their business names, keeping the lineage columns."""
    _require_columns(raw_zones_df, schemas.RAW_ZONES)
    return raw_zones_df.selectExpr(*STAGED_ZONE_COLUMNS)


def filter_raw_by_months(raw_df: DataFrame, months: Collection[date]) -> DataFrame:
    """Return the raw rows whose file month is in `months`."""
    # Redundant with the month filter, but simple enough to push down so the scan skips row groups.
    pushdown_filters = [
        f"contains(_source_file, '{format_month(month)}')" for month in months
    ]
    candidates_df = raw_df.filter(" OR ".join(pushdown_filters) or "false")
    return candidates_df.filter(isin_dates(source_month_sql("_source_file"), months))


def filter_by_month_range(
    df: DataFrame, start: str | date, end: str | date | None = None
) -> DataFrame:
    """Filter to the file months in [`start`, `end`), or to `start` alone if `end` is omitted."""
    if end is None:
        return df.filter(isin_dates("source_file_month", [as_month(start)]))
    month = col("source_file_month")
    return df.filter((month >= as_month(start)) & (month < as_month(end)))
