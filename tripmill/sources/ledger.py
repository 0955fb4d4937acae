"""The load history, used to check whether a file has already been loaded."""

from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tripmill.sources.tables import IMPORTED_TRIPS, LOAD_LEDGER, RAW_TRIPS, Table
from tripmill.sources.warehouse import Warehouse

LOADED = "loaded"
FAILED = "failed"


def current_load_time() -> datetime:
    """Return the current time as naive UTC, so that load times are comparable across machines."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def validation_aggregates(errors_col: str) -> list[Column]:
    """Build the aggregates for a file's ledger metrics from a `conform.find_invalid_values` column."""
    error = f"get({errors_col}, 0)"
    return [
        expr("count(*) AS row_parsed"),
        expr(f"coalesce(sum(size({errors_col})), 0) AS error_count"),
        expr(
            f"min({error}.column_name || ' cannot hold \"' || {error}.bad_value || '\"')"
        ).alias("first_error"),
    ]


def read_successful_loads(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ledger entries of the files successfully loaded into `table`."""
    return warehouse.read(LOAD_LEDGER).filter(
        f"table_name = '{table.name}' AND status = '{LOADED}'"
    )


def find_loaded_files(
    warehouse: Warehouse, table: Table, file_names: Collection[str]
) -> set[str]:
    """Return the `file_names` that are marked loaded in the ledger or have archived or imported rows."""
    loaded_df = read_successful_loads(warehouse, table).select("file_name")
    if (archive_df := warehouse.archive(table)) is not None:
        loaded_df = loaded_df.union(archive_df.select("_source_file"))
    if table == RAW_TRIPS and warehouse.stored_dates(IMPORTED_TRIPS):
        loaded_df = loaded_df.union(
            warehouse.read(IMPORTED_TRIPS).select("_source_file")
        )
    matched_df = loaded_df.filter(col("file_name").isin(*file_names)).distinct()
    return {row.file_name for row in matched_df.collect()}
