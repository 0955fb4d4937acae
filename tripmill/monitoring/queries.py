"""Load and cost reports over the ledger and the metering table in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.monitoring import reports
from tripmill.sources.data_folder import DataFolder
from tripmill.sources.tables import RAW_TRIPS

AS_OF = datetime(2025, 8, 1)
LOADING_RESOURCE = "TRIPS_WH"
FIRST_QUARTER_FILES = r".*yellow_tripdata_2025-0[123]\.parquet"


def load_history(
    spark: SparkSession,
    data_dir: str,
    pattern: str = FIRST_QUARTER_FILES,
    as_of: datetime = AS_OF,
    days: int = 14,
) -> DataFrame:
    """Return recent load attempts for the trip files that match `pattern`, newest first."""
    ledger_df = DataFolder(spark, data_dir).table("load_ledger")
    return reports.load_history(ledger_df, RAW_TRIPS.name, pattern, as_of, days)


def outstanding_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that failed to load and have not loaded successfully since."""
    return reports.outstanding_loads(DataFolder(spark, data_dir).table("load_ledger"))


def usage_rollup(
    spark: SparkSession,
    data_dir: str,
    resource_name: str = LOADING_RESOURCE,
    as_of: datetime = AS_OF,
    days: int = 365,
) -> DataFrame:
    """Sum the compute credits that one resource used in the `days` before `as_of`."""
    metering_df = DataFolder(spark, data_dir).table("warehouse_metering")
    return reports.usage_rollup(metering_df, resource_name, as_of, days)


def daily_load_cost(
    spark: SparkSession, data_dir: str, resource_name: str = LOADING_RESOURCE
) -> DataFrame:
    """Compare each day's compute credits with the rows loaded that day."""
    data_folder = DataFolder(spark, data_dir)
    metering_df = data_folder.table("warehouse_metering")
    ledger_df = data_folder.table("load_ledger")
    return reports.daily_load_cost(metering_df, ledger_df, resource_name)
