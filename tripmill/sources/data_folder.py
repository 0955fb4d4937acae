"""Read the input tables of the named queries from a folder, each stored at `<name>.parquet`."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.model.cleaning import flag_trips
from tripmill.model.dimensions import dim_zone
from tripmill.model.facts import build_facts_from_raw
from tripmill.model.staging import filter_raw_by_months, stage_trips, stage_zones
from tripmill.session import configure_input_split_size, configure_shuffle_partitions
from tripmill.sources import tables
from tripmill.sources.files import Inbox
from tripmill.sources.warehouse import Warehouse

# Trip files pending load: each source file name and the input table that holds its data.
STANDARD_FILE = "yellow_tripdata_2025-06.parquet"
LEGACY_FILE = "yellow_tripdata_2024-10.parquet"
MALFORMED_FILE = "yellow_tripdata_2025-07.parquet"
TABLE_BY_SOURCE_FILE = {
    STANDARD_FILE: "trip_file_standard",
    LEGACY_FILE: "trip_file_legacy",
    MALFORMED_FILE: "trip_file_damaged",
}


class DataFolder:
    """Lazy access to the input tables and the model layers derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}
        configure_input_split_size(spark)
        configure_shuffle_partitions(spark, self.path(tables.RAW_TRIPS.name))

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Return the table `name`. The DataFrame is memoized, so its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return self._opened[name]

    def raw_trips(self) -> DataFrame:
        """Return the raw rows of all loaded trip files."""
        return self.table(tables.RAW_TRIPS.name)

    def raw_zones(self) -> DataFrame:
        """Return the raw zone lookup table."""
        return self.table(tables.RAW_ZONES.name)

    def staged(self) -> DataFrame:
        """Return the staged trips, with business column names."""
        return stage_trips(self.raw_trips())

    def flagged(self, months: Collection[date] | None = None) -> DataFrame:
        """Return trips flagged using the default thresholds, optionally filtered by file month."""
        return flag_trips(stage_trips(self._raw_of(months)))

    def facts(self, *details: str, months: Collection[date] | None = None) -> DataFrame:
        """Return facts for all or the given file months. For `details`, see `build_facts_from_raw`."""
        return build_facts_from_raw(self._raw_of(months), details=details)

    def zones(self) -> DataFrame:
        """Return the zone dimension."""
        return dim_zone(stage_zones(self.raw_zones()))

    def inbox(self) -> Inbox:
        """Return an inbox that exposes the trip files under their source file names."""
        stored_as = {
            name: f"{table}.parquet" for name, table in TABLE_BY_SOURCE_FILE.items()
        }
        return Inbox(self.folder, stored_as)

    def warehouse(self) -> Warehouse:
        """Create a scratch warehouse seeded with this folder's raw trips and zones, read in place."""
        raw_tables = (tables.RAW_TRIPS, tables.RAW_ZONES)
        return Warehouse.scratch(
            self.spark, {table: self.path(table.name) for table in raw_tables}
        )

    def _raw_of(self, months: Collection[date] | None) -> DataFrame:
        return (
            self.raw_trips()
            if months is None
            else filter_raw_by_months(self.raw_trips(), months)
        )
