"""Idempotent, all-or-nothing loading of trip files into the raw table.

Data and ledger are separate writes. Each file overwrites its own partition and the ledger is
written last, so a load interrupted between the two can be retried without creating duplicates.
"""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit

from tripmill.functions.literals import create_literal_df
from tripmill.model.staging import source_month_sql
from tripmill.months import trip_file_name
from tripmill.operators.combine import union_all
from tripmill.schemas import TRIP_FILE
from tripmill.sources import filesystem, ledger
from tripmill.sources.conform import find_invalid_values, conform_schema
from tripmill.sources.files import SourceFile, Inbox, attach_lineage, read_trip_files
from tripmill.sources.tables import IMPORTED_TRIPS, LOAD_LEDGER, MONTH, RAW_TRIPS
from tripmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark errors caused by the file itself. Others, such as a cluster failure, must not reject it.
_UNREADABLE_FILE_ERROR_PATTERN = re.compile(
    r"\[(PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|PARQUET_TYPE|COLUMN_ALREADY).*"
)

# Default partition for imported rows without a file month.
_UNKNOWN_MONTH = date(1900, 1, 1)


class LoadAttempt(NamedTuple):
    """A ledger entry for one attempt to load a file."""

    file_name: str
    table_name: str
    last_load_time: datetime
    status: str
    row_count: int
    row_parsed: int | None
    error_count: int | None
    first_error: str | None


class LoadAborted(RuntimeError):
    """Raised when a load is aborted without adding rows. `attempts` holds the per-file results."""

    def __init__(self, attempts: Sequence[LoadAttempt]):
        failures = (attempt for attempt in attempts if attempt.first_error)
        details = "; ".join(
            f"{attempt.file_name}: {attempt.first_error}" for attempt in failures
        )
        super().__init__(f"nothing was loaded; {details}")
        self.attempts = tuple(attempts)


@dataclass(frozen=True)
class LoadReport:
    """The number of rows added per file, and the files skipped as already loaded."""

    added: Mapping[str, int]
    skipped: tuple[str, ...]

    @property
    def rows_added(self) -> int:
        return sum(self.added.values())

    @property
    def outcome(self) -> str:
        return "loaded" if self.added else "skipped"


def _validate_files(dfs_by_file: Mapping[str, DataFrame]) -> list[Row]:
    """Return one row per file with its name, row count, invalid value count and a sample error."""
    return union_all(
        df.select(find_invalid_values(df, TRIP_FILE).alias("bad")).agg(
            lit(name).alias("file_name"), *ledger.validation_aggregates("bad")
        )
        for name, df in dfs_by_file.items()
    ).collect()


def validate_and_write_files(
    warehouse: Warehouse, files: Sequence[SourceFile], loaded_at: datetime | None = None
) -> list[LoadAttempt]:
    """Validate all files, then write their rows in one job. This is the first phase of a load.

    Returns the ledger entries to pass to `record_load_attempts`. Raises `LoadAborted` without
    writing anything if a file is unreadable or has a value that cannot be cast to the raw schema.
    """
    loaded_at = loaded_at or ledger.current_load_time()

    def build_attempt(name: str, status: str, *metrics: object) -> LoadAttempt:
        return LoadAttempt(name, RAW_TRIPS.name, loaded_at, status, *metrics)

    try:
        dfs_by_file = read_trip_files(warehouse.spark, files)
        results = _validate_files(dfs_by_file)
        if any(result.error_count for result in results):
            raise LoadAborted(
                [
                    build_attempt(name, ledger.FAILED, 0, *metrics)
                    for name, *metrics in results
                ]
            )
        raw_df = union_all(
            attach_lineage(conform_schema(df, TRIP_FILE), name, loaded_at)
            for name, df in dfs_by_file.items()
        )
        warehouse.replace_partitions(RAW_TRIPS, raw_df)
    except (PySparkException, Py4JJavaError) as error:
        if not (match := _UNREADABLE_FILE_ERROR_PATTERN.search(str(error))):
            raise
        failures = [
            build_attempt(file.name, ledger.FAILED, 0, None, None, match[0])
            for file in files
        ]
        raise LoadAborted(failures) from error

    for result in results:
        if result.row_parsed == 0:
            warehouse.clear_partition(RAW_TRIPS, result.file_name)
    return [
        build_attempt(name, ledger.LOADED, count, count, 0, None)
        for name, count, *_ in results
    ]


def record_load_attempts(warehouse: Warehouse, attempts: Iterable[LoadAttempt]) -> None:
    """Append the attempts to the ledger. This is the second phase of a load."""
    attempts_df = create_literal_df(warehouse.spark, attempts, LOAD_LEDGER.schema)
    # Write a single file so that a load's few entries become visible atomically.
    warehouse.append(LOAD_LEDGER, attempts_df.coalesce(1))


def load_new_files(
    warehouse: Warehouse, files: Sequence[SourceFile], loaded_at: datetime | None = None
) -> LoadReport:
    """Load files as an all-or-nothing batch, skipping file names that are already loaded.

    An aborted load is recorded as failed and raises `LoadAborted`.
    """
    files_by_name = {file.name: file for file in files}
    if len(files_by_name) < len(set(files)):
        raise ValueError("two different files were delivered under one name")
    skipped = ledger.find_loaded_files(warehouse, RAW_TRIPS, files_by_name)
    attempts = []
    if pending := [file for name, file in files_by_name.items() if name not in skipped]:
        try:
            attempts = validate_and_write_files(warehouse, pending, loaded_at)
        except LoadAborted as error:
            record_load_attempts(warehouse, error.attempts)
            raise
        record_load_attempts(warehouse, attempts)
    row_counts = {attempt.file_name: attempt.row_count for attempt in attempts}
    log.info("rows loaded per file: %s; skipped: %s", row_counts, sorted(skipped))
    return LoadReport(row_counts, tuple(sorted(skipped)))


def load_month(warehouse: Warehouse, inbox: Inbox, month: str | date) -> LoadReport:
    """Load the month's main file, unless it is already loaded.

    Raises `InvalidMonthError` for a malformed month and `FileNotFoundError` for a missing file.
    """
    file = inbox.delivery(trip_file_name(month))
    if not filesystem.exists(warehouse.spark, file.path):
        raise FileNotFoundError(f"{file.path} has not been delivered")
    return load_new_files(warehouse, [file])


def read_load_metrics(warehouse: Warehouse, file_name: str | None = None) -> DataFrame:
    """Read one row of counts from storage: `file_rows` for `file_name`, `raw_rows`, `files_loaded`."""
    is_target_file = (col("_source_file") == file_name).alias("is_wanted")
    trips_df = warehouse.read(RAW_TRIPS).select(
        is_target_file, lit(True).alias("is_row")
    )
    loads_df = ledger.read_successful_loads(warehouse, RAW_TRIPS).select(
        lit(False), lit(False)
    )
    return trips_df.union(loads_df).selectExpr(
        "count_if(is_wanted) AS file_rows",
        "count_if(is_row) AS raw_rows",
        "count_if(NOT is_row) AS files_loaded",
    )


def _require_no_archive(warehouse: Warehouse) -> None:
    if warehouse.archive(RAW_TRIPS) is not None:
        raise ValueError(
            "the raw trips include an archive, whose rows cannot be removed"
        )


def import_raw(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Bulk import raw trips that already have lineage columns, overwriting any previous import.

    They are partitioned by file month, since file names may be null or invalid as folder names.
    """
    month = coalesce(expr(source_month_sql("_source_file")), lit(_UNKNOWN_MONTH))
    warehouse.rebuild_table(IMPORTED_TRIPS, raw_df.withColumn(MONTH, month))


def delete_file_rows(warehouse: Warehouse, *file_names: str) -> None:
    """Delete the files' rows from the raw table. Their ledger entries still prevent a reload."""
    is_target_file = col("_source_file").isin(list(file_names)).eqNullSafe(True)
    archive_df = warehouse.archive(RAW_TRIPS)
    if archive_df is not None and not archive_df.filter(is_target_file).isEmpty():
        _require_no_archive(warehouse)
    for file_name in file_names:
        warehouse.clear_partition(RAW_TRIPS, file_name)

    def find_affected_months() -> list[date]:
        matched_df = warehouse.read(IMPORTED_TRIPS).filter(is_target_file)
        return [month for (month,) in matched_df.select(MONTH).distinct().collect()]

    if warehouse.stored_dates(IMPORTED_TRIPS) and (months := find_affected_months()):
        remaining_df = warehouse.read(IMPORTED_TRIPS, months).filter(~is_target_file)
        warehouse.rewrite_partitions(IMPORTED_TRIPS, remaining_df)
        for stale_month in find_affected_months():
            warehouse.clear_partition(IMPORTED_TRIPS, stale_month)


def truncate_raw(warehouse: Warehouse) -> None:
    """Truncate the raw trips and their load history, so that every file can be reloaded."""
    _require_no_archive(warehouse)
    # Clear the ledger first: if the job fails here, the next load overwrites the remaining rows.
    warehouse.clear_partition(LOAD_LEDGER, RAW_TRIPS.name)
    warehouse.truncate(RAW_TRIPS)
    if warehouse.stored_dates(IMPORTED_TRIPS):
        warehouse.truncate(IMPORTED_TRIPS)


def truncate_and_reload(
    warehouse: Warehouse, files: Sequence[SourceFile]
) -> LoadReport:
    """Run a full refresh of the raw trips from `files`."""
    truncate_raw(warehouse)
    return load_new_files(warehouse, files)
