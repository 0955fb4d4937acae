"""Queries that load a data folder's source files, each into its own scratch warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmill import schemas
from tripmill.functions.literals import create_literal_df
from tripmill.months import InvalidMonthError, trip_file_name
from tripmill.sources import conform, ledger, loader, tables, zone_lists
from tripmill.sources.data_folder import (
    MALFORMED_FILE,
    LEGACY_FILE,
    STANDARD_FILE,
    DataFolder,
)
from tripmill.sources.files import SourceFile
from tripmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOAD_METRICS_SCHEMA = {
    "rows_added": "bigint",
    "raw_rows": "bigint",
    "files_loaded": "bigint",
}


def load_month(
    spark: SparkSession,
    data_dir: str,
    requests: tuple[str, ...] = (
        "2025-06",
        "2025-06",
        "2025-13",
        "2025-6",
        "2024-10",
        "2025-08",
    ),
) -> DataFrame:
    """Load the requested months in order, reporting the rows added and stored after each request."""
    warehouse = Warehouse.scratch(spark)
    inbox = DataFolder(spark, data_dir).inbox()
    results = []
    for call_no, month in enumerate(requests, start=1):
        try:
            report = loader.load_month(warehouse, inbox, month)
            outcome, rows_added, file_name = (
                report.outcome,
                report.rows_added,
                trip_file_name(month),
            )
        except InvalidMonthError:
            outcome, rows_added, file_name = "bad_month", 0, None
        except FileNotFoundError:
            outcome, rows_added, file_name = "no_file", 0, None
        metrics = loader.read_load_metrics(warehouse, file_name).first()
        results.append(
            (call_no, month, outcome, rows_added, metrics.file_rows, metrics.raw_rows)
        )
    request_schema = {"call_no": "int", "month_arg": "string", "outcome": "string"}
    metrics_schema = dict.fromkeys(("rows_added", "file_rows", "raw_rows"), "bigint")
    return create_literal_df(spark, results, request_schema | metrics_schema)


def load_files_with_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two files with different columns, column order and types, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    loader.load_new_files(
        warehouse, _get_source_files(spark, data_dir, STANDARD_FILE, LEGACY_FILE)
    )
    return warehouse.read(tables.RAW_TRIPS)


def load_or_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads. The second batches a valid file with the malformed one and adds no rows."""
    warehouse = Warehouse.scratch(spark)
    batches = ([LEGACY_FILE], [STANDARD_FILE, MALFORMED_FILE], [STANDARD_FILE])
    results = []
    for load_no, names in enumerate(batches, start=1):
        try:
            report = loader.load_new_files(
                warehouse, _get_source_files(spark, data_dir, *names)
            )
            outcome, rows_added = report.outcome, report.rows_added
        except loader.LoadAborted as error:
            log.warning("load %d: %s", load_no, error)
            outcome, rows_added = "aborted", 0
        metrics = loader.read_load_metrics(warehouse).first()
        results.append(
            (load_no, outcome, rows_added, metrics.raw_rows, metrics.files_loaded)
        )
    return create_literal_df(
        spark, results, {"load_no": "int", "outcome": "string"} | _LOAD_METRICS_SCHEMA
    )


def bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that prevent the malformed file from loading, for its provider to fix."""
    (malformed_file,) = _get_source_files(spark, data_dir, MALFORMED_FILE)
    return conform.invalid_value_report(
        spark.read.parquet(malformed_file.path), schemas.TRIP_FILE
    )


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that files can be reloaded after a truncate, but not after their rows are deleted."""
    warehouse = Warehouse.scratch(spark)
    files = _get_source_files(spark, data_dir, STANDARD_FILE, LEGACY_FILE)
    steps = []

    def record_step(rows_added: int = 0) -> None:
        metrics = loader.read_load_metrics(warehouse).first()
        steps.append(
            (len(steps) + 1, rows_added, metrics.raw_rows, metrics.files_loaded)
        )

    record_step(loader.load_new_files(warehouse, files).rows_added)
    loader.delete_file_rows(warehouse, STANDARD_FILE)
    record_step()
    record_step(loader.load_new_files(warehouse, files).rows_added)
    loader.truncate_raw(warehouse)
    record_step()
    record_step(loader.load_new_files(warehouse, files).rows_added)
    return create_literal_df(spark, steps, {"step_no": "int"} | _LOAD_METRICS_SCHEMA)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a load that was interrupted before its ledger write, and return per-file metrics."""
    standard_file, legacy_file = _get_source_files(
        spark, data_dir, STANDARD_FILE, LEGACY_FILE
    )
    interrupted_warehouse = Warehouse.scratch(spark)
    loader.load_new_files(interrupted_warehouse, [legacy_file])
    loader.validate_and_write_files(interrupted_warehouse, [standard_file])

    warehouse = interrupted_warehouse.reopened()
    loader.load_new_files(warehouse, [standard_file, legacy_file])
    file_metrics_df = (
        warehouse.read(tables.RAW_TRIPS)
        .groupBy(expr("_source_file AS source_file"))
        .agg(
            expr("count(*) AS nb_rows"),
            expr("sum(trip_distance) AS total_distance_miles"),
            expr("count(DISTINCT _loaded_at) AS nb_load_times"),
        )
    )
    load_counts_df = (
        ledger.read_successful_loads(warehouse, tables.RAW_TRIPS)
        .groupBy(expr("file_name AS source_file"))
        .agg(expr("count(*) AS nb_history_entries"))
    )
    count_cols = ["nb_rows", "nb_load_times", "nb_history_entries"]
    return file_metrics_df.join(load_counts_df, "source_file", "full").fillna(
        0, count_cols
    )


def load_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lists and return the rows of those that loaded successfully."""
    warehouse = Warehouse.scratch(spark)
    zone_lists.load_zone_lists(
        warehouse, DataFolder(spark, data_dir).table("zone_csv_lines")
    )
    return warehouse.read(tables.RAW_ZONE_LISTS).select(*schemas.RAW_ZONES)


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone lists and return the zone dimension with each zone's change and trip count."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.rebuild_table(tables.RAW_ZONES, data.raw_zones())
    zone_lists.load_zone_lists(warehouse, data.table("zone_csv_lines"))
    changes_df = zone_lists.upsert_zones(warehouse)
    pickup_counts_df = (
        data.facts()
        .groupBy(expr("pickup_zone_key AS zone_key"))
        .agg(expr("count(*) AS nb_trips"))
    )
    zones_df = warehouse.read(tables.DIM_ZONE).join(changes_df, "zone_key")
    return zones_df.join(pickup_counts_df, "zone_key", "left").fillna(0, "nb_trips")


def _get_source_files(
    spark: SparkSession, data_dir: str, *names: str
) -> list[SourceFile]:
    inbox = DataFolder(spark, data_dir).inbox()
    return [inbox.delivery(name) for name in names]
