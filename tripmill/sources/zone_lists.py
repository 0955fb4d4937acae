"""Load revisions of the zone list and merge them into the current zones."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tripmill import schemas
from tripmill.functions.literals import timestamp_ntz_literal
from tripmill.model.dimensions import dim_zone
from tripmill.model.staging import stage_zones
from tripmill.session import cut_lineage
from tripmill.sources import ledger
from tripmill.sources.conform import find_invalid_values, conform_schema
from tripmill.sources.csv_lines import parse_csv_lines, read_lines
from tripmill.sources.tables import DIM_ZONE, LOAD_LEDGER, RAW_ZONE_LISTS, RAW_ZONES
from tripmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def read_zone_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read zone CSV files as typed rows without storing them. A malformed ID fails the job."""
    parsed_df = parse_csv_lines(read_lines(spark, paths), schemas.ZONE_FILE)
    return conform_schema(parsed_df, schemas.ZONE_FILE, round_text=False)


def load_zone_lists(
    warehouse: Warehouse, lines_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Load the CSV files in `lines_df` (see `read_lines`) that have not been loaded yet.

    Files are validated independently: a file with a non-integer ID is rejected entirely, and the
    others still load. Returns the new ledger entries; rejected files have the status `failed`.
    """
    load_time = timestamp_ntz_literal(loaded_at or ledger.current_load_time())
    loaded_files_df = ledger.read_successful_loads(warehouse, RAW_ZONE_LISTS)
    parsed_df = parse_csv_lines(
        lines_df.join(loaded_files_df, "file_name", "left_anti"), schemas.ZONE_FILE
    )
    validation_df = (
        parsed_df.withColumn(
            "bad", find_invalid_values(parsed_df, schemas.ZONE_FILE, round_text=False)
        )
        .groupBy("file_name")
        .agg(*ledger.validation_aggregates("bad"))
    )
    ledger_columns = {
        "table_name": lit(RAW_ZONE_LISTS.name),
        "last_load_time": load_time,
        "status": expr(f"if(error_count = 0, '{ledger.LOADED}', '{ledger.FAILED}')"),
        "row_count": expr("if(error_count = 0, row_parsed, 0)"),
    }
    entries_df = cut_lineage(
        validation_df.withColumns(ledger_columns).select(*LOAD_LEDGER.schema)
    )

    accepted_df = parsed_df.join(
        entries_df.filter("error_count = 0"), "file_name", "left_semi"
    ).withColumns(
        {
            "_source_file": col("file_name"),
            "_loaded_at": load_time,
            "_line_no": col("line_no"),
        }
    )
    conformed_df = conform_schema(accepted_df, RAW_ZONE_LISTS.schema, round_text=False)
    warehouse.replace_partitions(RAW_ZONE_LISTS, conformed_df)
    warehouse.append(LOAD_LEDGER, entries_df)
    if rejected_count := entries_df.filter("error_count > 0").count():
        log.warning(
            "%d zone file(s) refused; see %s",
            rejected_count,
            warehouse.sql_name(LOAD_LEDGER),
        )
    return entries_df


def merge_zones(current_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the raw zones with the latest revision of each ID upserted.

    Revisions are ordered by file name, then line number.
    `change_type` is `inserted`, `updated` or `unchanged`.
    """
    zone_struct = f"struct({', '.join(schemas.RAW_ZONES)})"
    latest_df = (
        revisions_df.filter("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(expr(f"max_by({zone_struct}, struct(_source_file, _line_no)) AS new"))
    )
    attributes_match = " AND ".join(
        f"old.{name} <=> new.{name}" for name in schemas.ZONE_FILE
    )
    change_type = expr(f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL OR {attributes_match} THEN 'unchanged'
             ELSE 'updated' END
    """)
    return (
        current_df.selectExpr("locationid", f"{zone_struct} AS old")
        .join(latest_df, "locationid", "full")
        .withColumn("change_type", change_type)
        .withColumn("kept", expr("if(change_type = 'unchanged', old, new)"))
        .select("kept.*", "change_type")
    )


def upsert_zones(warehouse: Warehouse) -> DataFrame:
    """Merge the loaded zone lists into the stored zones and rebuild the zone dimension.

    Returns each `zone_key` with its `change_type`. The merge is idempotent.
    """
    merged_df = cut_lineage(
        merge_zones(warehouse.read(RAW_ZONES), warehouse.read(RAW_ZONE_LISTS))
    )
    warehouse.rebuild_tables(
        {RAW_ZONES: merged_df, DIM_ZONE: dim_zone(stage_zones(merged_df))}
    )
    return merged_df.selectExpr("locationid AS zone_key", "change_type")
