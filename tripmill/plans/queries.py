"""End-to-end pipeline scenarios, each run on a data folder's tables in a new warehouse.

All returned metrics are read back from the stored tables.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions.literals import create_literal_df
from tripmill.model.facts import build_facts_from_raw
from tripmill.months import MONTH_PATTERN, TRIP_FILE_PREFIX, as_month, month_range
from tripmill.operators.combine import union_all
from tripmill.plans import corrections, monthly, withdrawal
from tripmill.plans.fact_marts import DEMAND_MART
from tripmill.session import cut_lineage
from tripmill.sources import loader, tables
from tripmill.sources.data_folder import DataFolder
from tripmill.sources.tables import MONTH
from tripmill.sources.warehouse import Warehouse

FIRST_HALF_YEAR = replace(DEFAULT_SETTINGS, calendar_end=date(2025, 7, 1))
FILES_TO_WITHDRAW = (
    "yellow_tripdata_2025-01.parquet",
    "yellow_tripdata_2025-03 (complément).parquet",
)


def run_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-06",
    settings: Settings = FIRST_HALF_YEAR,
) -> DataFrame:
    """Run the monthly pipeline for one source file; return each table's row count and revenue."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.warehouse()
    monthly.run_month(warehouse, data_folder.inbox(), month, settings)
    return monthly.compute_table_totals(
        warehouse, monthly.TRIP_TABLES + tables.DIMENSIONS + tables.MARTS
    )


def backfill_months(
    spark: SparkSession, data_dir: str, first: str = "2024-11", last: str = "2025-06"
) -> DataFrame:
    """Backfill a range of months; return each month's outcome and table metrics."""
    warehouse = DataFolder(spark, data_dir).warehouse()
    results = monthly.backfill_months(warehouse, first, last)
    outcomes = create_literal_df(
        spark,
        ((result.month, result.outcome) for result in results),
        {MONTH: "date", "outcome": "string"},
    )
    return _with_stored_metrics(outcomes, warehouse).drop("nb_enriched")


def replay_month(
    spark: SparkSession, data_dir: str, month: str = "2025-02"
) -> DataFrame:
    """Publish the first quarter and replay one month; return table totals before and after."""
    warehouse = DataFolder(spark, data_dir).warehouse()
    monthly.backfill_months(warehouse, "2025-01", "2025-03")
    _, comparison = monthly.replay_month(warehouse, month)
    return comparison


def gate_blocks_publish(
    spark: SparkSession, data_dir: str, max_rejected_pct: float = 1
) -> DataFrame:
    """Run January with default settings and February with a strict rejection threshold.

    Return the row count per month and table.
    """
    warehouse = DataFolder(spark, data_dir).warehouse()
    results = [
        monthly.process_month(warehouse, "2025-01"),
        monthly.process_month(
            warehouse,
            "2025-02",
            replace(DEFAULT_SETTINGS, max_rejected_pct=max_rejected_pct),
        ),
    ]
    output_tables = (
        *monthly.TRIP_TABLES[1:],
        tables.DAILY_REVENUE,
        tables.DATA_QUALITY,
    )
    month_table_pairs = create_literal_df(
        spark,
        (
            (result.month, table.name, result.published)
            for result in results
            for table in output_tables
        ),
        {MONTH: "date", "table_name": "string", "published": "boolean"},
    )
    counts = (
        _union_tables_with_month(warehouse, output_tables)
        .groupBy(MONTH, "table_name")
        .agg(expr("count(*) AS nb_rows"))
    )
    return month_table_pairs.join(counts, [MONTH, "table_name"], "left").fillna(
        0, "nb_rows"
    )


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt February before writing its facts, then resume; return metrics for both phases."""
    warehouse = DataFolder(spark, data_dir).warehouse()

    def get_phase_metrics(phase: str, phase_warehouse: Warehouse) -> DataFrame:
        quarter_rows = ((phase, month) for month in month_range("2025-01", "2025-03"))
        months_df = create_literal_df(
            spark, quarter_rows, {"phase": "string", MONTH: "date"}
        )
        return _with_stored_metrics(months_df, phase_warehouse).drop(
            "nb_rejected", "total_revenue"
        )

    monthly.process_month(warehouse, "2025-01")
    monthly.MonthlyRun(warehouse, ["2025-02"]).clean()
    stopped_metrics = cut_lineage(get_phase_metrics("stopped", warehouse))

    reopened_warehouse = warehouse.reopened()
    monthly.backfill_months(reopened_warehouse, "2025-02", "2025-03")
    return stopped_metrics.union(get_phase_metrics("resumed", reopened_warehouse))


def restate_after_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main files, then ingest the rest as late-arriving data.

    Return daily totals before and after the restatement.
    """
    raw = DataFolder(spark, data_dir).raw_trips()
    warehouse = Warehouse.scratch(spark)
    is_main_file = rf"(_source_file RLIKE r'^{TRIP_FILE_PREFIX}{MONTH_PATTERN}\.parquet\z') IS TRUE"
    main_trips = raw.filter(is_main_file)
    late_trips = raw.filter(f"NOT {is_main_file}")

    warehouse.rebuild_table(tables.FACTS, build_facts_from_raw(main_trips))
    totals_before = cut_lineage(
        _fact_totals(warehouse, "pickup_date", "trips_before", "revenue_before")
    )
    corrections.restate_after_late_files(warehouse, main_trips, late_trips)
    return (
        _fact_totals(warehouse, "pickup_date", "trips_after", "revenue_after")
        .join(totals_before, "pickup_date", "left")
        .fillna(0, "trips_before")
        .select(
            "pickup_date",
            "trips_before",
            "trips_after",
            "revenue_before",
            "revenue_after",
        )
    )


def replace_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute February with a ten-mile trip limit and clear March.

    Return monthly row counts before and after, and the resulting revenue.
    """
    raw = DataFolder(spark, data_dir).raw_trips()
    warehouse = Warehouse.scratch(spark)
    facts = build_facts_from_raw(raw)
    warehouse.rebuild_table(tables.FACTS, facts)
    totals_before = cut_lineage(
        _fact_totals(warehouse, MONTH, "rows_before", "revenue_before")
    )

    short_trip_settings = replace(DEFAULT_SETTINGS, max_trip_distance_miles=10)
    corrections.recompute_facts(
        warehouse, raw, [as_month("2025-02")], short_trip_settings
    )
    corrections.replace_facts(warehouse, facts.limit(0), [as_month("2025-03")])
    return (
        totals_before.drop("revenue_before")
        .join(
            _fact_totals(warehouse, MONTH, "rows_after", "revenue_after"), MONTH, "left"
        )
        .fillna(0, "rows_after")
    )


def incremental_demand_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand mart after merging each month, replaying February and withdrawing April."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw = data_folder.raw_trips()
    warehouse.rebuild_tables(
        {tables.FACTS: build_facts_from_raw(raw), tables.DIM_ZONE: data_folder.zones()}
    )
    for month in [*corrections.collect_file_months(raw), as_month("2025-02")]:
        DEMAND_MART.merge_months(warehouse, [month])
    DEMAND_MART.withdraw_month(warehouse, as_month("2025-04"))
    return warehouse.read(DEMAND_MART.table)


def withdraw_source_file(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] = FILES_TO_WITHDRAW
) -> DataFrame:
    """Build every layer, then roll back the given files; return the deleted or replaced facts."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, {tables.RAW_ZONES: data_folder.path(tables.RAW_ZONES.name)}
    )
    loader.import_raw(warehouse, data_folder.raw_trips())
    monthly.rebuild_without_gates(warehouse)
    return withdrawal.withdraw_files(warehouse, file_names)


def _fact_totals(
    warehouse: Warehouse, group_column: str, count_alias: str, revenue_alias: str
) -> DataFrame:
    agg_exprs = expr(f"count(*) AS {count_alias}"), expr(
        f"sum(total_amount) AS {revenue_alias}"
    )
    return warehouse.read(tables.FACTS).groupBy(group_column).agg(*agg_exprs)


def _union_tables_with_month(
    warehouse: Warehouse, selected_tables: Sequence[tables.Table]
) -> DataFrame:
    """Union the given tables, labelling each row with its table name and month."""

    def read_with_labels(table: tables.Table) -> DataFrame:
        month_expr = MONTH if MONTH in table.schema else "trunc(full_date, 'month')"
        metric_exprs = (
            name if name in table.schema else f"NULL AS {name}"
            for name in ("rejection_reason", "total_amount", "nb_trips")
        )
        return warehouse.read(table).selectExpr(
            f"{month_expr} AS {MONTH}", f"'{table.name}' AS table_name", *metric_exprs
        )

    return union_all(map(read_with_labels, selected_tables))


def _with_stored_metrics(months_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each month's counts and revenue from the trip tables and the daily mart."""
    source_tables = (
        tables.FLAGGED,
        tables.ENRICHED,
        tables.FACTS,
        tables.DAILY_REVENUE,
    )
    is_flagged, is_enriched, is_fact, _ = (
        f"table_name = '{table.name}'" for table in source_tables
    )
    metrics = (
        _union_tables_with_month(warehouse, source_tables)
        .groupBy(MONTH)
        .agg(
            expr(f"count_if({is_flagged}) AS nb_flagged"),
            expr("count(rejection_reason) AS nb_rejected"),
            expr(f"count_if({is_enriched}) AS nb_enriched"),
            expr(f"count_if({is_fact}) AS nb_facts"),
            expr(f"sum(total_amount) FILTER (WHERE {is_fact}) AS total_revenue"),
            expr("sum(nb_trips) AS nb_daily_mart_trips"),
        )
    )
    count_columns = [name for name in metrics.columns if name.startswith("nb_")]
    joined = months_df.join(metrics, MONTH, "left").fillna(0, count_columns)
    return joined.select(*months_df.columns, *metrics.columns[1:])
