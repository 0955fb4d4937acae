"""Data quality checks, profiling and audit queries over the tables in a data folder."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.config import DEFAULT_SETTINGS, ShareGate
from tripmill.functions.keys import surrogate_key
from tripmill.model import marts
from tripmill.model.cleaning import valid_trips
from tripmill.model.dimensions import dim_date
from tripmill.model.facts import enrich_trips
from tripmill.months import month_range
from tripmill.operators.combine import union_all
from tripmill.quality import (
    gates,
    plausibility,
    profiling,
    reconciliation,
    rejections,
    repeats,
)
from tripmill.schemas import BUSINESS_KEY
from tripmill.session import materialize, run_concurrently
from tripmill.sources.data_folder import TABLE_BY_SOURCE_FILE, DataFolder
from tripmill.sources.files import SourceFile

CHECKED_MONTHS = tuple(month_range("2024-10", "2025-06"))

# Expected row counts per table after loading the real Q1 2025 trip files.
FIRST_QUARTER_ROWS = {
    "raw": 11_198_026,
    "zones": 265,
    "flagged": 11_198_026,
    "fct_trips": 10_382_378,
    "mart_zone_hourly_demand": 11_524,
    "mart_data_quality": 18,
}

PLAUSIBILITY_GATES = (
    ShareGate("implausible_speed", "avg_speed_mph > 80", max_pct=1),
    ShareGate(
        "unknown_zone", "NOT (pickup_zone_known AND dropoff_zone_known)", max_pct=5
    ),
    ShareGate("district_fee_absent", "cbd_congestion_fee_amount = 0", max_pct=90),
)


def check_month_loaded(
    spark: SparkSession, data_dir: str, months: Sequence[date] = CHECKED_MONTHS
) -> DataFrame:
    """Check that each month's main source file has rows in the raw table."""
    return gates.check_month_loaded(DataFolder(spark, data_dir).raw_trips(), months)


def check_day_coverage(
    spark: SparkSession, data_dir: str, months: Sequence[date] = CHECKED_MONTHS
) -> DataFrame:
    """Check each month for days that are missing or have far fewer valid rows than a full day."""
    return gates.check_day_coverage(DataFolder(spark, data_dir).flagged(months), months)


def check_rejection_rate(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = CHECKED_MONTHS,
    max_pct: float = DEFAULT_SETTINGS.max_rejected_pct,
) -> DataFrame:
    """Check that each month's rejection rate is strictly below `max_pct` percent."""
    return gates.check_rejection_rate(
        DataFolder(spark, data_dir).flagged(months), months, max_pct
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check trip key uniqueness per month and overall, before and after deduplication."""
    data = DataFolder(spark, data_dir)
    valid_df = valid_trips(data.flagged()).withColumn(
        "trip_sk", surrogate_key(BUSINESS_KEY)
    )
    relations = {"valid": valid_df, "facts": data.facts()}
    checks = (partial(gates.check_unique_key_overall, df) for df in relations.values())
    return union_all(
        results_df.selectExpr(f"'{name}' AS relation_name", "*")
        for name, results_df in zip(relations, run_concurrently(spark, *checks))
    )


def check_raw_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the columns, lineage, file names and zone IDs of the two raw tables."""
    data = DataFolder(spark, data_dir)
    return gates.check_raw_contract(data.raw_trips(), data.raw_zones())


def check_amount_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each loaded file's amounts kept their decimals, and include a sample row."""
    return gates.check_amount_decimals(DataFolder(spark, data_dir).raw_trips())


def extra_quality_gates(
    spark: SparkSession,
    data_dir: str,
    extra_gates: Sequence[ShareGate] = PLAUSIBILITY_GATES,
) -> DataFrame:
    """Evaluate user-defined quality gates against each month's trips."""
    data = DataFolder(spark, data_dir)
    return gates.check_share_gates(
        enrich_trips(data.flagged()), data.zones(), extra_gates
    )


def reconcile_counts(
    spark: SparkSession, data_dir: str, expected: Mapping[str, int] = FIRST_QUARTER_ROWS
) -> DataFrame:
    """Compare the row counts of the main tables with the expected counts."""
    data = DataFolder(spark, data_dir)
    counts_df = reconciliation.count_layer_rows(data.raw_trips(), data.raw_zones())
    return reconciliation.reconcile_counts(counts_df, expected)


def layer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's raw rows by outcome: no file month, rejected, duplicate or published."""
    data = DataFolder(spark, data_dir)
    return reconciliation.reconcile_layer_counts(
        data.staged(), data.facts("source_file")
    )


def surcharge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fare, tip, tolls and surcharges against the total, per month and vendor."""
    facts_df = DataFolder(spark, data_dir).facts(
        "tip_amount", "tolls_amount", "surcharges_amount"
    )
    return reconciliation.reconcile_surcharges(facts_df)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact foreign keys missing from their dimension, with trip counts and revenue."""
    data = DataFolder(spark, data_dir)
    facts_df = data.facts("payment_type_key", "rate_code_key")
    dates_df = dim_date(
        spark, DEFAULT_SETTINGS.calendar_start, DEFAULT_SETTINGS.calendar_end
    )
    return reconciliation.orphan_key_report(facts_df, data.zones(), dates_df)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per month, evaluating each quality rule independently."""
    return rejections.count_rule_violations(DataFolder(spark, data_dir).staged())


def rule_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rule's independent violation count with its first-match count."""
    return rejections.rule_overlap_report(DataFolder(spark, data_dir).staged())


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    distance_limits: Sequence[float] = (10, 25, 100, 200),
    duration_limits: Sequence[float] = (30, 60, 180, 360),
) -> DataFrame:
    """Compute monthly rejection rates and gate results per distance and duration limit."""
    staged_df = DataFolder(spark, data_dir).staged()
    return rejections.threshold_sensitivity(staged_df, distance_limits, duration_limits)


def quality_for_file(
    spark: SparkSession,
    data_dir: str,
    file_name: str = "yellow_tripdata_2025-01.parquet",
) -> DataFrame:
    """Return the counts and percentages of valid and rejected rows for one file."""
    mart_df = marts.mart_data_quality(DataFolder(spark, data_dir).flagged())
    return rejections.quality_for_file(mart_df, file_name)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of each file's valid and rejected rows."""
    return rejections.stratified_audit_sample(
        DataFolder(spark, data_dir).flagged(), size, seed
    )


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded files with their row counts and first load times."""
    return profiling.summarize_source_files(DataFolder(spark, data_dir).raw_trips())


def profile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, row count, columns, types and nulls of the trip files before loading."""
    data = DataFolder(spark, data_dir)
    files = [
        SourceFile(table, data.path(table)) for table in TABLE_BY_SOURCE_FILE.values()
    ]
    return profiling.profile_source(spark, files)


def observed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each value in the four code columns of the raw trips."""
    return profiling.count_code_values(DataFolder(spark, data_dir).raw_trips())


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-month pickups, negative totals and negative durations per month."""
    return profiling.profile_anomalies(DataFolder(spark, data_dir).staged())


def preview_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Sample fares and totals from across the raw trips to spot-check a load."""
    columns = ("_source_file", "tpep_pickup_datetime", "fare_amount", "total_amount")
    return profiling.preview_rows(
        DataFolder(spark, data_dir).raw_trips(), columns, count
    )


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trips and whether their records have conflicting values."""
    return repeats.duplicate_trip_audit(DataFolder(spark, data_dir).flagged())


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to their original charges and report those still counted as revenue."""
    return repeats.reversal_matching(DataFolder(spark, data_dir).staged())


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, both as published and net of reversed charges."""
    data = DataFolder(spark, data_dir)
    return repeats.net_daily_revenue(
        data.facts(), repeats.reversal_matching(data.staged())
    )


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of likely duplicate trips whose timestamps differ due to clock drift."""
    return repeats.near_duplicate_trips(
        valid_trips(DataFolder(spark, data_dir).flagged())
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route."""
    facts_df = materialize(DataFolder(spark, data_dir).facts().select(*BUSINESS_KEY))
    return plausibility.find_fare_outliers(facts_df)


def month_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of zones, hours and codes."""
    facts_df = DataFolder(spark, data_dir).facts("payment_type_key", "rate_code_key")
    return plausibility.month_distribution_drift(facts_df)
