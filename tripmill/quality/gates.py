"""Pass/fail data quality checks. Each returns `passed` and its metrics; null counts as a failure."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from tripmill import schemas
from tripmill.config import ShareGate
from tripmill.functions.literals import isin_dates, create_literal_df
from tripmill.model.cleaning import valid_trips
from tripmill.model.dimensions import join_zone
from tripmill.months import MONTH_PATTERN, trip_file_name
from tripmill.operators.combine import broadcast_if_small
from tripmill.session import cut_lineage

EXPECTED_ZONE_COUNT = 265


def _group_by_run_month(
    rows: DataFrame, months: Collection[date], *columns: str
) -> GroupedData:
    """Group by `run_month`, adding a placeholder row so that every requested month has a group.

    Count `is_row` to exclude the placeholders from row counts.
    """
    matching_rows = rows.filter(isin_dates("source_file_month", months)).selectExpr(
        "source_file_month AS run_month", "true AS is_row", *columns
    )
    requested_months = create_literal_df(
        rows.sparkSession, zip(months), {"run_month": "date"}
    )
    return matching_rows.unionByName(
        requested_months, allowMissingColumns=True
    ).groupBy("run_month")


def check_month_loaded(raw: DataFrame, months: Collection[date]) -> DataFrame:
    """Check that the raw table has rows from each month's main file. Other files are ignored."""
    month_by_file = {trip_file_name(month): month for month in months}
    matching_rows = raw.filter(col("_source_file").isin(*month_by_file)).selectExpr(
        "_source_file", "true AS is_row"
    )
    expected_files = create_literal_df(
        raw.sparkSession,
        month_by_file.items(),
        {"_source_file": "string", "run_month": "date"},
    )
    return (
        matching_rows.unionByName(expected_files, allowMissingColumns=True)
        .groupBy("_source_file")
        .agg(expr("max(run_month) AS run_month"), expr("count(is_row) AS nb_rows"))
        .selectExpr("run_month", "nb_rows", "nb_rows > 0 AS passed")
    )


def check_day_coverage(
    flagged: DataFrame, months: Collection[date], min_share: float = 0.25
) -> DataFrame:
    """Check per month that every day has valid rows and at least `min_share` of the baseline count.

    This detects truncated files and missing days, which still pass the load check. The baseline is
    the 95th percentile of non-zero daily counts, so it is robust even if most days have low volume.
    """
    trips_by_day = valid_trips(flagged).groupBy(
        "source_file_month", expr("date(pickup_at) AS day")
    )
    month_days = "sequence(run_month, last_day(run_month))"
    is_low_volume = f"coalesce(rows_on[day] < {min_share} * full_day_rows, true)"
    return (
        _group_by_run_month(trips_by_day.count(), months, "day", "count")
        .agg(
            expr(
                "map_from_entries(collect_list(if(is_row, (day, count), NULL))) AS rows_on"
            ),
            expr("percentile(count, 0.95) AS full_day_rows"),
        )
        .selectExpr("*", f"filter({month_days}, day -> {is_low_volume}) AS thin")
        .selectExpr(
            "run_month",
            "full_day_rows",
            "size(thin) AS nb_thin_days",
            "array_min(thin) AS first_thin_day",
            "size(thin) = 0 AS passed",
        )
    )


def with_rejection_rate_check(counts: DataFrame, max_pct: float) -> DataFrame:
    """Add `rejected_pct` and `passed` from `nb_rejected` and `nb_rows`; both are null for 0 rows."""
    rejected_pct = expr("try_divide(nb_rejected * 100, nb_rows)")
    return counts.withColumns(
        {"rejected_pct": rejected_pct, "passed": rejected_pct < max_pct}
    )


def check_rejection_rate(
    flagged: DataFrame, months: Collection[date], max_pct: float
) -> DataFrame:
    """Check that each month's rejection rate is strictly below `max_pct` percent."""
    counts = _group_by_run_month(flagged, months, "rejection_reason").agg(
        expr("count(is_row) AS nb_rows"), expr("count(rejection_reason) AS nb_rejected")
    )
    return with_rejection_rate_check(counts, max_pct)


def check_unique_key(
    rows: DataFrame, months: Collection[date], key: str = "trip_sk"
) -> DataFrame:
    """Check that `key` is unique within each month. Null keys fail; empty months pass."""
    counts = _group_by_run_month(rows, months, key).agg(
        expr("count(is_row) AS nb_rows"), expr(f"count(DISTINCT {key}) AS nb_keys")
    )
    return counts.selectExpr("*", "nb_rows = nb_keys AS passed")


def check_unique_key_overall(rows: DataFrame, key: str = "trip_sk") -> DataFrame:
    """Check that `key` is unique within each non-empty month and across months (scope `all`).

    Both scopes share a single shuffle on the key, unless a key appears in multiple months.
    """
    month_col = "source_file_month"
    counts_by_month_range = cut_lineage(
        rows.groupBy(key)
        .agg(
            count("*").alias("copies"),
            F.min(month_col).alias(month_col),
            F.max(month_col).alias("last"),
        )
        .groupBy(month_col, "last")
        .agg(expr("sum(copies) AS nb_rows"), expr(f"count({key}) AS nb_keys"))
    )
    monthly_counts = counts_by_month_range
    if not counts_by_month_range.filter(f"{month_col} != last").isEmpty():
        monthly_counts = rows.groupBy(month_col).agg(
            expr("count(*) AS nb_rows"), expr(f"count(DISTINCT {key}) AS nb_keys")
        )
    return (
        monthly_counts.selectExpr(
            f"substr(string({month_col}), 1, 7) AS month_scope", "nb_rows", "nb_keys"
        )
        .union(
            counts_by_month_range.selectExpr(
                "'all'", "coalesce(sum(nb_rows), 0)", "coalesce(sum(nb_keys), 0)"
            )
        )
        .selectExpr("*", "nb_rows = nb_keys AS passed")
    )


def check_share_gates(
    enriched: DataFrame, zones: DataFrame, gates: Sequence[ShareGate]
) -> DataFrame:
    """Check that each gate's violation rate is strictly below its threshold in each non-empty month.

    A zone is known if it is in `zones` and not marked unknown. All gates are evaluated in a single
    pass over the trips.
    """
    if not gates:
        raise ValueError("at least one gate is needed")
    trips, zones = enriched, broadcast_if_small(zones)
    for zone_role in ("pickup", "dropoff"):
        flag_col = f"{zone_role}_zone_known"
        trips = join_zone(
            trips, zones, f"{zone_role}_zone_key", **{flag_col: "NOT is_unknown_zone"}
        )
        trips = trips.fillna(False, flag_col)
    gate_metrics = [
        struct(
            lit(gate.name).alias("gate_name"),
            lit(float(gate.max_pct)).alias("max_pct"),
            count_if(expr(gate.condition)).alias("nb_violations"),
        )
        for gate in gates
    ]
    check_results = (
        trips.groupBy("source_file_month")
        .agg(expr("count(*) AS nb_trips"), array(*gate_metrics).alias("findings"))
        .selectExpr("source_file_month", "nb_trips", "inline(findings)")
        .selectExpr(
            "source_file_month",
            "gate_name",
            "nb_trips",
            "nb_violations",
            "nb_violations * 100 / nb_trips AS violation_pct",
            "violation_pct < max_pct AS passed",
        )
    )
    month_window = Window.partitionBy("source_file_month")
    return check_results.withColumn(
        "month_passed", bool_and("passed").over(month_window)
    )


def check_raw_contract(
    raw_trips: DataFrame, raw_zones: DataFrame, listed_zones: int = EXPECTED_ZONE_COUNT
) -> DataFrame:
    """Count data contract violations (schema, lineage, file names, IDs) per raw table and check."""
    trip_checks = {
        "name_without_month": f"count_if(NOT _source_file RLIKE '{MONTH_PATTERN}')"
    }
    zone_checks = {
        "id_repeated": "count(*) - count(DISTINCT locationid)",
        "zone_count": f"abs(count(*) - {listed_zones})",
    }
    trip_violations = _count_violations(
        raw_trips, "yellow_tripdata", schemas.RAW_TRIPS, trip_checks
    )
    zone_violations = _count_violations(
        raw_zones, "taxi_zone_lookup", schemas.RAW_ZONES, zone_checks
    )
    return trip_violations.union(zone_violations).selectExpr(
        "*", "nb_violations = 0 AS passed"
    )


def _count_violations(
    raw: DataFrame,
    table_name: str,
    schema: schemas.Schema,
    table_checks: dict[str, str],
) -> DataFrame:
    missing_columns = schemas.find_missing_columns(raw.columns, schema)
    checks = {
        "columns_missing": f"{len(missing_columns)}L",
        "source_file_null": "count_if(_source_file IS NULL)",
        "loaded_at_null": "count_if(_loaded_at IS NULL)",
        "name_has_folder": "count_if(contains(_source_file, '/'))",
        **table_checks,
    }
    # Missing columns are reported as violations; add them as nulls so the other checks can run.
    padded = raw.withColumns(
        {name: lit(None).cast(schema[name]) for name in missing_columns}
    )
    counts = padded.selectExpr(
        f"'{table_name}' AS table_name",
        *(f"{count_expr} AS {name}" for name, count_expr in checks.items()),
    )
    return counts.unpivot("table_name", None, "check_name", "nb_violations")


def check_amount_decimals(raw: DataFrame) -> DataFrame:
    """Check per file that fares and totals retain their decimal places.

    Include one sample row per file, preferring one where both amounts are fractional.
    """
    annotated = raw.selectExpr(
        "_source_file AS source_file",
        "fare_amount",
        "total_amount",
        "fare_amount != rint(fare_amount) AS fare_has_cents",
        "total_amount != rint(total_amount) AS total_has_cents",
        "if(fare_has_cents AND total_has_cents,"
        " shiftrightunsigned(xxhash64(fare_amount, total_amount), 1), -1) AS appeal",
    )
    return annotated.groupBy("source_file").agg(
        expr("count(*) AS nb_rows"),
        expr("count_if(fare_has_cents) AS nb_fractional_fares"),
        expr("count_if(total_has_cents) AS nb_fractional_totals"),
        expr(
            "count_if(fare_has_cents) > 0 AND count_if(total_has_cents) > 0 AS decimals_kept"
        ),
        expr("max_by(fare_amount, appeal) AS example_fare"),
        expr("max_by(total_amount, appeal) AS example_total"),
    )
