"""Warehouse verification: reconcile each stored layer's row counts with its upstream layer.

No table is rebuilt from raw or written, so the results expose corruption in the stored data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tripmill.model.cleaning import valid_trips
from tripmill.model.dimensions import join_calendar
from tripmill.model.staging import source_month_sql
from tripmill.operators.combine import build_duplicate_key_filter, union_all
from tripmill.schemas import BUSINESS_KEY
from tripmill.sources import tables
from tripmill.sources.tables import MONTH
from tripmill.sources.warehouse import Warehouse

# Check name -> (expected metric, actual metric).
MONTHLY_CHECKS = {
    "flagged": ("raw_rows", "flagged_rows"),
    "enriched": ("valid_keys", "enriched_rows"),
    "facts": ("enriched_rows", "facts"),
    "quality_mart": ("flagged_rows", "quality_mart_rows"),
    "daily_mart": ("facts_in_calendar", "daily_mart_trips"),
}
OVERALL_CHECKS = {
    "unique_key": ("facts", "fact_keys"),
    "demand_mart": ("facts", "demand_mart_trips"),
    "zones": ("raw_zones", "dim_zones"),
}


def verify_warehouse(warehouse: Warehouse) -> DataFrame:
    """Compare `nb_expected` with `nb_found` for each `check_name` and `month_scope`.

    Monthly checks cover every file month in the raw table, published or not. Overall checks use
    the scope `all`.
    """
    monthly_df = _evaluate_checks(
        _compute_monthly_metrics(warehouse).filter("raw_rows > 0"), MONTHLY_CHECKS
    )
    return monthly_df.union(
        _evaluate_checks(_compute_overall_metrics(warehouse), OVERALL_CHECKS)
    )


def read_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the file load attempts recorded in the warehouse, newest first."""
    return warehouse.read(tables.LOAD_LEDGER).orderBy(
        desc("last_load_time"), "file_name"
    )


def _compute_monthly_metrics(warehouse: Warehouse) -> DataFrame:
    read = warehouse.read

    def agg_by_month(
        df: DataFrame, metric_sql: str, month_sql: str = MONTH
    ) -> DataFrame:
        return df.groupBy(expr(month_sql).alias(MONTH)).agg(expr(metric_sql))

    file_counts_df = read(tables.RAW_TRIPS).groupBy("_source_file").count()
    valid_keys_df = _deduplicate_keys(
        valid_trips(read(tables.FLAGGED)).select(*BUSINESS_KEY, MONTH)
    )
    daily_counts_df = read(tables.FACTS).groupBy(MONTH, "pickup_date_key").count()
    metric_dfs = [
        agg_by_month(
            file_counts_df, "sum(count) AS raw_rows", source_month_sql("_source_file")
        ),
        agg_by_month(read(tables.FLAGGED), "count(*) AS flagged_rows"),
        agg_by_month(valid_keys_df, "count(*) AS valid_keys"),
        agg_by_month(read(tables.ENRICHED), "count(*) AS enriched_rows"),
        agg_by_month(read(tables.FACTS), "count(*) AS facts"),
        agg_by_month(read(tables.DATA_QUALITY), "sum(nb_rows) AS quality_mart_rows"),
        agg_by_month(
            join_calendar(daily_counts_df, read(tables.DIM_DATE)),
            "sum(count) AS facts_in_calendar",
        ),
        agg_by_month(
            read(tables.DAILY_REVENUE),
            "sum(nb_trips) AS daily_mart_trips",
            "trunc(full_date, 'month')",
        ),
    ]
    return _combine_metrics_by_scope(
        metric_dfs, f"substr(string({MONTH}), 1, 7)"
    ).dropna(subset="month_scope")


def _compute_overall_metrics(warehouse: Warehouse) -> DataFrame:
    read = warehouse.read
    metric_dfs = [
        read(tables.FACTS).selectExpr("count(*) AS facts"),
        _deduplicate_keys(read(tables.FACTS).select("trip_sk")).selectExpr(
            "count(trip_sk) AS fact_keys"
        ),
        read(tables.ZONE_HOURLY_DEMAND).selectExpr(
            "sum(nb_trips) AS demand_mart_trips"
        ),
        read(tables.RAW_ZONES).selectExpr("count(*) AS raw_zones"),
        read(tables.DIM_ZONE).selectExpr("count(*) AS dim_zones"),
    ]
    return _combine_metrics_by_scope(metric_dfs, "'all'")


def _deduplicate_keys(keys_df: DataFrame) -> DataFrame:
    """Return the same rows as `keys_df.distinct()`, shuffling only a hash for unique keys."""
    duplicate_filter = build_duplicate_key_filter(keys_df, keys_df.columns)
    return duplicate_filter.outside(keys_df).union(
        duplicate_filter.inside(keys_df).distinct()
    )


def _combine_metrics_by_scope(metric_dfs: list[DataFrame], scope_sql: str) -> DataFrame:
    """Pivot each DataFrame's last column into one row per scope, filling missing values with 0."""
    metric_names = [df.columns[-1] for df in metric_dfs]
    combined_df = union_all(
        df.selectExpr(
            f"{scope_sql} AS month_scope", f"'{name}' AS figure", f"{name} AS value"
        )
        for name, df in zip(metric_names, metric_dfs)
    )
    return (
        combined_df.groupBy("month_scope")
        .pivot("figure", metric_names)
        .sum("value")
        .fillna(0)
    )


def _evaluate_checks(
    metrics_df: DataFrame, checks: dict[str, tuple[str, str]]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {expected}, {actual}" for name, (expected, actual) in checks.items()
    )
    return metrics_df.selectExpr(
        "month_scope",
        f"stack({len(checks)}, {stack_args}) AS (check_name, nb_expected, nb_found)",
    ).selectExpr(
        "check_name",
        "month_scope",
        "nb_expected",
        "nb_found",
        "nb_expected = nb_found AS passed",
    )
