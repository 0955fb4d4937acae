"""Reports over a load ledger and a table of metered compute credits.

The current time is passed in as `as_of` so that reports are reproducible.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from tripmill.functions.literals import timestamp_ntz_literal
from tripmill.operators.combine import broadcast_if_small
from tripmill.session import materialize
from tripmill.sources.ledger import FAILED, LOADED


def _in_lookback_window(time_col: str, as_of: datetime, days: int) -> Column:
    since = as_of - timedelta(days=days)
    return (col(time_col) >= timestamp_ntz_literal(since)) & (
        col(time_col) < timestamp_ntz_literal(as_of)
    )


def load_history(
    ledger_df: DataFrame, table_name: str, pattern: str, as_of: datetime, days: int = 14
) -> DataFrame:
    """Return a table's recent load attempts whose full file name matches `pattern`, newest first."""
    return (
        ledger_df.filter(col("table_name") == table_name)
        .filter(_in_lookback_window("last_load_time", as_of, days))
        .filter(col("file_name").rlike(rf"(?s)\A(?:{pattern})\z"))
        .select(
            "file_name",
            "last_load_time",
            "status",
            "row_count",
            "row_parsed",
            "error_count",
        )
        .orderBy(desc("last_load_time"), "file_name")
    )


def outstanding_loads(
    ledger_df: DataFrame, max_attempts: int = 3, failures_per_task: int = 50_000
) -> DataFrame:
    """Return the files to retry on restart: those with no successful load since their last failure."""
    file_keys = ["table_name", "file_name"]
    outstanding_df = (
        ledger_df.groupBy(*file_keys)
        .agg(
            expr(
                f"max(last_load_time) FILTER (WHERE status = '{LOADED}') AS last_loaded_at"
            ),
            expr(
                f"max(last_load_time) FILTER (WHERE status = '{FAILED}') AS latest_failure"
            ),
            expr(f"ceil(count_if(status = '{FAILED}') / {failures_per_task}) AS salts"),
        )
        .filter(
            "latest_failure IS NOT NULL AND (latest_failure <= last_loaded_at) IS NOT TRUE"
        )
    )
    # A file stuck in a retry loop can dominate the ledger, so salt its failures to avoid skew.
    # There is at most one such file per `failures_per_task` rows.
    skewed_files_df = broadcast_if_small(
        materialize(outstanding_df.filter("salts > 1").select(*file_keys, "salts"))
    )
    failures_df = (
        ledger_df.filter(col("status") == FAILED)
        .join(skewed_files_df, file_keys, "left")
        .selectExpr(
            *file_keys,
            "last_load_time AS failed_at",
            "pmod(xxhash64(last_load_time), coalesce(salts, 1)) AS salt",
        )
    )
    salted_df = outstanding_df.selectExpr(
        "*", "explode(sequence(0, salts - 1)) AS salt"
    )
    return (
        failures_df.distinct()
        .join(salted_df, [*file_keys, "salt"])
        .filter("last_loaded_at IS NULL OR failed_at > last_loaded_at")
        .groupBy(*file_keys, "last_loaded_at")
        .agg(
            expr("count(*) AS nb_open_failures"),
            expr("min(failed_at) AS first_failed_at"),
            expr("max(failed_at) AS last_failed_at"),
            expr(f"count(*) >= {max_attempts} AS retries_exhausted"),
        )
    )


def usage_rollup(
    metering_df: DataFrame, resource_name: str, as_of: datetime, days: int = 365
) -> DataFrame:
    """Sum one compute resource's credits in the `days` before `as_of`; empty if it had no usage."""
    return (
        metering_df.filter(col("warehouse_name") == resource_name)
        .filter(_in_lookback_window("start_time", as_of, days))
        .groupBy("warehouse_name")
        .agg(
            expr("min(start_time) AS first_metered_hour"),
            expr("max(end_time) AS last_metered_hour"),
            expr("sum(credits_used) AS total_credits"),
            expr("sum(credits_used_compute) AS compute_credits"),
            expr("sum(credits_used_cloud_services) AS cloud_services_credits"),
        )
    )


def daily_load_cost(
    metering_df: DataFrame, ledger_df: DataFrame, resource_name: str
) -> DataFrame:
    """Compare a resource's daily credit usage with that day's load attempts and rows loaded."""
    usage_df = metering_df.filter(col("warehouse_name") == resource_name).selectExpr(
        "date(start_time) AS usage_date", "credits_used"
    )
    attempts_df = ledger_df.selectExpr(
        "date(last_load_time) AS usage_date",
        "true AS is_attempt",
        "status",
        "row_count",
    )
    return (
        usage_df.unionByName(attempts_df, allowMissingColumns=True)
        .groupBy("usage_date")
        .agg(
            expr("coalesce(sum(credits_used), 0) AS credits"),
            expr("count(is_attempt) AS nb_attempts"),
            expr(f"count_if(status = '{FAILED}') AS nb_failed"),
            expr(
                f"coalesce(sum(if(status = '{LOADED}', row_count, 0)), 0) AS rows_loaded"
            ),
        )
        .selectExpr(
            "*", "try_divide(credits, rows_loaded) * 1e6 AS credits_per_million_rows"
        )
    )
