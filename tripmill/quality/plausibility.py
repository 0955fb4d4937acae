"""Anomaly detection for facts that pass validation: fare outliers and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripmill.functions.exact import as_decimal, millionths, needs_decimals
from tripmill.operators.combine import broadcast_if_small
from tripmill.operators.quantiles import bucketed_ranked_histogram, value_at
from tripmill.schemas import BUSINESS_KEY, ROUTE_KEY
from tripmill.session import materialize

DISTRIBUTION_COLUMNS = (
    *ROUTE_KEY,
    "pickup_hour",
    "payment_type_key",
    "rate_code_key",
    "vendor_key",
)


def find_fare_outliers(
    facts: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3
) -> DataFrame:
    """Return facts whose fare is more than `iqr_multiplier` times the IQR below Q1 or above Q3.

    Quartiles are exact and computed per route. Routes with fewer than `min_trips` are skipped.
    """
    quartiles = (
        bucketed_ranked_histogram(facts, ROUTE_KEY, "fare_amount")
        .filter(f"group_size >= {min_trips}")
        .groupBy(*ROUTE_KEY)
        .agg(
            expr("sum(nb_rows) AS nb_route_trips"),
            value_at("fare_amount", "ceil(group_size / 4)").alias("q1_fare"),
            value_at("fare_amount", "ceil(group_size * 3 / 4)").alias("q3_fare"),
        )
    )
    amount_cols = ("fare_amount", "q1_fare", "q3_fare")

    def build_exact_predicate(template: str) -> str:
        decimal_expr = f"coalesce({template.format(*map(as_decimal, amount_cols))}, {template.format(*amount_cols)})"
        fixed_point_expr = template.format(*map(millionths, amount_cols))
        return f"if({needs_decimals(*amount_cols)}, {decimal_expr}, {fixed_point_expr})"

    is_high = build_exact_predicate(
        f"{{0}} - {{2}} > {iqr_multiplier} * ({{2}} - {{1}})"
    )
    is_low = build_exact_predicate(
        f"{{1}} - {{0}} > {iqr_multiplier} * ({{2}} - {{1}})"
    )
    outlier_side = expr(f"CASE WHEN {is_high} THEN 'high' WHEN {is_low} THEN 'low' END")
    return (
        facts.join(broadcast_if_small(materialize(quartiles)), list(ROUTE_KEY))
        .select(
            *BUSINESS_KEY,
            "nb_route_trips",
            "q1_fare",
            "q3_fare",
            outlier_side.alias("outlier_side"),
        )
        .filter("outlier_side IS NOT NULL")
    )


def month_distribution_drift(
    facts: DataFrame, columns: Sequence[str] = DISTRIBUTION_COLUMNS
) -> DataFrame:
    """Compute the month-over-month total variation distance (0 to 1) for each column."""
    counts = (
        facts.unpivot("source_file_month", list(columns), "column_name", "value")
        .groupBy("source_file_month", "column_name", "value")
        .count()
    )
    month_total = F.sum("count").over(
        Window.partitionBy("source_file_month", "column_name")
    )
    # Emit each share twice: once for its own month and once as the next month's baseline.
    shares = counts.withColumn("share", col("count") / month_total).selectExpr(
        "column_name",
        "value",
        "stack(2, source_file_month, share, 0D, add_months(source_file_month, 1), 0D, share)"
        " AS (month, share_now, share_before)",
    )
    return (
        shares.groupBy(expr("month AS source_file_month"), "column_name", "value")
        .agg(
            expr("sum(share_now) AS share_now"),
            expr("sum(share_before) AS share_before"),
        )
        .groupBy("source_file_month", "column_name")
        .agg(
            expr("least(sum(abs(share_now - share_before)) / 2, 1) AS drift"),
            expr("count_if(share_before = 0) AS nb_new_values"),
            expr("count_if(share_now = 0) AS nb_lost_values"),
            expr("max(share_now) > 0 AND max(share_before) > 0 AS has_both_months"),
        )
        .filter("has_both_months")
        .drop("has_both_months")
    )
