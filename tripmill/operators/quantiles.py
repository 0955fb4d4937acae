"""Exact order statistics from a histogram.

Spark's `percentile` collects a group's values in the memory of one task. Here the rows are first
counted per distinct value, which distributes a large group across the cluster, and only those
counts are sorted. Low-cardinality measures, such as seconds, are sorted per group; high-cardinality
ones are sorted per narrow bucket of a group's values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

# A bucket's width is about 0.1% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 1024


def ranked_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *measures: Column,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group and non-null value, as input for `value_at` and `quantile`.

    `nb_rows` is the row count for that value, `last_position` the inclusive cumulative count, and
    `group_size` the group's total. Additional aggregates can be passed as `measures`.
    Each input row counts as `weight` rows.
    """
    group_window = Window.partitionBy(*group_cols)
    return _histogram(df, group_cols, value_col, *measures, weight=weight).withColumns(
        {
            "last_position": F.sum("nb_rows").over(group_window.orderBy(value_col)),
            "group_size": F.sum("nb_rows").over(group_window),
        }
    )


def bucketed_ranked_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute `ranked_histogram` for a high-cardinality numeric column.

    A group's logarithmic buckets are ranked first, then the values within each bucket, so no task
    sorts a whole group.
    """
    bucket_sql = f"rint(signum({value_col}) * log1p(abs(double({value_col}))) * {_BUCKETS_PER_LOG_UNIT})"
    counts_df = _histogram(df, group_cols, value_col).withColumn(
        "_band", expr(bucket_sql)
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(*group_cols, "_band").alias("_key")
    buckets_df = ranked_histogram(
        counts_df, group_cols, "_band", weight="nb_rows"
    ).select(join_key, expr("last_position - nb_rows AS _before"), "group_size")
    bucket_running_count = F.sum("nb_rows").over(
        Window.partitionBy("_key").orderBy(value_col)
    )
    return (
        counts_df.select("*", join_key)
        .join(buckets_df, "_key")
        .withColumn("last_position", col("_before") + bucket_running_count)
        .select(*group_cols, value_col, "nb_rows", "last_position", "group_size")
    )


def _histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *measures: Column,
    weight: str = "1",
) -> DataFrame:
    return (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(expr(f"sum({weight}) AS nb_rows"), *measures)
    )


def value_at(value_col: str, position: str) -> Column:
    """Return an aggregate for the value at 1-based `position`, a SQL expression over `group_size`."""
    return expr(f"min({value_col}) FILTER (WHERE last_position >= {position})")


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the quantile at `probability`, using linear interpolation."""
    position = f"(1 + {probability}BD * (group_size - 1))"
    lower = value_at(value_col, f"floor({position})")
    upper = value_at(value_col, f"ceil({position})")
    return lower + (upper - lower) * expr(f"double({position} - floor({position}))")
