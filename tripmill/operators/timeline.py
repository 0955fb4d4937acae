"""Time series operators over non-negative integer timestamps, such as microseconds.

Time is divided into periods and each period into slices. Rows are counted per timestamp, a window
runs over each slice, and a second window combines the slices of each period. With hourly periods
and 60 ms slices, a slice has at most 60,000 timestamps and an hour 60,000 slices, so every window
partition stays small even if most of the data falls within one minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

DEFAULT_SLICE_LENGTH = 60_000


def overlap_per_period(
    intervals_df: DataFrame,
    keys: Sequence[str],
    period_length: int,
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Compute overlap statistics per key and period for non-empty intervals [`start`, `end`).

    Returns `period_start`, `nb_open` (intervals open at any time in the period), `peak` (maximum
    concurrent intervals) and `covered` (their total duration within the period).
    """
    # Split intervals at period boundaries so that each period can be processed independently.
    segments_df = intervals_df.selectExpr(
        "*",
        f"explode(sequence(start - start % {period_length}, end - 1, {period_length})) AS period_start",
    )
    endpoints_df = segments_df.selectExpr(
        *keys,
        "period_start",
        "stack(2, greatest(start, period_start), 1, end, -1) AS (at, change)",
    )
    timestamps_df = (
        endpoints_df.filter(f"at < period_start + {period_length}")
        .groupBy(*keys, "period_start", "at")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS nb_open"))
        .selectExpr("*", f"at DIV {slice_length} AS slice")
    )
    slice_window = Window.partitionBy("slice", "period_start", *keys).orderBy("at")
    slices_df = (
        timestamps_df.withColumn("rise", F.sum("change").over(slice_window))
        .groupBy("slice", "period_start", *keys)
        .agg(
            expr("sum(change) AS change"),
            expr("max(rise) AS rise"),
            expr("sum(nb_open) AS nb_open"),
            expr(
                f"sum(change * double(period_start + {period_length} - at)) AS covered"
            ),
        )
    )
    period_window = Window.partitionBy("period_start", *keys).orderBy("slice")
    return (
        slices_df.withColumn("open_after", F.sum("change").over(period_window))
        .groupBy(*keys, "period_start")
        .agg(
            expr("sum(nb_open) AS nb_open"),
            expr("max(open_after - change + rise) AS peak"),
            expr("sum(covered) AS covered"),
        )
    )


def match_asof_forward(
    events_df: DataFrame,
    keys: Sequence[str],
    tolerance: int,
    slice_length: int = DEFAULT_SLICE_LENGTH,
) -> DataFrame:
    """Run a forward as-of match on timestamp `at`, where `is_awaited` flags the target events.

    Returns one row per key and timestamp of the non-target events: `nb_waiting` counts them, and
    `wait` is the time until the next strictly later target event, or null beyond `tolerance`.
    """

    def next_target_time(partition_col: str, order_by: str) -> Column:
        descending_window = Window.partitionBy(partition_col, *keys).orderBy(
            desc(order_by)
        )
        return F.min("awaited_at").over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    timestamps_df = (
        events_df.groupBy(*keys, "at")
        .agg(
            expr("count_if(NOT is_awaited) AS nb_waiting"),
            expr("min(at) FILTER (WHERE is_awaited) AS awaited_at"),
        )
        .selectExpr("*", f"at DIV {slice_length} AS slice")
    )
    waiting_events_sql = "collect_list(struct(at, nb_waiting, next_in_slice)) FILTER (WHERE nb_waiting > 0)"
    slices_df = (
        timestamps_df.withColumn("next_in_slice", next_target_time("slice", "at"))
        .groupBy("slice", *keys)
        .agg(
            expr("min(awaited_at) AS awaited_at"),
            expr(f"{waiting_events_sql} AS waiting"),
        )
    )
    # Periods are at least as long as the tolerance, so a match is in the same period or the next.
    # Each slice's first target event is therefore replicated to the previous period.
    period_sql = f"slice DIV {tolerance // slice_length + 1}"
    replicated_df = slices_df.selectExpr(
        "* EXCEPT (waiting)",
        f"stack(2, {period_sql}, waiting, {period_sql} - 1, NULL) AS (period, waiting)",
    )
    wait_sql = "coalesce(next_in_slice, next_after_slice) - at"
    return (
        replicated_df.filter("waiting IS NOT NULL OR awaited_at IS NOT NULL")
        .withColumn("next_after_slice", next_target_time("period", "slice"))
        .selectExpr(*keys, "next_after_slice", "inline(waiting)")
        .selectExpr(
            *keys,
            "at",
            "nb_waiting",
            f"if({wait_sql} <= {tolerance}, {wait_sql}, NULL) AS wait",
        )
    )
