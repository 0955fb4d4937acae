"""Demand sessions: consecutive pickups in a zone separated by no more than a maximum gap."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag

from tripmill.functions.wallclock import period_number
from tripmill.session import materialize
from tripmill.sources.tables import Table
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming.journal import DAY

_SESSION_SCHEMA = {
    "pickup_zone_key": "bigint",
    "first_pickup_at": "timestamp_ntz",
    "last_pickup_at": "timestamp_ntz",
    "nb_trips": "bigint",
    "total_revenue": "double",
    DAY: "date",
}
PARTIAL_SESSIONS = Table(
    "intermediate",
    "spell_pieces",
    "Pickups in periods too short to hold a break",
    _SESSION_SCHEMA,
    DAY,
)
DEMAND_SESSIONS = Table(
    "marts",
    "busy_spells",
    "The spells of each zone, by the day of their last pickup",
    _SESSION_SCHEMA,
    DAY,
)


def spell_pieces(trips: DataFrame, max_gap_min: int) -> DataFrame:
    """Aggregate deduplicated trips into one partial session per zone, day and time bucket.

    Each bucket spans `max_gap_min` minutes, so its trips always belong to the same session.
    """
    time_bucket = period_number("pickup_at", max_gap_min * 60)
    return trips.groupBy(
        "pickup_zone_key", expr(f"date(pickup_at) AS {DAY}"), time_bucket
    ).agg(
        expr("min(pickup_at) AS first_pickup_at"),
        expr("max(pickup_at) AS last_pickup_at"),
        expr("count(*) AS nb_trips"),
        expr("sum(total_amount) AS total_revenue"),
    )


def merge_partial_sessions(partial_sessions: DataFrame, max_gap_min: int) -> DataFrame:
    """Merge partial sessions. Input rows per zone and day are bounded regardless of trip volume."""
    zone_window = Window.partitionBy("pickup_zone_key").orderBy("first_pickup_at")
    gap = col("first_pickup_at") - lag("last_pickup_at").over(zone_window)
    return (
        partial_sessions.withColumn(
            "follows_break", gap > expr(f"INTERVAL {max_gap_min} MINUTES")
        )
        .withColumn("spell_no", count_if("follows_break").over(zone_window))
        .groupBy("pickup_zone_key", "spell_no")
        .agg(
            expr("min(first_pickup_at) AS first_pickup_at"),
            expr("max(last_pickup_at) AS last_pickup_at"),
            expr("sum(nb_trips) AS nb_trips"),
            expr("sum(total_revenue) AS total_revenue"),
            expr(f"max({DAY}) AS {DAY}"),
        )
        .drop("spell_no")
    )


def update_demand_sessions(
    warehouse: Warehouse, changed_dates: Collection[date], max_gap_min: int
) -> None:
    """Incrementally update `DEMAND_SESSIONS` from the partial sessions for `changed_dates`.

    Only date partitions in which a changed session could end are overwritten. The range of
    partial sessions read expands until it fully covers every session ending on one of those dates.
    """
    gap_interval = f"INTERVAL {max_gap_min} MINUTES"
    margin_days = 1 + max_gap_min // (24 * 60)
    affected_dates = _expand_dates(changed_dates, margin_days)
    while True:
        margin_days *= 2
        read_dates = _expand_dates(changed_dates, margin_days)
        sessions = materialize(
            merge_partial_sessions(
                warehouse.read(PARTIAL_SESSIONS, read_dates), max_gap_min
            )
        )
        session_bounds = sessions.selectExpr(
            DAY,
            f"date(first_pickup_at - {gap_interval})",
            f"date(last_pickup_at + {gap_interval})",
        )
        spans = [
            (end, _inclusive_date_range(first, last))
            for end, first, last in session_bounds.distinct().collect()
        ]
        overwrite_dates = affected_dates | {
            end for end, span in spans if span & affected_dates
        }
        if all(span <= read_dates for end, span in spans if end in overwrite_dates):
            warehouse.replace_months(
                DEMAND_SESSIONS, sessions.hint("rebalance", DAY), overwrite_dates
            )
            return


def _inclusive_date_range(start_date: date, end_date: date) -> set[date]:
    return {
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    }


def _expand_dates(dates: Collection[date], margin_days: int) -> set[date]:
    margin = timedelta(days=margin_days)
    return set().union(
        *(_inclusive_date_range(day - margin, day + margin) for day in dates)
    )
