"""Arithmetic on wall-clock (`timestamp_ntz`) values, independent of the session time zone.

`date_trunc`, `timestampdiff` and `unix_micros` first interpret these values in the session time
zone, which shifts timestamps in a daylight-saving gap. Subtraction and casts to `date` do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Precedes every trip, so offsets are non-negative and truncating them always rounds down.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def to_seconds_sql(timestamp: str) -> str:
    """Return SQL that converts `timestamp` to whole seconds since `_EPOCH`."""
    return f"CAST({timestamp} - {_EPOCH} AS BIGINT)"


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncating each to a whole second first."""
    return expr(f"{to_seconds_sql(end)} - {to_seconds_sql(start)}")


def period_number(timestamp: str, window_seconds: int) -> Column:
    """Return the index of the tumbling window of `window_seconds` that contains `timestamp`."""
    return expr(f"{to_seconds_sql(timestamp)} DIV {window_seconds}")


def to_micros(timestamp: str) -> Column:
    """Convert `timestamp` to microseconds since `_EPOCH`."""
    return expr(
        f"CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(19, 6)) * {MICROS_PER_SECOND} AS BIGINT)"
    )


def from_micros(micros: str) -> Column:
    """Convert microseconds since `_EPOCH` to a timestamp; the inverse of `to_micros`."""
    return expr(f"{_EPOCH} + ({micros}) * INTERVAL '0.000001' SECOND")


def hour_start(date_expr: str, hour_expr: str) -> Column:
    """Return the timestamp at the start of the given hour on the given date."""
    return expr(f"CAST({date_expr} AS TIMESTAMP_NTZ) + ({hour_expr}) * INTERVAL 1 HOUR")


def date_key(date_expr: str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def iso_weekday(date_expr: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"weekday({date_expr}) + 1")


def is_weekend(date_expr: str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return expr(f"weekday({date_expr}) >= 5")
