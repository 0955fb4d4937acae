"""Data quality rules. Invalid trips are flagged rather than dropped, so they can be counted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions.literals import sql_string_literal
from tripmill.functions.wallclock import seconds_between, to_seconds_sql

VALID = "valid"


def trip_duration(
    pickup_col: str = "pickup_at", dropoff_col: str = "dropoff_at"
) -> Column:
    """Return the duration in unrounded minutes, from whole seconds. May be negative or null."""
    return seconds_between(pickup_col, dropoff_col) / 60


def lasts_over(max_minutes: float) -> str:
    """Return a SQL predicate for trips longer than `max_minutes`, measured in whole seconds."""
    max_seconds = f"double('{round(max_minutes * 60, 6)}')"
    # Truncating the timestamps adds at most a second, so a cheap subtraction rules out most trips.
    prefilter = f"bigint(dropoff_at - pickup_at) + 1 > {max_seconds}"
    duration_seconds = f"{to_seconds_sql('dropoff_at')} - {to_seconds_sql('pickup_at')}"
    return f"{prefilter} AND {duration_seconds} > {max_seconds}"


def distance_outside(max_miles: float) -> str:
    """Return a SQL predicate for trips whose distance is non-positive or above `max_miles`."""
    return f"trip_distance_miles <= 0 OR trip_distance_miles > double('{float(max_miles)}')"


def build_rejection_rules(settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Return the SQL predicates that reject a staged trip, keyed by name in order of precedence.

    A null predicate counts as false, so a missing distance or amount does not reject a trip.
    """
    rules = {
        "timestamp_null": "pickup_at IS NULL OR dropoff_at IS NULL",
        "duration_non_positive": "dropoff_at <= pickup_at",
        "duration_too_long": lasts_over(settings.max_trip_duration_min),
        "pickup_outside_file_month": "trunc(date(pickup_at), 'month') != source_file_month",
        "distance_out_of_range": distance_outside(settings.max_trip_distance_miles),
        "amount_non_positive": "fare_amount < 0 OR total_amount <= 0",
        "zone_null": "pickup_zone_key IS NULL OR dropoff_zone_key IS NULL",
    }
    for rule in settings.extra_rules:
        if rule.name in rules or rule.name == VALID:
            raise ValueError(f"the rule name {rule.name!r} is taken")
        rules[rule.name] = rule.condition
    return rules


def first_violated_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first violated rule, or null if there is none."""
    when_clauses = (
        f"WHEN {condition} THEN {sql_string_literal(name)}"
        for name, condition in rules.items()
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def filter_trips_with_file_month(staged: DataFrame) -> DataFrame:
    """Drop staged trips with a null file month, which no run ever processes."""
    # Catalyst inlines a derived column's expression into every filter on it. A generator prevents
    # this, so the file name is parsed once per row instead of once per reference, which halves the
    # cost of flagging.
    file_month = expr("explode(array(source_file_month))")
    return staged.withColumn("source_file_month", file_month).filter(
        "source_file_month IS NOT NULL"
    )


def flag_trips(staged: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return staged trips that have a file month, with their duration and first violated rule."""
    return filter_trips_with_file_month(staged).withColumns(
        {
            "trip_duration_min": trip_duration(),
            "rejection_reason": first_violated_rule(build_rejection_rules(settings)),
        }
    )


def valid_trips(flagged: DataFrame) -> DataFrame:
    """Return the flagged trips that pass every rule, including duplicates."""
    return flagged.filter("rejection_reason IS NULL").drop("rejection_reason")


def trip_status() -> Column:
    """Return a flagged trip's rejection reason, or `valid` if it has none."""
    return expr(f"coalesce(rejection_reason, '{VALID}') AS status")
