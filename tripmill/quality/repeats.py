"""Audits for exact duplicates, reversals and near-duplicates caused by clock drift.

These cases are rare, so each audit prefilters rows by key hash and runs the exact comparison
only on the remaining candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions.wallclock import MICROS_PER_SECOND, to_micros
from tripmill.model.cleaning import (
    first_violated_rule,
    build_rejection_rules,
    valid_trips,
)
from tripmill.model.facts import DEDUP_ORDER
from tripmill.operators.combine import prefilter_matching_keys, prefilter_duplicate_keys
from tripmill.operators.dedup import first_by
from tripmill.operators.proximity import cluster_nearby
from tripmill.schemas import BUSINESS_KEY, ROUTE_KEY
from tripmill.session import cut_lineage


def duplicate_trip_audit(flagged_df: DataFrame) -> DataFrame:
    """Report valid trips with duplicate records. `nb_versions` > 1 means the records conflict."""
    key_columns = list(BUSINESS_KEY)
    version_sql = ", ".join(
        name for name in DEDUP_ORDER if name not in ("loaded_at", "source_file")
    )
    return (
        prefilter_duplicate_keys(valid_trips(flagged_df), key_columns)
        .groupBy(*key_columns)
        .agg(
            expr("count(*) AS nb_rows"),
            expr("count(DISTINCT source_file) AS nb_files"),
            expr(f"count(DISTINCT struct({version_sql})) AS nb_versions"),
            expr("min(loaded_at) AS first_loaded_at"),
            expr("max(loaded_at) AS last_loaded_at"),
            first_by("source_file", DEDUP_ORDER).alias("kept_file"),
        )
        .filter("nb_rows > 1")
    )


def reversal_matching(
    staged_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Match reversals (negative totals) to their original charges by trip and absolute amount.

    The quality rules reject a reversal but not its original charge, so `nb_facts` counts the
    reversed charges that are still included in revenue.
    """
    match_key = ["vendor_key", "pickup_at", "dropoff_at", *ROUTE_KEY, "amount"]
    billed_df = staged_df.filter("total_amount != 0").withColumn(
        "amount", F.abs("total_amount")
    )
    # Within a group, the charges' business keys can differ only in distance and fare.
    fact_count_sql = (
        "count(DISTINCT if(source_file_month IS NOT NULL AND reason IS NULL,"
        " struct(trip_distance_miles, fare_amount), NULL))"
    )
    return (
        prefilter_matching_keys(
            billed_df, billed_df.filter("total_amount < 0"), match_key
        )
        .withColumn("reason", first_violated_rule(build_rejection_rules(settings)))
        .groupBy(*match_key)
        .agg(
            expr("count_if(total_amount < 0) AS nb_reversals"),
            expr("count_if(total_amount > 0) AS nb_charges"),
            expr("greatest(nb_reversals - nb_charges, 0) AS nb_unmatched"),
            expr(f"{fact_count_sql} AS nb_facts"),
        )
        .filter("nb_reversals > 0")
    )


def net_daily_revenue(facts_df: DataFrame, reversals_df: DataFrame) -> DataFrame:
    """Compute daily published revenue net of the reversed charges from `reversal_matching`.

    Each reversal cancels at most one fact row.
    """
    cancelled_df = reversals_df.filter("nb_facts > 0").selectExpr(
        "date(pickup_at) AS pickup_date",
        "least(nb_reversals, nb_facts) AS nb_cancelled",
        "amount",
    )
    return (
        facts_df.select("pickup_date", "total_amount")
        .unionByName(cancelled_df, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(
            expr("count_if(nb_cancelled IS NULL) AS nb_trips"),
            expr("coalesce(sum(nb_cancelled), 0) AS nb_cancelled"),
            expr("coalesce(sum(total_amount), 0) AS gross_revenue"),
            expr("coalesce(sum(nb_cancelled * amount), 0) AS cancelled_revenue"),
        )
        .selectExpr("*", "gross_revenue - cancelled_revenue AS net_revenue")
    )


def near_duplicate_trips(trips_df: DataFrame, max_drift_seconds: int = 60) -> DataFrame:
    """Find clusters of likely duplicate trips whose timestamps differ due to clock drift.

    Two trips are linked if their business keys differ only in pickup and dropoff time, each by at
    most `max_drift_seconds`. Each cluster is a connected component, reported with the timestamps
    of its earliest trip. `trips_df` can hold facts or valid rows; exact duplicates count once.
    """
    match_key = [
        name for name in BUSINESS_KEY if name not in ("pickup_at", "dropoff_at")
    ]
    drift_sql = f"INTERVAL {max_drift_seconds} SECONDS"
    candidates_df = prefilter_duplicate_keys(
        trips_df,
        [*match_key, "date(pickup_at)"],
        or_any=expr(f"date(pickup_at - {drift_sql}) != date(pickup_at + {drift_sql})"),
    )
    points_df = candidates_df.select(
        *BUSINESS_KEY,
        to_micros("pickup_at").alias("x"),
        to_micros("dropoff_at").alias("y"),
    )
    cells_df = cluster_nearby(
        cut_lineage(points_df.distinct()),
        match_key,
        max_drift_seconds * MICROS_PER_SECOND,
        expr("min(struct(pickup_at, dropoff_at)) AS first_member"),
        expr("max(pickup_at) AS last_pickup_at"),
        expr("count(*) AS nb_trips"),
    )
    return (
        cells_df.groupBy(*match_key, "cluster")
        .agg(
            expr("min(first_member).pickup_at AS pickup_at"),
            expr("min(first_member).dropoff_at AS dropoff_at"),
            expr("max(last_pickup_at) AS last_pickup_at"),
            expr("sum(nb_trips) AS nb_trips"),
        )
        .filter("nb_trips > 1")
        .select(*BUSINESS_KEY, "last_pickup_at", "nb_trips")
    )
