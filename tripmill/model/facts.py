"""Build facts from valid trips: one row per trip, with a surrogate key and derived measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hour, when

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions import wallclock
from tripmill.functions.exact import exact_sum, rounded_quotient, rounded_ratio
from tripmill.functions.keys import surrogate_key
from tripmill.model.cleaning import flag_trips, valid_trips
from tripmill.model.dimensions import CARD, VENDOR_WITH_FEES_IN_EXTRA
from tripmill.model.staging import stage_trips
from tripmill.operators.combine import build_duplicate_key_filter
from tripmill.operators.dedup import dedup_keep_first
from tripmill.schemas import BUSINESS_KEY, ENRICHED_TRIPS, FACTS, STAGED_TRIPS

# The business key, most selective column first. A valid trip falls within its file month, so adding
# the month leaves the groups unchanged and lets month filters prune a stored flagged table. They
# are not pushed down through flagging to the raw table; use `filter_raw_by_months` for that.
DEDUP_KEY = tuple(dict.fromkeys(["pickup_at", *BUSINESS_KEY, "source_file_month"]))

# Keep the earliest loaded duplicate of a trip; the remaining columns are tiebreakers.
DEDUP_ORDER = tuple(
    dict.fromkeys(
        ["loaded_at", *(name for name in STAGED_TRIPS if name not in DEDUP_KEY)]
    )
)

SURCHARGES = ("extra_amount", "mta_tax_amount", "improvement_surcharge_amount")
FEES = (
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
)

# Fact columns that can differ between duplicates of a trip, mapped to their staged source columns.
DETAIL_COLUMN_SOURCES = {name: (name,) for name in DEDUP_ORDER if name in FACTS} | {
    "tip_rate_pct": ("payment_type_key", "tip_amount"),
    "surcharges_amount": SURCHARGES + FEES,
}


def time_attributes(timestamp_col: str = "pickup_at") -> dict[str, Column]:
    """Derive the calendar columns from a pickup timestamp."""
    date_expr = f"date({timestamp_col})"
    return {
        "pickup_date": expr(date_expr),
        "pickup_date_key": wallclock.date_key(date_expr),
        "pickup_hour": hour(timestamp_col),
        "pickup_day_of_week_iso": wallclock.iso_weekday(date_expr),
        "is_weekend": wallclock.is_weekend(date_expr),
    }


def trip_speed() -> dict[str, Column]:
    """Return minutes and average mph to two decimals, both computed from the unrounded duration."""
    duration_seconds = "rint(trip_duration_min * 60)"
    return {
        "trip_duration_min": rounded_quotient(duration_seconds, "60", places=2),
        "avg_speed_mph": rounded_ratio(
            "trip_distance_miles", duration_seconds, places=2, times=3600
        ),
    }


def card_tip_rate() -> Column:
    """Return the tip as a percentage of the fare.

    Null for non-positive fares and for non-card payments, since only card tips are recorded.
    """
    is_eligible = expr(f"payment_type_key = {CARD} AND fare_amount > 0")
    return when(
        is_eligible, rounded_ratio("tip_amount", "fare_amount", places=2, times=100)
    )


def total_surcharges() -> Column:
    """Sum surcharges and fees without double counting the fees one vendor includes in extra."""
    fee_exprs = (
        f"if(vendor_key = {VENDOR_WITH_FEES_IN_EXTRA}, 0D, {fee})" for fee in FEES
    )
    return exact_sum([*SURCHARGES, *fee_exprs])


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add the surrogate key, calendar columns, speed and tip rate to deduplicated valid trips."""
    derived_columns = {
        "trip_sk": surrogate_key(BUSINESS_KEY),
        "tip_rate_pct": card_tip_rate(),
        **time_attributes(),
        **trip_speed(),
    }
    return trips.withColumns(derived_columns).selectExpr(*ENRICHED_TRIPS)


def enrich_trips(
    flagged: DataFrame, order_by: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Deduplicate the valid trips and add their derived columns."""
    return with_derived_columns(
        dedup_keep_first(valid_trips(flagged), DEDUP_KEY, order_by)
    )


def enrich_stored_trips(flagged: DataFrame) -> DataFrame:
    """Return the same rows as `enrich_trips`, for a stored table that is cheap to rescan.

    Keys are counted eagerly. Only trips with duplicates are then shuffled; the rest keep the
    monthly partitioning they were read with.
    """
    valid_df = valid_trips(flagged)
    duplicate_filter = build_duplicate_key_filter(valid_df, DEDUP_KEY)
    deduplicated_df = enrich_trips(duplicate_filter.inside(flagged)).hint(
        "rebalance", "source_file_month"
    )
    return with_derived_columns(duplicate_filter.outside(valid_df)).union(
        deduplicated_df
    )


def fct_trips(enriched: DataFrame) -> DataFrame:
    """Build the star schema's fact table from enriched trips."""
    return enriched.withColumn("surcharges_amount", total_surcharges()).selectExpr(
        *FACTS
    )


def build_facts_from_raw(
    raw: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    details: Sequence[str] = tuple(DETAIL_COLUMN_SOURCES),
) -> DataFrame:
    """Build facts from raw trips as a single lazy plan, with one shuffle and no quality gate.

    Columns in `DETAIL_COLUMN_SOURCES` are returned only if listed in `details`. Their values match
    the full table, but duplicates are ordered only by the `DEDUP_ORDER` prefix that they depend on.
    If `details` is empty, deduplication is a hash aggregation on the key and needs no sort.
    """
    source_columns = [
        source for detail in details for source in DETAIL_COLUMN_SOURCES[detail]
    ]
    prefix_length = max(
        (DEDUP_ORDER.index(source) + 1 for source in source_columns), default=0
    )
    facts = fct_trips(
        enrich_trips(
            flag_trips(stage_trips(raw), settings), DEDUP_ORDER[:prefix_length]
        )
    )
    return facts.drop(*(name for name in DETAIL_COLUMN_SOURCES if name not in details))
