"""Build the five dimension tables and join their attributes to facts or fact aggregates."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    dayname,
    dayofmonth,
    expr,
    month,
    monthname,
    quarter,
    year,
)

from tripmill.functions import wallclock
from tripmill.functions.literals import create_literal_df


@dataclass(frozen=True)
class CodeLookup:
    """A static lookup from the codes reported by taxi meters to their labels."""

    name: str
    label_column: str
    labels: dict[int, str]

    @property
    def key_column(self) -> str:
        return f"{self.name}_key"

    @property
    def schema(self) -> dict[str, str]:
        return {self.key_column: "bigint", self.label_column: "string"}

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the lookup as a dimension table."""
        return create_literal_df(spark, self.labels.items(), self.schema)


# Codes defined by the trip record format, with their published labels.
PAYMENT_TYPES = CodeLookup(
    "payment_type",
    "payment_type_label",
    {
        0: "Flex Fare trip",
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
)
RATE_CODES = CodeLookup(
    "rate_code",
    "rate_code_label",
    {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau or Westchester",
        5: "Negotiated fare",
        6: "Group ride",
        99: "Null or unknown",
    },
)
VENDORS = CodeLookup(
    "vendor",
    "vendor_name",
    {
        1: "Creative Mobile Technologies, LLC",
        2: "Curb Mobility, LLC",
        6: "Myle Technologies Inc",
        7: "Helix",
    },
)
CODE_LOOKUPS = (PAYMENT_TYPES, RATE_CODES, VENDORS)

# Codes and zones that need special handling.
FLEX_FARE, CARD, CASH = 0, 1, 2
STANDARD_RATE = 1
VENDOR_WITH_FEES_IN_EXTRA = 1
UNKNOWN_ZONES = (264, 265)
AIRPORT_BOROUGH = "EWR"


def build_code_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the payment type, rate code and vendor dimensions, keyed by name.

    Each has a single partition so that it is written as one file.
    """
    return {lookup.name: lookup.table(spark).coalesce(1) for lookup in CODE_LOOKUPS}


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the date dimension, one row per day from `start` (inclusive) to `end` (exclusive)."""
    offsets = spark.range(0, max((end - start).days, 0), numPartitions=1)
    dates = offsets.selectExpr(f"date_add(DATE '{start}', int(id)) AS full_date")
    return dates.select(
        wallclock.date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        month("full_date").alias("month"),
        monthname("full_date").alias("month_name"),
        dayofmonth("full_date").alias("day_of_month"),
        wallclock.iso_weekday("full_date").alias("day_of_week_iso"),
        dayname("full_date").alias("day_name"),
        wallclock.is_weekend("full_date").alias("is_weekend"),
    )


def dim_zone(staged_zones: DataFrame) -> DataFrame:
    """Build the zone dimension. `is_airport` can be null if the zone name or borough is null."""
    return staged_zones.drop("source_file", "loaded_at").withColumns(
        {
            "is_airport": expr(
                f"zone_name RLIKE '(?i)airport' OR borough = '{AIRPORT_BOROUGH}'"
            ),
            "is_unknown_zone": col("zone_key").isin(*UNKNOWN_ZONES),
        }
    )


def join_code_labels(df: DataFrame, *lookups: CodeLookup) -> DataFrame:
    """Add the label column of each lookup. Null and unmatched codes get a null label."""
    for lookup in lookups:
        # A lookup has only a few literal rows, so it is always small enough to broadcast.
        df = df.join(
            broadcast(lookup.table(df.sparkSession)), lookup.key_column, "left"
        )
    return df


def join_zone(
    df: DataFrame, zones: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Left join zone `attributes`, given as `alias="zone_column"`, on the `key` column.

    Unmatched zones get nulls. If `df` has one row per trip, pass `broadcast_if_small(zones)`.
    """
    select_exprs = (f"{column} AS {alias}" for alias, column in attributes.items())
    return df.join(zones.selectExpr(f"zone_key AS {key}", *select_exprs), key, "left")


def join_calendar(
    df: DataFrame, dates: DataFrame, *attributes: str, how: str = "inner"
) -> DataFrame:
    """Join date `attributes` on `pickup_date_key`. By default, unmatched rows are dropped."""
    calendar = dates.selectExpr("date_key AS pickup_date_key", *attributes)
    return df.join(calendar, "pickup_date_key", how)
