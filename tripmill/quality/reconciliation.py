"""Reconciliation of row counts, amounts and keys across pipeline layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions.exact import exact_sum, rounded_ratio
from tripmill.functions.literals import create_literal_df, sql_string_literal
from tripmill.model.cleaning import (
    first_violated_rule,
    flag_trips,
    build_rejection_rules,
    valid_trips,
)
from tripmill.model.dimensions import CODE_LOOKUPS
from tripmill.model.facts import DEDUP_KEY, DEDUP_ORDER, build_facts_from_raw
from tripmill.model.marts import DEMAND_GRAIN, status_summary
from tripmill.model.staging import stage_trips
from tripmill.operators.combine import prefilter_duplicate_keys, union_all
from tripmill.operators.dedup import dedup_keep_first
from tripmill.schemas import ROUTE_KEY
from tripmill.session import materialize


def count_layer_rows(raw_trips_df: DataFrame, raw_zones_df: DataFrame) -> DataFrame:
    """Compute `nb_rows` for each `table_name` from the raw tables, without building the marts."""
    statuses_df = status_summary(flag_trips(stage_trips(raw_trips_df)))
    demand_df = (
        build_facts_from_raw(raw_trips_df, details=()).groupBy(*DEMAND_GRAIN).count()
    )
    count_dfs = (
        raw_trips_df.selectExpr("map('raw', count(*))"),
        raw_zones_df.selectExpr("map('zones', count(*))"),
        statuses_df.selectExpr(
            "map('flagged', sum(nb_rows), 'mart_data_quality', count(*))"
        ),
        demand_df.selectExpr(
            "map('fct_trips', sum(count), 'mart_zone_hourly_demand', count(*))"
        ),
    )
    combined_df = union_all(df.toDF("counts") for df in count_dfs)
    return combined_df.selectExpr("explode(counts) AS (table_name, nb_rows)").fillna(0)


def reconcile_counts(counts_df: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Compare `nb_rows` with the expected count for each `table_name` in `expected`."""
    map_args = ", ".join(
        f"{sql_string_literal(name)}, {int(count)}L" for name, count in expected.items()
    )
    return (
        counts_df.selectExpr(
            "table_name", "nb_rows", f"map({map_args})[table_name] AS expected_rows"
        )
        .filter("expected_rows IS NOT NULL")
        .selectExpr("*", "nb_rows = expected_rows AS is_match")
    )


def reconcile_layer_counts(
    staged_df: DataFrame, facts_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each file's raw rows by outcome: no file month, rejected, duplicate or published.

    Duplicates are counted from `staged_df`, so the counts only reconcile if `facts_df` is complete.
    """
    classified_df = staged_df.withColumn(
        "reason", first_violated_rule(build_rejection_rules(settings))
    )
    raw_counts_df = classified_df.groupBy("source_file").agg(
        expr("count(*) AS nb_raw"),
        expr("count_if(source_file_month IS NULL) AS nb_no_month"),
        expr(
            "count_if(source_file_month IS NOT NULL AND reason IS NOT NULL) AS nb_rejected"
        ),
    )
    valid_df = valid_trips(flag_trips(staged_df, settings))
    candidates_df = materialize(prefilter_duplicate_keys(valid_df, DEDUP_KEY))
    duplicate_counts_df = (
        candidates_df.selectExpr("source_file", "1 AS change")
        .union(
            dedup_keep_first(candidates_df, DEDUP_KEY, DEDUP_ORDER).selectExpr(
                "source_file", "-1"
            )
        )
        .groupBy("source_file")
        .agg(expr("sum(change) AS nb_duplicates"))
    )
    fact_totals_df = facts_df.groupBy("source_file").agg(
        expr("count(*) AS nb_facts"), expr("sum(total_amount) AS fact_revenue")
    )
    return (
        raw_counts_df.join(duplicate_counts_df, "source_file", "left")
        .join(fact_totals_df, "source_file", "left")
        .fillna(0, ["nb_duplicates", "nb_facts"])
    )


def reconcile_surcharges(facts_df: DataFrame) -> DataFrame:
    """Compare billed totals with the sum of their line items, in cents, per month and vendor.

    A difference that overflows BIGINT still counts as over or under, but makes both sums null.
    """
    item_columns = ("fare_amount", "tip_amount", "tolls_amount", "surcharges_amount")

    def sum_cents_sql(cents_sql: str) -> str:
        cast_sql = f"try_cast({cents_sql} AS BIGINT)"
        return f"CASE count(gap) WHEN 0 THEN 0 WHEN count({cast_sql}) THEN try_sum({cast_sql}) END"

    return (
        facts_df.withColumn(
            "gap", exact_sum(["total_amount", *(f"-{name}" for name in item_columns)])
        )
        .withColumn("gap", rounded_ratio("gap", "0.01D", places=0))
        .groupBy("source_file_month", "vendor_key")
        .agg(
            expr("count(*) AS nb_trips"),
            expr("count_if(gap = 0) AS nb_balanced"),
            expr("count_if(gap > 0) AS nb_over"),
            expr("count_if(gap < 0) AS nb_under"),
            expr("count_if(gap IS NULL) AS nb_incomplete"),
            expr(f"{sum_cents_sql('gap')} AS net_gap_cents"),
            expr(f"{sum_cents_sql('abs(gap)')} AS abs_gap_cents"),
        )
    )


def orphan_key_report(
    facts_df: DataFrame, zones_df: DataFrame, dates_df: DataFrame
) -> DataFrame:
    """Report fact foreign keys, including nulls, that have no match in their dimension."""
    key_schema = {"column_name": "string", "key_value": "bigint"}
    codes = [
        (lookup.key_column, code) for lookup in CODE_LOOKUPS for code in lookup.labels
    ]
    dim_keys_df = create_literal_df(facts_df.sparkSession, codes, key_schema).union(
        dates_df.selectExpr("'pickup_date_key'", "date_key")
    )
    for column in ROUTE_KEY:
        dim_keys_df = dim_keys_df.union(zones_df.selectExpr(f"'{column}'", "zone_key"))

    foreign_keys = [
        *ROUTE_KEY,
        *(lookup.key_column for lookup in CODE_LOOKUPS),
        "pickup_date_key",
    ]
    fact_keys_df = (
        facts_df.unpivot(["total_amount", "pickup_at"], foreign_keys, *key_schema)
        .groupBy(*key_schema)
        .agg(
            expr("count(*) AS nb_trips"),
            expr("sum(total_amount) AS total_revenue"),
            expr("min(pickup_at) AS first_pickup_at"),
            expr("max(pickup_at) AS last_pickup_at"),
        )
    )
    return fact_keys_df.join(dim_keys_df, list(key_schema), "left_anti")
