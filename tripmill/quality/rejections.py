"""Rejection analysis: violations per rule, rule overlap and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.model.cleaning import (
    filter_trips_with_file_month,
    distance_outside,
    first_violated_rule,
    lasts_over,
    build_rejection_rules,
    trip_status,
)
from tripmill.operators.sampling import sample_per_group
from tripmill.quality.gates import with_rejection_rate_check
from tripmill.schemas import BUSINESS_KEY


def _count_rule_outcomes(staged_df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    """Pre-aggregate trips into `nb_rows` per file month and combination of rule outcomes."""
    outcome_columns = (
        expr(condition).alias(name) for name, condition in conditions.items()
    )
    return (
        filter_trips_with_file_month(staged_df)
        .groupBy("source_file_month", *outcome_columns)
        .agg(expr("count(*) AS nb_rows"))
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("nb_rows")).otherwise(0))


def count_rule_violations(
    staged_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count violations per file month, evaluating each rule independently."""
    rules = build_rejection_rules(settings)
    count_exprs = (
        expr(f"count_if({rule})").alias(name) for name, rule in rules.items()
    )
    return (
        filter_trips_with_file_month(staged_df)
        .groupBy("source_file_month")
        .agg(expr("count(*) AS nb_rows"), *count_exprs)
    )


def rule_overlap_report(
    staged_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count violations per file month and rule, and how many are masked by an earlier rule."""
    rules = build_rejection_rules(settings)
    outcomes_df = _count_rule_outcomes(staged_df, rules).select(
        "source_file_month",
        "nb_rows",
        array_position(array(*rules), True).alias("first_rule_no"),
        posexplode(array(*rules)).alias("index", "is_broken"),
    )
    rule_no = col("index") + 1
    return (
        outcomes_df.groupBy(
            "source_file_month",
            rule_no.alias("rule_no"),
            element_at(lit(list(rules)), rule_no).alias("rule_name"),
        )
        .agg(
            _count_rows_where(col("is_broken")).alias("nb_independent"),
            _count_rows_where(col("first_rule_no") == rule_no).alias("nb_first_match"),
        )
        .selectExpr("*", "nb_independent - nb_first_match AS nb_masked")
    )


def threshold_sensitivity(
    staged_df: DataFrame,
    distance_limits: Sequence[float],
    duration_limits: Sequence[float],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute monthly rejections and gate results for every pair of limits in a single pass."""
    rules = build_rejection_rules(settings)
    threshold_rules = {
        "distance_out_of_range": (
            "max_distance_miles",
            distance_limits,
            distance_outside,
        ),
        "duration_too_long": ("max_duration_min", duration_limits, lasts_over),
    }
    conditions = {
        name: rule for name, rule in rules.items() if name not in threshold_rules
    }
    for name, (_, limits, build_rule) in threshold_rules.items():
        conditions |= {
            f"{name}_{index}": build_rule(limit) for index, limit in enumerate(limits)
        }

    outcomes_df = _count_rule_outcomes(staged_df, conditions)
    for name, (limit_column, limits, _) in threshold_rules.items():
        violation_flags = array(*(f"{name}_{index}" for index in range(len(limits))))
        flags_by_limit = map_from_arrays(lit(list(limits)), violation_flags)
        outcomes_df = outcomes_df.select(
            "*", explode(flags_by_limit).alias(limit_column, name)
        )

    reason = first_violated_rule({name: f"`{name}`" for name in rules})
    counts_df = outcomes_df.groupBy(
        "source_file_month", "max_distance_miles", "max_duration_min"
    ).agg(
        expr("sum(nb_rows) AS nb_rows"),
        _count_rows_where(reason.isNotNull()).alias("nb_rejected"),
        _count_rows_where(reason == "duration_too_long").alias("nb_too_long"),
        _count_rows_where(reason == "distance_out_of_range").alias("nb_bad_distance"),
    )
    return with_rejection_rate_check(counts_df, settings.max_rejected_pct)


def quality_for_file(quality_mart_df: DataFrame, file_name: str) -> DataFrame:
    """Return the data quality mart rows for one file, ordered by status."""
    file_quality_df = quality_mart_df.filter(col("source_file") == file_name)
    return file_quality_df.select("status", "nb_rows", "pct_of_file").orderBy("status")


def stratified_audit_sample(flagged_df: DataFrame, size: int, seed: int) -> DataFrame:
    """Draw a reproducible random sample of `size` rows per file and status for manual review.

    `sample_weight` is the number of rows that each sampled row represents.
    """
    strata = ("source_file", "status")
    trips_df = flagged_df.select("source_file", trip_status(), *BUSINESS_KEY)
    return sample_per_group(trips_df, strata, size, seed).selectExpr(
        *strata,
        "sample_no",
        "group_size AS nb_stratum_rows",
        f"group_size / least(group_size, {size}) AS sample_weight",
        *BUSINESS_KEY,
    )
