"""Corrections to stored facts outside the monthly run. No quality gate is applied.

Each mart is updated only for the months it already contains. Other months are added by the next
monthly run or refresh.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.model.facts import build_facts_from_raw
from tripmill.model.staging import filter_raw_by_months, source_month_sql
from tripmill.plans.fact_marts import FACT_MARTS
from tripmill.sources import tables
from tripmill.sources.warehouse import Warehouse


def collect_file_months(raw_df: DataFrame) -> list[date]:
    """Return the distinct months in the source file names of `raw_df`, oldest first."""
    months_df = (
        raw_df.select("_source_file")
        .distinct()
        .selectExpr(source_month_sql("_source_file"))
    )
    return sorted(month for (month,) in months_df.distinct().collect() if month)


def replace_facts(
    warehouse: Warehouse, facts_df: DataFrame, months: Collection[date]
) -> None:
    """Overwrite the facts for `months` from `facts_df`, clearing any month that has no rows in it."""
    warehouse.replace_months(tables.FACTS, facts_df, months)
    for mart in FACT_MARTS:
        if published_months := warehouse.stored_months(mart.summaries, months):
            mart.merge_months(warehouse, published_months)


def recompute_facts(
    warehouse: Warehouse,
    raw_df: DataFrame,
    months: Collection[date],
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Recompute the facts for `months` from `raw_df` using `settings`."""
    replace_facts(
        warehouse,
        build_facts_from_raw(filter_raw_by_months(raw_df, months), settings),
        months,
    )


def restate_after_late_files(
    warehouse: Warehouse,
    existing_df: DataFrame,
    late_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[date]:
    """Restate the facts built from `existing_df` to include the late-arriving raw rows in `late_df`.

    Duplicates of a trip share a file month, so only the months of the late files can change. Those
    months are recomputed from both inputs and returned.
    """
    if months := collect_file_months(late_df):
        recompute_facts(warehouse, existing_df.unionByName(late_df), months, settings)
    return months
