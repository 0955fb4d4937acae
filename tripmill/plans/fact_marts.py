"""Incremental mart refresh, at a cost that does not grow with the marts' history."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tripmill.model import marts
from tripmill.session import run_concurrently
from tripmill.sources import tables
from tripmill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A stored mart, assembled from its dimensions and one stored summary per month of `source`."""

    table: tables.Table
    source: tables.Table
    summaries: tables.Table
    dimensions: tuple[tables.Table, ...]
    summarise: Callable[[DataFrame], DataFrame]
    assemble: Callable[..., DataFrame]

    def stale_months(self, warehouse: Warehouse) -> set[date]:
        """Return the months whose summary is missing, older than its source data, or orphaned."""

        def is_current(month: date) -> bool:
            source_mtimes, summary_mtimes = (
                [file.modified for file in warehouse.files(table, month)]
                for table in (self.source, self.summaries)
            )
            return (
                max(source_mtimes) < min(summary_mtimes)
                if source_mtimes and summary_mtimes
                else source_mtimes == summary_mtimes
            )

        months = {
            *warehouse.stored_dates(self.source),
            *warehouse.stored_dates(self.summaries),
        }
        return {month for month in months if not is_current(month)}

    def summarise_months(self, warehouse: Warehouse, months: Collection[date]) -> None:
        """Recompute and overwrite the summaries for `months` from the source table."""
        summary_df = self.summarise(warehouse.read(self.source, months))
        warehouse.replace_months(self.summaries, summary_df, months)

    def merge_months(self, warehouse: Warehouse, months: Collection[date]) -> None:
        """Replace the summaries for `months`, then rebuild the mart."""
        self.summarise_months(warehouse, months)
        self.rebuild(warehouse)

    def withdraw_month(self, warehouse: Warehouse, month: date) -> None:
        """Remove a month from the mart. Its source rows are kept, so a refresh restores it."""
        warehouse.clear_partition(self.summaries, month)
        self.rebuild(warehouse)

    def rebuild(self, warehouse: Warehouse) -> None:
        """Rebuild the whole mart from all of its monthly summaries."""
        input_dfs = map(warehouse.read, (self.summaries, *self.dimensions))
        warehouse.rebuild_table(self.table, self.assemble(*input_dfs))


REVENUE_MART = Mart(
    tables.DAILY_REVENUE,
    tables.FACTS,
    tables.REVENUE_SUMMARY,
    (tables.DIM_DATE,),
    marts.revenue_summary,
    marts.assemble_daily_revenue,
)
DEMAND_MART = Mart(
    tables.ZONE_HOURLY_DEMAND,
    tables.FACTS,
    tables.DEMAND_SUMMARY,
    (tables.DIM_ZONE,),
    marts.demand_summary,
    marts.assemble_zone_hourly_demand,
)
QUALITY_MART = Mart(
    tables.DATA_QUALITY,
    tables.FLAGGED,
    tables.STATUS_SUMMARY,
    (),
    marts.status_summary,
    marts.assemble_data_quality,
)
FACT_MARTS = (REVENUE_MART, DEMAND_MART)


def refresh_marts(warehouse: Warehouse) -> None:
    """Rebuild all three marts, reading source data only for the months that changed."""
    merge_tasks = (
        partial(mart.merge_months, warehouse, mart.stale_months(warehouse))
        for mart in (*FACT_MARTS, QUALITY_MART)
    )
    run_concurrently(warehouse.spark, *merge_tasks)
