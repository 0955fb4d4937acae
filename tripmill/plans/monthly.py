"""Monthly pipeline: load, validate, clean and publish trip data.

    load -> [month loaded check] -> flag -> [rejection rate, day coverage checks] -> enrich
         -> dimensions and facts -> [unique key, custom checks] -> marts

A month that fails a quality gate skips all downstream steps, and the gate is not retried. Every
step overwrites its previous output, so a month can safely be rerun after an interruption, a
failure or late-arriving files.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions.literals import isin_dates, create_literal_df
from tripmill.model import dimensions, marts, staging
from tripmill.model.cleaning import flag_trips
from tripmill.model.facts import enrich_stored_trips, fct_trips
from tripmill.months import as_month, format_month, month_range
from tripmill.operators.combine import union_all
from tripmill.plans.fact_marts import FACT_MARTS, QUALITY_MART, Mart, refresh_marts
from tripmill.quality import gates
from tripmill.session import cut_lineage, run_concurrently
from tripmill.sources import tables
from tripmill.sources.files import Inbox
from tripmill.sources.loader import load_month
from tripmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"
OUTCOME_BY_FAILED_GATE = {
    "check_month_loaded": "month_missing",
    "check_rejection_rate": "too_many_rejects",
    "check_day_coverage": "thin_days",
    "check_unique_key": "duplicate_keys",
    "check_share_gates": "custom_gate_failed",
}
TRIP_TABLES = (tables.RAW_TRIPS, tables.FLAGGED, tables.ENRICHED, tables.FACTS)


@dataclass(frozen=True)
class MonthResult:
    """Outcome of processing a month, including the failed gate and its metrics, if any."""

    month: date
    failed_gate: str | None = None
    figures: Mapping[str, object] = field(default_factory=dict)

    @property
    def published(self) -> bool:
        return self.failed_gate is None

    @property
    def outcome(self) -> str:
        return PUBLISHED if self.published else OUTCOME_BY_FAILED_GATE[self.failed_gate]


class MonthlyRun:
    """Process a batch of loaded months through all layers. Call `clean`, then `publish`.

    Each step runs as one Spark job for all months that have not failed a gate. The resulting
    tables are the same as if the months had been processed sequentially, oldest first.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        months: Iterable[str | date],
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.months = sorted({as_month(month) for month in months})
        self._failures: dict[date, MonthResult] = {}
        self._flagged_months: list[date] = []
        self._fact_months: list[date] = []
        self._earlier_statuses: DataFrame | None = None
        self._is_cleaned = False

    @property
    def passing(self) -> list[date]:
        """The months that have not failed any gate so far."""
        return [month for month in self.months if month not in self._failures]

    def clean(self) -> "MonthlyRun":
        """Write the flagged and enriched tables for the months that pass their upstream gates."""
        warehouse = self.warehouse
        raw = warehouse.read(tables.RAW_TRIPS)
        if self.passing:
            self._apply_gate(
                "check_month_loaded", gates.check_month_loaded(raw, self.months)
            )
        if self.passing:
            run_concurrently(
                warehouse.spark,
                partial(self._flag, raw),
                partial(_rebuild_staging, warehouse),
            )
            flagged = warehouse.read(tables.FLAGGED)
            check_results = gates.check_rejection_rate(
                flagged, self.passing, self.settings.max_rejected_pct
            )
            self._apply_gate("check_rejection_rate", check_results)
        if self.passing and (min_share := self.settings.min_day_share) is not None:
            check_results = gates.check_day_coverage(
                warehouse.read(tables.FLAGGED), self.passing, min_share
            )
            self._apply_gate("check_day_coverage", check_results)
        if self.passing:
            enriched = enrich_stored_trips(warehouse.read(tables.FLAGGED, self.passing))
            warehouse.replace_months(tables.ENRICHED, enriched, self.passing)
        self._is_cleaned = True
        return self

    def publish(self) -> list[MonthResult]:
        """Write dimensions and facts, then marts if the facts pass. Return one result per month."""
        if not self._is_cleaned:
            raise RuntimeError("a run has to clean its months before it publishes them")
        if self.passing:
            rebuild_dimensions = partial(
                _rebuild_dimensions, self.warehouse, self.settings
            )
            run_concurrently(
                self.warehouse.spark, self._store_facts, rebuild_dimensions
            )
            self._check_facts()
        if self.passing:
            self._rebuild_marts()
        return [self._failures.get(month, MonthResult(month)) for month in self.months]

    def _apply_gate(self, gate_name: str, check_results: DataFrame) -> None:
        for failed_check in (
            check_results.filter("passed IS NOT TRUE").drop("passed").collect()
        ):
            metrics = failed_check.asDict()
            month = metrics.pop("run_month")
            log.warning("%s stopped at %s: %s", format_month(month), gate_name, metrics)
            self._failures.setdefault(month, MonthResult(month, gate_name, metrics))

    def _flag(self, raw: DataFrame) -> None:
        warehouse, months = self.warehouse, self.passing
        if previously_flagged_months := warehouse.stored_months(
            tables.STATUS_SUMMARY, months[1:]
        ):
            previous_statuses = warehouse.read(
                tables.STATUS_SUMMARY, previously_flagged_months
            )
            self._earlier_statuses = cut_lineage(previous_statuses)
        self._flagged_months = months
        flagged = flag_trips(
            staging.stage_trips(staging.filter_raw_by_months(raw, months)),
            self.settings,
        )
        warehouse.replace_months(tables.FLAGGED, flagged, months)
        QUALITY_MART.summarise_months(
            warehouse, {*months, *QUALITY_MART.stale_months(warehouse)}
        )

    def _store_facts(self) -> None:
        self._fact_months = self.passing
        facts = fct_trips(self.warehouse.read(tables.ENRICHED, self.passing))
        self.warehouse.replace_months(tables.FACTS, facts, self.passing)

    def _check_facts(self) -> None:
        read = self.warehouse.read
        check_results = gates.check_unique_key(read(tables.FACTS), self.passing)
        self._apply_gate("check_unique_key", check_results)
        if self.passing and self.settings.extra_gates:
            trips = read(tables.ENRICHED, self.passing)
            zones = read(tables.DIM_ZONE)
            check_results = gates.check_share_gates(
                trips, zones, self.settings.extra_gates
            )
            check_results = check_results.withColumnRenamed(
                tables.MONTH, "run_month"
            ).drop("month_passed")
            self._apply_gate("check_share_gates", check_results)

    def _rebuild_marts(self) -> None:
        for month in sorted(set(self.passing) - set(self.settings.calendar_months)):
            log.warning(
                "%s lies outside the calendar and its daily mart", format_month(month)
            )
        merge_tasks = (partial(self._rebuild_fact_mart, mart) for mart in FACT_MARTS)
        run_concurrently(self.warehouse.spark, *merge_tasks, self._rebuild_quality_mart)

    def _rebuild_fact_mart(self, mart: Mart) -> None:
        """Refresh `mart` from all facts, except months this run wrote after its last passing one."""
        trailing_failed_months = {
            month for month in self._fact_months if month > self.passing[-1]
        }
        stale_months = mart.stale_months(self.warehouse) - trailing_failed_months
        mart.merge_months(self.warehouse, {*self.passing, *stale_months})

    def _rebuild_quality_mart(self) -> None:
        # In a sequential run, trailing failed months would only be flagged after the last
        # rebuild of this mart. Use their pre-run statuses to produce the same result.
        trailing_failed_months = [
            month for month in self._flagged_months if month > self.passing[-1]
        ]
        is_trailing_failure = isin_dates(tables.MONTH, trailing_failed_months)
        statuses = self.warehouse.read(tables.STATUS_SUMMARY).filter(
            ~is_trailing_failure
        )
        if self._earlier_statuses is not None:
            statuses = statuses.union(
                self._earlier_statuses.filter(is_trailing_failure)
            )
        self.warehouse.rebuild_table(
            tables.DATA_QUALITY, marts.assemble_data_quality(statuses)
        )


def _rebuild_staging(warehouse: Warehouse) -> None:
    warehouse.create_staging_view(
        "stg_trips", tables.RAW_TRIPS, staging.staged_trip_select_exprs()
    )
    warehouse.create_staging_view(
        "stg_zones", tables.RAW_ZONES, staging.STAGED_ZONE_COLUMNS
    )
    code_dimensions = dimensions.build_code_dimensions(warehouse.spark)
    warehouse.rebuild_tables(
        {tables.CODE_TABLES[name]: df for name, df in code_dimensions.items()}
    )


def _rebuild_dimensions(warehouse: Warehouse, settings: Settings) -> None:
    dates = dimensions.dim_date(
        warehouse.spark, settings.calendar_start, settings.calendar_end
    )
    zones = dimensions.dim_zone(staging.stage_zones(warehouse.read(tables.RAW_ZONES)))
    code_dimensions = {
        tables.CODE_DIMENSIONS[name]: warehouse.read(table)
        for name, table in tables.CODE_TABLES.items()
    }
    warehouse.rebuild_tables(
        {tables.DIM_DATE: dates, tables.DIM_ZONE: zones, **code_dimensions}
    )


def rebuild_without_gates(
    warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Fully refresh every layer from the raw trips, e.g. after importing trusted historical data."""
    _rebuild_staging(warehouse)
    _rebuild_dimensions(warehouse, settings)
    staged = staging.stage_trips(warehouse.read(tables.RAW_TRIPS))
    # Each layer is read by file or month, which already matches the next layer's partitioning.
    # Only an archive can mix months and need repartitioning.
    has_archive = warehouse.archive(tables.RAW_TRIPS) is not None
    warehouse.rebuild_table(
        tables.FLAGGED, flag_trips(staged, settings), gather=has_archive
    )
    enriched = enrich_stored_trips(warehouse.read(tables.FLAGGED))
    warehouse.rebuild_table(tables.ENRICHED, enriched, gather=False)
    warehouse.rebuild_table(
        tables.FACTS, fct_trips(warehouse.read(tables.ENRICHED)), gather=False
    )
    refresh_marts(warehouse)


def process_month(
    warehouse: Warehouse, month: str | date, settings: Settings = DEFAULT_SETTINGS
) -> MonthResult:
    """Validate, clean and publish a month that is already in the raw table."""
    (result,) = MonthlyRun(warehouse, [month], settings).clean().publish()
    return result


def run_month(
    warehouse: Warehouse,
    inbox: Inbox,
    month: str | date,
    settings: Settings = DEFAULT_SETTINGS,
) -> MonthResult:
    """Run one month end to end: create missing tables, load its file idempotently and process it."""
    warehouse.ensure_tables()
    load_month(warehouse, inbox, month)
    return process_month(warehouse, month, settings)


def backfill_months(
    warehouse: Warehouse,
    first: str | date,
    last: str | date,
    settings: Settings = DEFAULT_SETTINGS,
    months_per_pass: int = 12,
) -> list[MonthResult]:
    """Process the loaded months from `first` through `last`; a failed month does not block others.

    Each task writes one file per month it contains, so `months_per_pass` limits both the number
    of output files and the work lost if the run is interrupted.
    """
    months = month_range(first, last)
    results = []
    for start in range(0, len(months), months_per_pass):
        run = MonthlyRun(warehouse, months[start : start + months_per_pass], settings)
        results += run.clean().publish()
    return results


def compute_table_totals(
    warehouse: Warehouse, selected_tables: Iterable[tables.Table]
) -> DataFrame:
    """Return each table's row count and the sum of its total or revenue column, if it has one."""

    def compute_totals(table: tables.Table) -> DataFrame:
        name = "raw" if table == tables.RAW_TRIPS else table.name
        revenue_expr = next(
            (c for c in ("total_amount", "total_revenue") if c in table.schema), "NULL"
        )
        return warehouse.read(table).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS nb_rows",
            f"sum(double({revenue_expr})) AS revenue",
        )

    return union_all(map(compute_totals, selected_tables))


def replay_month(
    warehouse: Warehouse, month: str | date, settings: Settings = DEFAULT_SETTINGS
) -> tuple[MonthResult, DataFrame]:
    """Reprocess a month; return its result and per-table row counts and revenue before and after."""
    compared_tables = TRIP_TABLES + tables.MARTS
    before = {
        row.table_name: row
        for row in compute_table_totals(warehouse, compared_tables).collect()
    }
    result = process_month(warehouse, month, settings)
    comparison = [
        (name, before[name].nb_rows, nb_rows, before[name].revenue, revenue)
        for name, nb_rows, revenue in compute_table_totals(
            warehouse, compared_tables
        ).collect()
    ]
    schema = {
        "table_name": "string",
        "rows_before": "bigint",
        "rows_after": "bigint",
        "revenue_before": "double",
        "revenue_after": "double",
    }
    return result, create_literal_df(warehouse.spark, comparison, schema)
