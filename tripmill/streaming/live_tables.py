"""Streaming jobs over deduplicated trips: facts, daily revenue, hourly demand and demand sessions.

Each batch is first upserted into the stream's journal. The target table is then synced with the
journal for that batch's trips or days only, so retrying a batch after a failure is safe.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from tripmill.config import DEFAULT_SETTINGS, Settings
from tripmill.functions.literals import isin_dates
from tripmill.model.cleaning import flag_trips
from tripmill.model.dimensions import dim_date, join_zone
from tripmill.model.facts import DEDUP_ORDER, fct_trips, with_derived_columns
from tripmill.model.marts import mart_daily_revenue
from tripmill.model.staging import filter_raw_by_months, stage_trips, stage_zones
from tripmill.months import as_month
from tripmill.operators.combine import build_shared_key_filter, union_all
from tripmill.operators.dedup import dedup_keep_first
from tripmill.schemas import BUSINESS_KEY, FLAGGED_TRIPS
from tripmill.session import materialize, scratch_space
from tripmill.sources import tables
from tripmill.sources.tables import MONTH, Table
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming.arrivals import start
from tripmill.streaming.journal import DAY, JournalBatch, Journal
from tripmill.streaming.spells import (
    DEMAND_SESSIONS,
    PARTIAL_SESSIONS,
    update_demand_sessions,
    spell_pieces,
)

LIVE_DAILY_REVENUE = replace(
    tables.DAILY_REVENUE, name="live_daily_revenue", partition_column="full_date"
)
LIVE_ZONE_DEMAND = Table(
    "marts",
    "live_zone_demand",
    "Pickups and revenue per zone and clock hour",
    {
        "pickup_zone_key": "bigint",
        "window_start": "timestamp_ntz",
        "zone_name": "string",
        "borough": "string",
        "nb_trips": "bigint",
        "total_revenue": "double",
        DAY: "date",
    },
    DAY,
)
FACT_JOURNAL = Journal(tables.FACTS.name, FLAGGED_TRIPS)


def upsert_facts(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming trips into the fact table, without the monthly run's quality gates.

    New trips are inserted, and existing ones are replaced if the incoming record takes precedence.
    Facts published by a monthly run are retained and treated as existing trips.
    """
    return _start_journal_stream(
        FACT_JOURNAL,
        partial(_upsert_facts, warehouse),
        raw,
        warehouse,
        settings,
        interval,
    )


def track_daily_revenue(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_DAILY_REVENUE` as the daily revenue mart over all rows received so far."""
    journal = Journal(LIVE_DAILY_REVENUE.name, FLAGGED_TRIPS)
    dates_df = dim_date(warehouse.spark, settings.calendar_start, settings.calendar_end)

    def update_table(arrival: JournalBatch) -> None:
        facts_df = fct_trips(
            with_derived_columns(warehouse.read(journal.table, arrival.days))
        )
        _replace_daily_partitions(
            warehouse, LIVE_DAILY_REVENUE, mart_daily_revenue(facts_df, dates_df)
        )

    in_calendar_df = filter_raw_by_months(raw, settings.calendar_months)
    return _start_journal_stream(
        journal, update_table, in_calendar_df, warehouse, settings, interval
    )


def track_zone_demand(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `LIVE_ZONE_DEMAND`, including the current, incomplete hour.

    Zone names are looked up in the warehouse's raw zones each time a day is recomputed.
    """
    journal = Journal(LIVE_ZONE_DEMAND.name, BUSINESS_KEY)

    def update_table(arrival: JournalBatch) -> None:
        window_start = window("pickup_at", "1 hour").start.alias("window_start")
        counts_df = (
            warehouse.read(journal.table, arrival.days)
            .groupBy("pickup_zone_key", DAY, window_start)
            .agg(
                expr("count(*) AS nb_trips"), expr("sum(total_amount) AS total_revenue")
            )
        )
        zones_df = stage_zones(warehouse.reopened().read(tables.RAW_ZONES))
        demand_df = join_zone(
            counts_df,
            zones_df,
            "pickup_zone_key",
            zone_name="zone_name",
            borough="borough",
        )
        _replace_daily_partitions(warehouse, LIVE_ZONE_DEMAND, demand_df)

    return _start_journal_stream(
        journal, update_table, raw, warehouse, settings, interval
    )


def track_busy_spells(
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    max_gap_min: int = 15,
) -> StreamingQuery:
    """Maintain `DEMAND_SESSIONS`: runs of pickups in a zone at most `max_gap_min` minutes apart.

    Open sessions are stored too, and a late-arriving trip can merge two sessions into one.
    """
    journal = Journal(DEMAND_SESSIONS.name, BUSINESS_KEY)

    def update_table(arrival: JournalBatch) -> None:
        trips_df = warehouse.read(journal.table, arrival.days)
        _replace_daily_partitions(
            warehouse, PARTIAL_SESSIONS, spell_pieces(trips_df, max_gap_min)
        )
        update_demand_sessions(warehouse, arrival.days, max_gap_min)

    return _start_journal_stream(
        journal, update_table, raw, warehouse, settings, interval
    )


def _start_journal_stream(
    journal: Journal,
    update_table: Callable[[JournalBatch], None],
    raw: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_space():
            arrival = journal.take_in(warehouse, batch_df)
            if arrival.days:
                update_table(arrival)

    writer = flag_trips(stage_trips(raw), settings).writeStream.foreachBatch(
        process_batch
    )
    return start(writer, warehouse, journal.name, interval)


def _replace_daily_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> None:
    warehouse.replace_partitions(table, df.hint("rebalance", table.partition_column))


def _upsert_facts(warehouse: Warehouse, arrival: JournalBatch) -> None:
    """Append new trips, rewriting only the month partitions in which a fact is superseded."""
    months = set(map(as_month, arrival.days))

    def read_affected_days(table: Table) -> DataFrame:
        return warehouse.read(table, months).filter(isin_dates(DAY, arrival.days))

    # Only trips that are already stored take part in the joins; all others skip the shuffle.
    existing_key_dfs = (
        read_affected_days(table).select(*BUSINESS_KEY)
        for table in (tables.ENRICHED, tables.FACTS)
    )
    match_filter = build_shared_key_filter(
        arrival.trips,
        arrival.keys.inside(union_all(existing_key_dfs)),
        list(BUSINESS_KEY),
    )
    candidates_df = with_derived_columns(match_filter.inside(arrival.trips))
    new_facts_df = fct_trips(with_derived_columns(match_filter.outside(arrival.trips)))

    def read_matching_rows(table: Table) -> DataFrame:
        return match_filter.inside(read_affected_days(table))

    if warehouse.stored_months(tables.ENRICHED, months):
        published_df = read_matching_rows(tables.ENRICHED).join(
            candidates_df, "trip_sk", "left_semi"
        )
        candidates_df = dedup_keep_first(
            candidates_df.unionByName(published_df), ["trip_sk"], DEDUP_ORDER
        )
    fact_struct = f"struct({', '.join(tables.FACTS.schema)})"
    # For a stored fact with no journal or enriched row, precedence is decided by load time.
    stored_is_older = (
        "coalesce(stored.loaded_at < loaded_at, stored.loaded_at IS NOT NULL)"
    )
    matched_df = read_matching_rows(tables.FACTS).selectExpr(
        "trip_sk", f"{fact_struct} AS stored"
    )
    changes_df = materialize(
        fct_trips(candidates_df)
        .join(matched_df, "trip_sk", "left")
        .filter(f"stored IS NULL OR NOT (stored = {fact_struct} OR {stored_is_older})")
        .selectExpr(*tables.FACTS.schema, "stored IS NOT NULL AS replaces")
    )

    updated_keys_df = materialize(
        changes_df.filter("replaces").select("trip_sk", MONTH)
    )
    months_to_rewrite = [
        month for (month,) in updated_keys_df.select(MONTH).distinct().collect()
    ]
    changes_df = changes_df.drop("replaces")
    needs_rewrite = isin_dates(MONTH, months_to_rewrite)
    inserts_df = changes_df.filter(~needs_rewrite).hint("rebalance", MONTH)
    warehouse.append(
        tables.FACTS, new_facts_df.filter(~needs_rewrite).unionByName(inserts_df)
    )
    if months_to_rewrite:
        facts_df = warehouse.read(tables.FACTS, months_to_rewrite)
        unchanged_df = match_filter.inside(facts_df).join(
            updated_keys_df, "trip_sk", "left_anti"
        )
        merged_df = unchanged_df.unionByName(changes_df.filter(needs_rewrite)).hint(
            "rebalance", MONTH
        )
        output_df = union_all(
            [
                match_filter.outside(facts_df),
                new_facts_df.filter(needs_rewrite),
                merged_df,
            ]
        )
        warehouse.rewrite_partitions(tables.FACTS, output_df)
