"""Roll back incorrectly loaded source files from every layer, without running quality gates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.model.facts import enrich_trips, fct_trips
from tripmill.operators.combine import prefilter_matching_keys
from tripmill.plans.fact_marts import refresh_marts
from tripmill.schemas import BUSINESS_KEY
from tripmill.session import materialize
from tripmill.sources import loader, tables
from tripmill.sources.warehouse import Warehouse


def withdraw_files(warehouse: Warehouse, file_names: Collection[str]) -> DataFrame:
    """Delete the files' rows and return the facts that were `deleted` or `replaced` by a duplicate.

    In each layer, only month partitions that still contain rows from these files are rewritten.
    Unknown file names are therefore a no-op, and an interrupted withdrawal can safely be rerun.
    """
    is_withdrawn = col("source_file").isin(list(file_names)).eqNullSafe(True)
    withdrawn_facts = materialize(warehouse.read(tables.FACTS).filter(is_withdrawn))
    loader.delete_file_rows(warehouse, *file_names)

    for table in (tables.FLAGGED, tables.ENRICHED, tables.FACTS):
        withdrawn_trips = warehouse.read(table).filter(is_withdrawn)
        if affected_months := _collect_months(withdrawn_trips):
            output_rows = warehouse.read(table, affected_months).filter(~is_withdrawn)
            if table != tables.FLAGGED:
                replacements = _find_replacement_trips(
                    warehouse.read(tables.FLAGGED, affected_months), withdrawn_trips
                )
                output_rows = output_rows.unionByName(
                    fct_trips(replacements) if table == tables.FACTS else replacements
                )
            warehouse.rewrite_partitions(table, output_rows)
            # Partitions with no remaining rows were not overwritten above, so clear them explicitly.
            for month in _collect_months(
                warehouse.read(table, affected_months).filter(is_withdrawn)
            ):
                warehouse.clear_partition(table, month)
    refresh_marts(warehouse)

    def build_audit_exprs(suffix: str) -> list[str]:
        aliases = {
            "source_file": "file",
            "payment_type_key": "payment",
            "tip_amount": "tip",
        }
        return [f"{column} AS {alias}_{suffix}" for column, alias in aliases.items()]

    facts = warehouse.read(tables.FACTS, _collect_months(withdrawn_facts))
    replacement_facts = prefilter_matching_keys(
        facts, withdrawn_facts, ["trip_sk"]
    ).selectExpr("trip_sk", "'replaced' AS outcome", *build_audit_exprs("after"))
    return withdrawn_facts.join(replacement_facts, "trip_sk", "left").selectExpr(
        *BUSINESS_KEY,
        "coalesce(outcome, 'deleted') AS change_type",
        *build_audit_exprs("before"),
        *replacement_facts.columns[2:],
    )


def _collect_months(df: DataFrame) -> list[date]:
    return [month for (month,) in df.select(tables.MONTH).distinct().collect()]


def _find_replacement_trips(
    flagged: DataFrame, withdrawn_trips: DataFrame
) -> DataFrame:
    """Return the enriched duplicate that now takes precedence for each withdrawn trip, if any."""
    candidates = enrich_trips(
        prefilter_matching_keys(flagged, withdrawn_trips, ["pickup_at", "dropoff_at"])
    )
    return candidates.join(withdrawn_trips.select("trip_sk"), "trip_sk", "left_semi")
