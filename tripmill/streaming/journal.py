"""Table-backed deduplication state for a stream: one row per trip, partitioned by pickup date.

A batch is compared only with stored rows that match its keys and dates, so the shuffle scales with
the batch rather than the table. Its rows are rebalanced by date once; after that only duplicate
trips are shuffled. New trips are appended. A partition is rewritten only to replace a superseded
row or to compact small files.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, bool_or, expr

from tripmill.functions.literals import isin_dates
from tripmill.model.facts import DEDUP_ORDER
from tripmill.operators.combine import (
    KeyBloomFilter,
    build_key_filter,
    build_duplicate_key_filter,
)
from tripmill.operators.dedup import dedup_keep_first
from tripmill.schemas import BUSINESS_KEY, Schema
from tripmill.session import materialize
from tripmill.sources.tables import Table
from tripmill.sources.warehouse import COMPRESSION, Warehouse

DAY = "pickup_date"
MAX_FILES_PER_DAY = 32
_SMALL_FILE_BYTES = 16 << 20
_DEDUP_KEY = tuple(dict.fromkeys(["pickup_at", *BUSINESS_KEY]))


class JournalBatch(NamedTuple):
    """A batch's affected `days`, the journal rows of its `trips`, and a Bloom filter of `keys`."""

    days: list[date]
    trips: DataFrame
    keys: KeyBloomFilter


@dataclass(frozen=True)
class Journal:
    """Stores the `columns` of each trip's highest-precedence record for the stream `name`."""

    name: str
    columns: Schema

    @property
    def table(self) -> Table:
        schema = {**self.columns, DAY: "date"}
        comment = f"The trips behind {self.name}"
        return Table("intermediate", f"{self.name}_trips", comment, schema, DAY)

    @property
    def _precedence(self) -> Sequence[str]:
        return [name for name in DEDUP_ORDER if name in self.columns]

    def take_in(self, warehouse: Warehouse, flagged: DataFrame) -> JournalBatch:
        """Upsert the valid rows of a batch into the journal. The operation is idempotent."""
        valid_df = flagged.filter("rejection_reason IS NULL").withColumn(
            DAY, expr("date(pickup_at)")
        )
        rebalanced_df = valid_df.select(*self.table.schema).hint("rebalance", DAY)
        # A micro-batch has its own session, which does not see the warehouse session's writes.
        incoming_df = materialize(
            rebalanced_df, reader=warehouse.spark, compression=COMPRESSION
        )
        days = _collect_pickup_dates(incoming_df)
        key_filter = build_key_filter(incoming_df, _DEDUP_KEY)
        existing_df = warehouse.read(self.table, days)
        duplicate_filter = build_duplicate_key_filter(
            incoming_df.union(key_filter.inside(existing_df)), _DEDUP_KEY
        )
        incoming_candidates_df = dedup_keep_first(
            duplicate_filter.inside(incoming_df), _DEDUP_KEY, self._precedence
        )
        existing_candidates_df = duplicate_filter.inside(existing_df)
        combined_df = incoming_candidates_df.selectExpr(
            "*", "true AS is_incoming"
        ).union(existing_candidates_df.selectExpr("*", "false"))
        trip_window = Window.partitionBy(*_DEDUP_KEY)
        candidates_df = combined_df.withColumns(
            {
                "was_sent": bool_or("is_incoming").over(trip_window),
                "is_new": bool_and("is_incoming").over(trip_window),
            }
        ).filter("was_sent")
        deduped_df = dedup_keep_first(
            candidates_df, _DEDUP_KEY, [*self._precedence, "is_incoming"]
        )
        unique_df = duplicate_filter.outside(incoming_df).selectExpr(
            "*", "true AS is_incoming", "true AS is_new"
        )
        trips_df = unique_df.unionByName(
            materialize(deduped_df.drop("was_sent").hint("rebalance", DAY))
        )
        self._store(warehouse, trips_df.filter("is_incoming"), days, duplicate_filter)
        return JournalBatch(days, trips_df.select(*self.table.schema), key_filter)

    def _store(
        self,
        warehouse: Warehouse,
        changes_df: DataFrame,
        days: list[date],
        duplicate_filter: KeyBloomFilter,
    ) -> None:
        def needs_compaction(day: date) -> bool:
            files = warehouse.files(self.table, day)
            return (
                sum(file.size < _SMALL_FILE_BYTES for file in files)
                >= MAX_FILES_PER_DAY
            )

        days_to_compact = set(filter(needs_compaction, days))
        days_to_rewrite = {
            *_collect_pickup_dates(changes_df.filter("NOT is_new")),
            *days_to_compact,
        }
        changes_df, needs_rewrite = changes_df.select(*self.table.schema), isin_dates(
            DAY, days_to_rewrite
        )
        warehouse.append(self.table, changes_df.filter(~needs_rewrite))

        def merge_changes(partition_dates: set[date]) -> DataFrame:
            incoming_df = changes_df.filter(isin_dates(DAY, partition_dates))
            combined_df = warehouse.read(self.table, partition_dates).union(incoming_df)
            deduped_df = dedup_keep_first(
                duplicate_filter.inside(combined_df), _DEDUP_KEY, self._precedence
            )
            return duplicate_filter.outside(combined_df).union(
                deduped_df.hint("rebalance", DAY)
            )

        if days_to_update := days_to_rewrite - days_to_compact:
            warehouse.rewrite_partitions(self.table, merge_changes(days_to_update))
        if days_to_compact:
            warehouse.rewrite_partitions(
                self.table, merge_changes(days_to_compact).hint("rebalance", DAY)
            )


def _collect_pickup_dates(df: DataFrame) -> list[date]:
    return sorted(day for (day,) in df.select(DAY).distinct().collect())
