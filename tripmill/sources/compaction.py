"""Compaction of the small files that repeated writes leave in a table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tripmill.sources.filesystem import DataFile
from tripmill.sources.tables import Table
from tripmill.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20
_PARTITIONS_PER_PASS = 12


def compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Rewrite partitions whose file sizes are far from `target_bytes` and return their dates.

    Partitions with an average file size of half to twice the target are skipped, so compaction is
    idempotent. An interruption never loses or duplicates rows; see `Warehouse.rewrite_partitions`.
    """
    if target_bytes < 1 or table.schema.get(table.partition_column) != "date":
        raise ValueError(
            "compaction needs a positive size and a table that is partitioned by date"
        )
    attempted_counts: dict[date, set[int]] = {
        partition: set() for partition in warehouse.stored_dates(table)
    }
    # Compaction reduces total size, so a partition may need another pass with a revised file count.
    while pending_counts := {
        partition: file_count
        for partition, counts in attempted_counts.items()
        if (
            file_count := _get_target_file_count(
                warehouse.files(table, partition), target_bytes
            )
        )
        and file_count not in counts
    }:
        batch = dict(list(pending_counts.items())[:_PARTITIONS_PER_PASS])
        _compact_partitions(warehouse, table, batch)
        for partition, file_count in batch.items():
            attempted_counts[partition].add(file_count)
    return [partition for partition, counts in attempted_counts.items() if counts]


def _get_target_file_count(files: list[DataFile], target_bytes: int) -> int | None:
    ideal_count = sum(file.size for file in files) / target_bytes
    return (
        None
        if ideal_count / 2 <= len(files) <= 1 + 2 * ideal_count
        else max(round(ideal_count), 1)
    )


def _compact_partitions(
    warehouse: Warehouse, table: Table, file_counts: Mapping[date, int]
) -> None:
    # Use one job per table partition: Spark runs a union of single-task DataFrames as one task.
    def split_by_partition(df: DataFrame) -> list[DataFrame]:
        return [
            _coalesce_or_repartition(
                df.filter(col(table.partition_column) == partition), file_count
            )
            for partition, file_count in file_counts.items()
        ]

    warehouse.rewrite_partitions(
        table, warehouse.read(table, file_counts), split_by_partition
    )


def _coalesce_or_repartition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce `df`, or repartition it if there are too few input partitions to balance evenly."""
    partition_ids_df = df.select(spark_partition_id()).distinct()
    if num_partitions == 1 or partition_ids_df.count() >= 2 * num_partitions:
        return df.coalesce(num_partitions)
    return df.repartition(num_partitions)
