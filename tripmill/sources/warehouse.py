"""A directory of Parquet tables, registered in Spark's catalog with one database per layer.

Every overwrite uses Spark's dynamic partition overwrite, which stages the new files and swaps them
in on commit, so a failed job leaves the existing data intact. Parquet offers no transactional
guarantees beyond that: a warehouse supports only one writing job at a time.
"""

import hashlib
import re
import secrets
import threading
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmill.functions.literals import (
    isin_dates,
    create_literal_df,
    sql_string_literal,
)
from tripmill.months import as_month
from tripmill.operators.combine import union_all
from tripmill.schemas import to_ddl
from tripmill.session import (
    register_scratch_cleanup,
    configure_input_split_size,
    run_concurrently,
    create_scratch_path,
    configure_shuffle_partitions,
    configure_concurrent_writers,
)
from tripmill.sources import filesystem
from tripmill.sources.tables import ALL, IMPORTED_TRIPS, RAW_TRIPS, Table

# Spark's default codec cannot compress the hexadecimal trip keys, which are over half of a fact row.
COMPRESSION = "zstd"


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the session-scoped temporary view `name` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class Warehouse:
    """The tables under the directory `root`, registered as `<name>_<layer>.<table>`.

    Tables are created on first use. `name` defaults to one derived from the root path.
    `archives` maps a table to an external Parquet path containing its historical rows.
    Archives are read in place as part of the table, and are never copied or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        archives: Mapping[Table, str] | None = None,
    ):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.name = (
            name or f"trips_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(f"{self.name!r} cannot be used in a database name")
        self._archive_paths = dict(archives or {})
        self._archives: dict[Table, DataFrame] = {}
        self._ready_layers: set[str] = set()
        self._ready_tables: set[Table] = set()
        self._creation_lock = threading.Lock()
        configure_input_split_size(spark)
        configure_concurrent_writers(spark)

    @classmethod
    def scratch(
        cls, spark: SparkSession, archives: Mapping[Table, str] | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory; see `scratch_space`."""
        warehouse = cls(
            spark, create_scratch_path(spark, "warehouse"), archives=archives
        )
        for layer in {table.layer for table in ALL}:
            drop_sql = f"DROP DATABASE IF EXISTS {warehouse.name}_{layer} CASCADE"
            register_scratch_cleanup(partial(spark.sql, drop_sql))
        return warehouse

    def reopened(self) -> "Warehouse":
        """Return a new instance of this warehouse with no cached state, as after a job restart."""
        return Warehouse(self.spark, self.root, self.name, self._archive_paths)

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.name}_{table.layer}.{table.name}"

    def location(self, table: Table) -> str:
        """Return the directory that contains the table's files."""
        table_dir = f"{self.root}/{table.layer}/{table.name}"
        return table_dir if table.partition_column else f"{table_dir}/version=current"

    def ensure_tables(self, tables: Iterable[Table] = ALL) -> None:
        """Create any missing layers and tables, preserving existing data."""
        with self._creation_lock:
            for table in tables:
                if table not in self._ready_tables:
                    self._ensure_layer(table.layer)
                    self._register(table)
                    self._ready_tables.add(table)

    def create_staging_view(
        self, name: str, table: Table, columns: Iterable[str]
    ) -> None:
        """Create the view `<warehouse>_staging.<name>`, which selects `columns` from `table`."""
        with self._creation_lock:
            self._ensure_layer("staging")
        sources = [self.sql_name(part) for part in self._parts(table)]
        if table in self._archive_paths:
            path = filesystem.qualify_path(self.spark, self._archive_paths[table])
            sources.append(f"parquet.`{path}`")
        union_sql = " UNION ALL ".join(
            f"SELECT {', '.join(table.schema)} FROM {s}" for s in sources
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}_staging.{name}"
            f" AS SELECT {', '.join(columns)} FROM ({union_sql})"
        )

    def read(
        self, table: Table, partition_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to the given month or day partitions."""
        parts = (self.spark.table(self.sql_name(part)) for part in self._parts(table))
        df = union_all(part.selectExpr(*table.schema) for part in parts)
        if (archive_df := self.archive(table)) is not None:
            df = df.unionByName(archive_df)
        return (
            df
            if partition_dates is None
            else df.filter(isin_dates(table.partition_column, partition_dates))
        )

    def archive(self, table: Table) -> DataFrame | None:
        """Return the table's archived rows, or None if it has no archive."""
        if table in self._archive_paths and table not in self._archives:
            configure_shuffle_partitions(self.spark, self._archive_paths[table])
            archive_df = self.spark.read.parquet(self._archive_paths[table])
            self._archives[table] = archive_df.selectExpr(*table.schema)
        return self._archives.get(table)

    def stored_months(self, table: Table, months: Iterable[date]) -> list[date]:
        """Return the subset of `months` for which the table has data files."""
        return list(self._file_per_partition(table, months))

    def stored_dates(self, table: Table) -> list[date]:
        """List the months or days that have a partition directory in a date-partitioned table."""
        return _list_partition_dates(self.spark, self.location(table))

    def files(
        self, table: Table, value: date | None = None
    ) -> list[filesystem.DataFile]:
        """List the data files of one month or day partition, or of an unpartitioned table."""
        table_dir = self.location(table)
        partition_dir = f"{table_dir}/{table.partition_column}={value}"
        return filesystem.list_data_files(
            self.spark, partition_dir if table.partition_column else table_dir
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.ensure_tables([table])
        # Hadoop commits all completed tasks that it finds under a job's attempt ID. With the
        # default ID of 0, that would include output left behind by a killed job.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        writer = _align_to_table_schema(table, df).write.options(
            compression=COMPRESSION, **attempt_options
        )
        writer.parquet(
            self.location(table), mode="append", partitionBy=table.partition_column
        )
        self._notice_files(table)

    def rebuild_table(self, table: Table, df: DataFrame, gather: bool = True) -> None:
        """Overwrite the entire table. Disable `gather` if `df` is already clustered by partition."""
        if table in self._archive_paths:
            raise ValueError(f"{table.name} has an archive, which cannot be replaced")
        self.ensure_tables([table])
        if table.partition_column:
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.sql_name(table)}"
            ).collect()
            # Rebalance by the partition column so that the file count scales with the data size.
            df = df.hint("rebalance", table.partition_column) if gather else df
            self._replace_exactly(
                table, df, [row.partition.split("=")[1] for row in partitions]
            )
        else:
            self._replace_unpartitioned(table, df)

    def rebuild_tables(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.rebuild_table, *item) for item in dfs_by_table.items()),
        )

    def truncate(self, table: Table) -> None:
        """Delete all rows from the table, keeping its schema."""
        self.rebuild_table(table, create_literal_df(self.spark, [], table.schema))

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._insert_overwrite(table, df)

    def rewrite_partitions(
        self,
        table: Table,
        df: DataFrame,
        layout_fn: Callable[[DataFrame], Iterable[DataFrame]] | None = None,
    ) -> None:
        """Crash-safe `replace_partitions` for months or days whose rows cannot be recomputed.

        Spark swaps a partition by deleting the old directory and renaming the new one. To survive a
        crash in between, `df` is first written to a backup under `spare/`, from which the next job
        to open the table completes the swap. `layout_fn` controls the output file layout: it
        returns DataFrames with disjoint table partitions, which are written concurrently.
        """
        self.ensure_tables([table])
        self._finish_rewrite(table)
        writer = _align_to_table_schema(table, df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        try:
            backup_dir = self._spare_folder(table)
            writer.parquet(backup_dir, "overwrite", table.partition_column, COMPRESSION)
            if layout_fn:
                parts = layout_fn(self._spare_rows(table))
                write_tasks = (
                    partial(self._insert_overwrite, table, part) for part in parts
                )
                run_concurrently(self.spark, *write_tasks)
            else:
                self._swap_in_spare(table)
        except BaseException:
            self._ready_tables.discard(table)
            raise
        self._empty_spare(table)

    def clear_partition(self, table: Table, value: str | date) -> None:
        """Delete one partition's rows and drop it from the catalog."""
        self.ensure_tables([table])
        name = self.sql_name(table)
        partition_spec = (
            f"PARTITION ({table.partition_column} = {sql_string_literal(str(value))})"
        )
        nulls = ", ".join(["NULL"] * (len(table.schema) - 1))
        self.spark.sql(
            f"INSERT OVERWRITE {name} {partition_spec} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition_spec}")

    def replace_months(
        self, table: Table, df: DataFrame, months: Collection[date]
    ) -> None:
        """Overwrite each of `months` with its rows from `df`, clearing months that have none.

        Other months are left unchanged, even if `df` contains rows for them.
        """
        filtered_df = df.filter(isin_dates(table.partition_column, months))
        self._replace_exactly(table, filtered_df, months)

    def replace_month(self, table: Table, df: DataFrame, month: str | date) -> None:
        """Overwrite a single month; see `replace_months`."""
        self.replace_months(table, df, [as_month(month)])

    def _parts(self, table: Table) -> list[Table]:
        """Return the physical tables that make up `table`, creating them if needed."""
        has_import = table == RAW_TRIPS and self.stored_dates(IMPORTED_TRIPS)
        parts = [table, IMPORTED_TRIPS] if has_import else [table]
        self.ensure_tables(parts)
        return parts

    def _spare_folder(self, table: Table) -> str:
        return f"{self.root}/spare/{table.name}"

    def _spare_rows(self, table: Table) -> DataFrame:
        return self.spark.read.schema(to_ddl(table.schema)).parquet(
            self._spare_folder(table)
        )

    def _spare_files(self, table: Table) -> dict[str, list[str]]:
        """Map each partition directory in the backup to its file paths, smallest file first."""
        backup_dir = self._spare_folder(table)

        def list_paths_by_size(partition_dir: str) -> list[str]:
            files = filesystem.list_data_files(
                self.spark, f"{backup_dir}/{partition_dir}"
            )
            return [
                path for _, path in sorted((file.size, file.path) for file in files)
            ]

        partition_dirs = (
            name for name in filesystem.list_dir(self.spark, backup_dir) if "=" in name
        )
        return {
            name: paths
            for name in partition_dirs
            if (paths := list_paths_by_size(name))
        }

    def _swapped_mark(self, table: Table) -> str:
        return f"{self._spare_folder(table)}/_swapped"

    def _swap_in_spare(self, table: Table) -> None:
        """Overwrite each partition with its smallest backup file, then move the other files in.

        This way nearly all rows are written only once. Until the `_swapped` marker exists, the
        backup is complete; afterwards, its files other than the smallest in each partition are
        exactly those still missing from the table.
        """
        smallest_files = [paths[0] for paths in self._spare_files(table).values()]
        reader = self.spark.read.option("basePath", self._spare_folder(table))
        self._insert_overwrite(
            table, reader.schema(to_ddl(table.schema)).parquet(*smallest_files)
        )
        filesystem.make_dirs(self.spark, self._swapped_mark(table))
        self._move_in_spare(table)

    def _move_in_spare(self, table: Table) -> None:
        for partition_dir, (_, *remaining_paths) in self._spare_files(table).items():
            for path in remaining_paths:
                target = (
                    f"{self.location(table)}/{partition_dir}/{path.rpartition('/')[2]}"
                )
                # Object stores move by copying, so a crash can leave a file in both locations.
                if not filesystem.exists(self.spark, target):
                    filesystem.move(self.spark, path, target)
        self.spark.catalog.refreshTable(self.sql_name(table))

    def _empty_spare(self, table: Table) -> None:
        empty_writer = create_literal_df(self.spark, [], table.schema).write
        empty_writer.option("partitionOverwriteMode", "static").parquet(
            self._spare_folder(table), "overwrite", table.partition_column
        )

    def _finish_rewrite(self, table: Table) -> None:
        """Restore partitions that an interrupted rewrite left with fewer rows than their backup."""
        if filesystem.exists(self.spark, self._swapped_mark(table)):
            self._move_in_spare(table)
            self._empty_spare(table)
        if not _list_partition_dates(self.spark, self._spare_folder(table)):
            return
        name = self.sql_name(table)
        column = table.partition_column
        backup_df = self._spare_rows(table)
        table_counts, backup_counts = (
            dict(df.groupBy(column).count().collect())
            for df in (self.spark.table(name), backup_df)
        )
        incomplete_dates = [
            value
            for value, count in backup_counts.items()
            if table_counts.get(value, 0) < count
        ]
        restored_df = _align_to_table_schema(
            table, backup_df.filter(isin_dates(column, incomplete_dates))
        )
        restored_df.write.insertInto(name, overwrite=True)
        self._empty_spare(table)

    def _ensure_layer(self, layer: str) -> None:
        if layer in self._ready_layers:
            return
        database = f"{self.name}_{layer}"
        layer_dir = f"{self.root}/{layer}"
        if self.spark.catalog.databaseExists(database):
            existing_dir = unquote(self.spark.catalog.getDatabase(database).locationUri)
            if filesystem.qualify_path(self.spark, existing_dir) != layer_dir:
                raise ValueError(
                    f"the database {database} belongs to {existing_dir}, not to {layer_dir}"
                )
        else:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(layer_dir)}"
            )
        self._ready_layers.add(layer)

    def _register(self, table: Table) -> None:
        name = self.sql_name(table)
        table_dir = self.location(table)
        dir_existed = filesystem.exists(self.spark, table_dir)
        filesystem.make_dirs(self.spark, table_dir)
        column = table.partition_column
        options = (
            f"OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic')"
        )
        partitioning = f"{options} PARTITIONED BY ({column})" if column else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.schema)}) USING parquet {partitioning}"
            f" COMMENT {sql_string_literal(table.comment)} LOCATION {sql_string_literal(table_dir)}"
        )
        # Files are the source of truth: the catalog may be new, or another session may have written.
        if dir_existed:
            self._notice_files(table)
            self._finish_rewrite(table)

    def _notice_files(self, table: Table) -> None:
        if table.partition_column:
            self.spark.catalog.recoverPartitions(self.sql_name(table))
        else:
            self.spark.catalog.refreshTable(self.sql_name(table))

    def _file_per_partition(self, table: Table, values: Iterable[date | str]) -> dict:
        """Return one data file per non-empty partition; `values` must match the directory names."""
        prefix = f"{self.location(table)}/{table.partition_column}="
        files = {
            value: filesystem.find_any_data_file(self.spark, f"{prefix}{value}")
            for value in values
        }
        return {value: file for value, file in files.items() if file}

    def _replace_exactly(
        self, table: Table, df: DataFrame, values: Iterable[date | str]
    ) -> None:
        old_files = self._file_per_partition(table, values)
        self.replace_partitions(table, df)
        # Dynamic overwrite only replaces partitions that received rows. If an old file still
        # exists, its partition received none and must be cleared explicitly.
        for value, old_file in old_files.items():
            if filesystem.exists(self.spark, old_file):
                self.clear_partition(table, unquote(str(value)))

    def _replace_unpartitioned(self, table: Table, df: DataFrame) -> None:
        # A static overwrite deletes before it writes. To use dynamic overwrite instead, write the
        # table directory as the only partition of its parent directory.
        table_dir = self.location(table)
        old_file = filesystem.find_any_data_file(self.spark, table_dir)
        writer = (
            _align_to_table_schema(table, df)
            .withColumn("version", lit("current"))
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_dir.rpartition("/")[0], mode="overwrite", partitionBy="version"
        )
        if old_file and filesystem.exists(self.spark, old_file):
            self._insert_overwrite(
                table, create_literal_df(self.spark, [], table.schema)
            )
        self._notice_files(table)

    def _insert_overwrite(self, table: Table, df: DataFrame) -> None:
        self.ensure_tables([table])
        _align_to_table_schema(table, df).write.insertInto(
            self.sql_name(table), overwrite=True
        )
        # A micro-batch has its own session, whose writes leave this session's cached metadata stale.
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.sql_name(table))


def _list_partition_dates(spark: SparkSession, directory: str) -> list[date]:
    values = (name.partition("=")[2] for name in filesystem.list_dir(spark, directory))
    return sorted(date.fromisoformat(value) for value in values if value[:1].isdigit())


def _align_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the table's columns in catalog order, with the partition column last."""
    names = sorted(table.schema, key=lambda name: name == table.partition_column)
    return df.selectExpr(
        *(f"CAST({name} AS {table.schema[name]}) AS {name}" for name in names)
    )


def stored(table: Table, df: DataFrame) -> DataFrame:
    """Write `df` to `table` in a new scratch warehouse and read it back."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.rebuild_table(table, df)
    return warehouse.read(table)
