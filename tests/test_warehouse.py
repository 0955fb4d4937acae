"""Tests for warehouse tables and the shared scratch directory."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tests.trips import collect_sorted_rows
from tripmill import Warehouse, session
from tripmill.functions.literals import create_literal_df
from tripmill.sources import tables

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
NOTES_TABLE = tables.Table(
    "marts", "notes", "A test's rows", {"month": "date", "n": "int"}, "month"
)


def notes(spark, *rows):
    return create_literal_df(spark, rows, NOTES_TABLE.schema)


def test_ensure_tables_creates_empty_tables_with_schema(spark, warehouse):
    warehouse.ensure_tables()
    for table in tables.ALL:
        assert (
            dict(spark.table(warehouse.sql_name(table)).dtypes).keys()
            == table.schema.keys()
        )
    facts = warehouse.read(tables.FACTS)
    assert facts.dtypes == list(tables.FACTS.schema.items())
    assert facts.isEmpty()


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_replace_months_preserves_other_partitions(
    spark, warehouse, set_conf, session_mode
):
    set_conf("spark.sql.sources.partitionOverwriteMode", session_mode)
    warehouse.append(NOTES_TABLE, notes(spark, (JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)))
    january_files = [
        f for f in warehouse.read(NOTES_TABLE).inputFiles() if str(JANUARY) in f
    ]

    warehouse.replace_months(
        NOTES_TABLE, notes(spark, (JANUARY, 9), (FEBRUARY, 5)), [FEBRUARY, MARCH]
    )
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [
        (JANUARY, 1),
        (FEBRUARY, 5),
    ]
    warehouse.replace_month(NOTES_TABLE, notes(spark), "2025-02")
    assert warehouse.read(NOTES_TABLE).inputFiles() == january_files
    assert warehouse.stored_months(NOTES_TABLE, [JANUARY, FEBRUARY, MARCH]) == [JANUARY]

    warehouse.rebuild_table(NOTES_TABLE, notes(spark, (MARCH, 7)))
    assert collect_sorted_rows(warehouse.reopened().read(NOTES_TABLE)) == [(MARCH, 7)]
    warehouse.truncate(NOTES_TABLE)
    assert warehouse.reopened().read(NOTES_TABLE).isEmpty()


@pytest.mark.parametrize(
    "table", [NOTES_TABLE, replace(NOTES_TABLE, partition_column=None)]
)
def test_rebuild_preserves_rows_on_failure_and_truncates_on_empty_input(
    spark, warehouse, table
):
    warehouse.rebuild_table(table, notes(spark, (FEBRUARY, 0)))
    warehouse.rebuild_table(table, notes(spark, (JANUARY, 1)))
    assert collect_sorted_rows(warehouse.read(table)) == [(JANUARY, 1)]
    failing_df = spark.range(100).select(
        lit(JANUARY).alias("month"), expr("if(id = 99, raise_error('lost'), id) AS n")
    )
    with pytest.raises(PySparkException):
        warehouse.rebuild_table(table, failing_df)
    assert collect_sorted_rows(warehouse.reopened().read(table)) == [(JANUARY, 1)]
    warehouse.rebuild_table(table, notes(spark))
    assert warehouse.read(table).isEmpty()


def test_append_does_not_commit_stale_task_output(spark, warehouse):
    warehouse.append(NOTES_TABLE, notes(spark, (JANUARY, 1)))
    table_dir = Path(warehouse.location(NOTES_TABLE).removeprefix("file:"))
    stale_task_dir = table_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    shutil.copytree(
        table_dir / f"month={JANUARY}", stale_task_dir / f"month={FEBRUARY}"
    )

    warehouse.reopened().append(NOTES_TABLE, notes(spark, (FEBRUARY, 1)))
    assert collect_sorted_rows(warehouse.read(NOTES_TABLE)) == [
        (JANUARY, 1),
        (FEBRUARY, 1),
    ]


def test_new_catalog_registers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "a folder's {name}")
    Warehouse(spark, root).append(NOTES_TABLE, notes(spark, (JANUARY, 1)))
    Warehouse(spark, root, name="found_again").ensure_tables([NOTES_TABLE])
    assert collect_sorted_rows(
        spark.sql("SELECT month, n FROM found_again_marts.notes")
    ) == [(JANUARY, 1)]
    assert Warehouse(spark, root, name="found_again").read(NOTES_TABLE).count() == 1
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), name="found_again").read(
            NOTES_TABLE
        )


def test_scratch_data_is_written_to_shared_dir(spark):
    shared_dir = session.get_shared_dir(spark)
    assert all(
        shared_dir.split(":")[-1] in file
        for file in session.materialize(spark.range(3)).inputFiles()
    )
    assert session.create_scratch_path(spark, "a") != session.create_scratch_path(
        spark, "a"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
