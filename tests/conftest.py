"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from tests import folders
from tests.trips import write_trips
from tripmill import Warehouse, build_session, schemas

# Synthetic zones as (id, borough, name).
ZONES = [
    (10, "North", "Docks"),
    (11, "North", "City Airport"),
    (237, "South", "Market"),
    (264, None, None),
    (265, None, None),
]


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tripmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose bugs in wall-clock arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    return folders.write_dirty_tables(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return folders.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query against the given raw trips and `ZONES`."""

    def run_query(query, trips: list[dict], **kwargs):
        zones = [dict(zip(schemas.RAW_ZONES, zone)) for zone in ZONES]
        write_trips(tmp_path / "yellow_tripdata.parquet", trips, schemas.RAW_TRIPS)
        write_trips(tmp_path / "taxi_zone_lookup.parquet", zones, schemas.RAW_ZONES)
        return query(spark, str(tmp_path), **kwargs)

    return run_query


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
