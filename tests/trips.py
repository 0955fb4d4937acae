"""Helpers for building small synthetic trip and zone datasets in tests."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmill import schemas
from tripmill.functions.literals import create_literal_df
from tripmill.model.cleaning import flag_trips
from tripmill.model.dimensions import dim_zone
from tripmill.model.facts import build_facts_from_raw
from tripmill.model.staging import stage_trips, stage_zones

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    pickup: str | datetime = "2025-01-15 08:00:00", seconds: float = 600, **changes
) -> dict:
    """Build a raw trip record, overriding fields with `changes`.

    Defaults to a valid two-mile card trip on a Wednesday, sourced from the pickup month's main file.
    """
    pickup_at = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    row = {
        "vendorid": 2,
        "tpep_pickup_datetime": pickup_at,
        "tpep_dropoff_datetime": pickup_at + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 237,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 20.75,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.75,
        "_source_file": f"yellow_tripdata_{pickup_at:%Y-%m}.parquet",
        "_loaded_at": datetime(2025, 8, 1),
    }
    assert changes.keys() <= row.keys()
    return row | changes


def make_monthly_trips(month: str, num_valid: int, num_rejected: int = 0) -> list[dict]:
    """Build distinct trips over the first days of a month. Rejected trips have zero distance."""
    start = datetime.fromisoformat(f"{month}-01 06:00:00")
    return [
        trip(
            start + timedelta(hours=5 * i), trip_distance=2.0 if i < num_valid else 0.0
        )
        for i in range(num_valid + num_rejected)
    ]


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_literal_df(
        spark, (list(row.values()) for row in rows), schemas.RAW_TRIPS
    )


def make_flagged_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return flag_trips(stage_trips(make_raw_df(spark, rows)))


def make_facts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return build_facts_from_raw(make_raw_df(spark, rows))


def make_raw_zones_df(
    spark: SparkSession, *zones: tuple[int, str | None, str | None]
) -> DataFrame:
    """Build a raw zones DataFrame from `(id, borough, name)` tuples."""
    rows = [(*zone, "Ring", "zones.csv", datetime(2025, 1, 1)) for zone in zones]
    return create_literal_df(spark, rows, schemas.RAW_ZONES)


def make_zones_df(
    spark: SparkSession, *zones: tuple[int, str | None, str | None]
) -> DataFrame:
    return dim_zone(stage_zones(make_raw_zones_df(spark, *zones)))


def write_trips(
    path: Path, rows: list[dict], schema: schemas.Schema = schemas.TRIP_FILE
) -> str:
    """Write the columns in `schema` to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) of a small DataFrame as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
