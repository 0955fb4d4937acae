"""Helpers for writing empty and dirty variants of the input tables."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.trips import trip

# Maps every input table to its non-nullable columns.
NON_NULLABLE_COLUMNS = {
    "yellow_tripdata": (),
    "trip_file_standard": (),
    "trip_file_legacy": (),
    "trip_file_damaged": (),
    "load_ledger": ("file_name", "table_name", "last_load_time"),
    "warehouse_metering": ("start_time", "end_time"),
    "taxi_zone_lookup": ("locationid",),
    "zone_csv_lines": ("file_name", "line_no", "line_text"),
}
TABLES_WITHOUT_DUPLICATES = ("taxi_zone_lookup", "zone_csv_lines")


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each input table, preserving its schema."""
    for name in NON_NULLABLE_COLUMNS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Write shuffled copies of the tables with random nulls, duplicates and edge-case trips."""
    rng = random.Random(7)
    for name, non_nullable in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name not in TABLES_WITHOUT_DUPLICATES:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
        for row in rows:
            row.update(
                {c: None for c in row if c not in non_nullable and rng.random() < 0.004}
            )
        if name == "yellow_tripdata":
            rows += _edge_case_trips(rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _edge_case_trips(rng: random.Random) -> list[dict]:
    """Generate many duplicates, a burst of near-duplicates, and trips around both DST changes."""
    duplicates = [
        trip(tip_amount=rng.choice([None, 1.0, 2.5]), payment_type=n % 3)
        for n in range(600)
    ]
    noon = datetime(2025, 2, 12, 12)
    near_duplicates = [
        trip(
            noon + timedelta(seconds=rng.uniform(0, 1500)),
            seconds=rng.uniform(200, 900),
        )
        for _ in range(150)
    ]
    dst_trips = [
        trip(start_time + timedelta(minutes=minutes), seconds=2400, pulocationid=237)
        for start_time in (datetime(2025, 3, 9, 1), datetime(2024, 11, 3))
        for minutes in range(0, 180, 15)
    ]
    return duplicates + near_duplicates + dst_trips
