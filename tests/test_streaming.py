"""Streaming jobs across deliveries, restarts and batches that are run twice."""

import os
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.compare import assert_same_rows
from tests.trips import (
    make_raw_df,
    make_raw_zones_df,
    collect_sorted_rows,
    trip,
    write_trips,
)
from tests.work import measured, measure_shuffle_bytes, generate_distinct_trips
from tripmill import Warehouse, cli, schemas
from tripmill.model.facts import build_facts_from_raw
from tripmill.plans import corrections, monthly
from tripmill.sources import tables
from tripmill.streaming import intake, journal, live_tables
from tripmill.streaming.arrivals import read_raw_stream, replay

ORIGINAL_TRIP = trip(_loaded_at=datetime(2025, 2, 1), tip_amount=3.0, payment_type=1)
RESENT_TRIP = trip(_loaded_at=datetime(2025, 5, 1), tip_amount=0.0, payment_type=2)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Puts rows into the inbox as a new file, if there are any, and runs a job from storage."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(job, *rows: dict) -> None:
        if rows:
            file_no = len(list(inbox.iterdir()))
            write_trips(inbox / f"{file_no}.parquet", list(rows), schemas.RAW_TRIPS)
        job(read_raw_stream(spark, str(inbox)), warehouse.reopened()).awaitTermination()

    return run


@pytest.fixture
def deliver_with_crash(deliver, monkeypatch):
    """Like `deliver`, but the job dies after writing and before its batch is committed."""

    def run(job, *rows: dict, write=Warehouse._insert_overwrite) -> None:
        def write_and_die(*arguments) -> None:
            write(*arguments)
            raise OSError("the machine went away")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Warehouse, write.__name__, write_and_die)
            deliver(job, *rows)
        deliver(job)

    return run


def test_a_late_original_replaces_its_copy_and_other_months_stay(
    warehouse, deliver, deliver_with_crash
):
    def february_files() -> list[str]:
        return [
            file
            for file in warehouse.read(tables.FACTS).inputFiles()
            if "=2025-02-01" in file
        ]

    others = trip("2025-01-20 08:00", tip_amount=5.0), trip(
        "2025-02-02 08:00", tip_amount=7.0
    )
    deliver(live_tables.upsert_facts, RESENT_TRIP, *others)
    assert collect_sorted_rows(warehouse.read(tables.FACTS), "tip_amount") == [
        (0.0,),
        (5.0,),
        (7.0,),
    ]
    february = february_files()

    deliver_with_crash(live_tables.upsert_facts, ORIGINAL_TRIP)
    deliver(
        live_tables.upsert_facts,
        RESENT_TRIP,
        trip("2025-02-03 08:00:00", trip_distance=0.0),
    )
    assert collect_sorted_rows(warehouse.read(tables.FACTS), "tip_amount") == [
        (3.0,),
        (5.0,),
        (7.0,),
    ]
    assert february_files() == february != []


def test_new_trips_rewrite_no_facts_and_the_journal_is_compacted(
    warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_FILES_PER_DAY", 1)
    remembered = live_tables.FACT_JOURNAL.table
    deliver(live_tables.upsert_facts, ORIGINAL_TRIP, trip("2025-01-16 08:00"))
    first_files = set(warehouse.read(tables.FACTS).inputFiles())
    other_day = warehouse.files(remembered, date(2025, 1, 16))

    deliver(live_tables.upsert_facts, RESENT_TRIP, trip("2025-01-15 09:00"))
    assert first_files < set(warehouse.read(tables.FACTS).inputFiles())
    assert (
        warehouse.read(tables.FACTS).count() == warehouse.read(remembered).count() == 3
    )
    assert len(warehouse.files(remembered, date(2025, 1, 15))) == 1
    assert warehouse.files(remembered, date(2025, 1, 16)) == other_day


def test_trips_without_a_copy_are_shuffled_once_on_their_way_to_the_facts(
    spark, warehouse
):
    originals = generate_distinct_trips(spark, 40).withColumn(
        "_loaded_at", expr("TIMESTAMP_NTZ '2025-01'")
    )
    raw = generate_distinct_trips(spark, 20_000).union(originals)
    with measured(spark) as work:
        replay(
            raw,
            lambda stream: live_tables.upsert_facts(stream, warehouse),
            deliveries=2,
        )
    assert work.shuffled_bytes < 2 * measure_shuffle_bytes(raw)
    assert_same_rows(warehouse.read(tables.FACTS), build_facts_from_raw(raw))
    assert warehouse.read(live_tables.FACT_JOURNAL.table).count() == 20_000


def test_facts_that_were_stored_before_the_stream_stay(spark, warehouse, deliver):
    published = [ORIGINAL_TRIP | {"total_amount": 20.75 + n} for n in range(50)]
    warehouse.append(tables.RAW_TRIPS, make_raw_df(spark, published))
    assert monthly.process_month(warehouse, "2025-01").published
    corrected = trip("2025-02-01", tip_amount=3.0)
    corrections.recompute_facts(
        warehouse, make_raw_df(spark, [corrected]), [date(2025, 2, 1)]
    )

    tied = published[1] | {"tip_amount": 4.0}
    later = corrected | {"tip_amount": 0.0, "_loaded_at": None}
    earlier = published[2] | {"tip_amount": 9.0, "_loaded_at": datetime(2025, 1, 20)}
    deliver(
        live_tables.upsert_facts,
        RESENT_TRIP,
        tied,
        later,
        earlier,
        trip("2025-01-15 09:00"),
    )
    assert collect_sorted_rows(warehouse.read(tables.FACTS), "tip_amount") == [
        (3.0,)
    ] * 51 + [(9.0,)]
    assert cli.main(["refresh-marts", "--warehouse", warehouse.root]) == cli.DONE
    assert collect_sorted_rows(warehouse.read(tables.DAILY_REVENUE), "nb_trips") == [
        (1,),
        (51,),
    ]


def test_a_group_left_without_trips_leaves_the_daily_mart(warehouse, deliver):
    mart = live_tables.LIVE_DAILY_REVENUE
    deliver(
        live_tables.track_daily_revenue,
        RESENT_TRIP,
        trip("2025-01-20 08:00:00", payment_type=4),
    )
    assert collect_sorted_rows(warehouse.read(mart), "payment_type_label") == [
        ("Cash",),
        ("Dispute",),
    ]
    other_day = warehouse.files(mart, date(2025, 1, 20))
    deliver(live_tables.track_daily_revenue, ORIGINAL_TRIP)
    assert warehouse.files(mart, date(2025, 1, 20)) == other_day != []
    assert collect_sorted_rows(
        warehouse.read(mart), "payment_type_label", "nb_trips"
    ) == [
        ("Credit card", 1),
        ("Dispute", 1),
    ]


def test_a_late_trip_joins_two_spells_and_spares_others(
    warehouse, deliver, deliver_with_crash
):
    times = [
        "2025-01-05 12:00:00",
        "2025-01-31 23:40:00",
        "2025-02-01 00:10:00",
        "2025-02-01 00:25:00.000001",
    ]
    deliver(live_tables.track_busy_spells, *map(trip, times))
    assert warehouse.read(live_tables.DEMAND_SESSIONS).count() == 4

    distant = warehouse.files(live_tables.DEMAND_SESSIONS, date(2025, 1, 5))
    deliver_with_crash(
        live_tables.track_busy_spells, trip("2025-01-31 23:55:00"), trip(times[1])
    )
    assert (
        warehouse.files(live_tables.DEMAND_SESSIONS, date(2025, 1, 5)) == distant != []
    )
    alone, first, last, just_too_late = map(datetime.fromisoformat, times)
    spells = warehouse.read(live_tables.DEMAND_SESSIONS)
    assert collect_sorted_rows(
        spells, "first_pickup_at", "last_pickup_at", "nb_trips"
    ) == [
        (alone, alone, 1),
        (first, last, 3),
        (just_too_late, just_too_late, 1),
    ]


def test_a_spell_of_many_days_is_joined_from_end_to_end(warehouse, deliver):
    rows = [
        trip(datetime(2025, 1, 1) + timedelta(minutes=15 * n)) for n in range(96 * 12)
    ]
    middle = rows.pop(96 * 6)
    deliver(live_tables.track_busy_spells, *rows)
    deliver(live_tables.track_busy_spells, middle)
    assert collect_sorted_rows(
        warehouse.read(live_tables.DEMAND_SESSIONS), "nb_trips"
    ) == [(96 * 12,)]


def test_a_file_without_lineage_gets_its_own_name_and_time(
    warehouse, deliver, tmp_path
):
    plain = write_trips(tmp_path / "inbox" / "trips 2025-01+.parquet", [trip()])
    os.utime(plain, (1e9, 1e9))
    deliver(intake.load_raw, trip(_source_file=None, _loaded_at=None))
    assert collect_sorted_rows(
        intake.read_streamed_raw(warehouse), *schemas.LINEAGE
    ) == [
        (None, None),
        ("trips 2025-01+.parquet", datetime(2001, 9, 9, 1, 46, 40)),
    ]


def test_each_row_lands_once_in_the_accepted_or_the_quarantine_table(
    warehouse, deliver, deliver_with_crash
):
    rows = [trip(), trip(seconds=0), trip(seconds=0, _source_file=None)]
    deliver(intake.flag_and_quarantine, *rows)
    deliver_with_crash(intake.flag_and_quarantine, *rows[:2], write=Warehouse.append)
    assert (
        collect_sorted_rows(warehouse.read(intake.ACCEPTED), "status")
        == [("valid",)] * 2
    )
    assert collect_sorted_rows(warehouse.read(intake.QUARANTINE), "status") == [
        ("duration_non_positive",),
        ("duration_non_positive",),
        ("no_file_month",),
    ]


def test_batches_share_the_partition_of_their_day_and_can_be_compacted(
    warehouse, deliver
):
    started = datetime.now(UTC).date()
    deliver(intake.flag_and_quarantine, trip())
    first_files = set(warehouse.read(intake.ACCEPTED).inputFiles())
    deliver(intake.flag_and_quarantine, trip())
    assert first_files < set(warehouse.read(intake.ACCEPTED).inputFiles())
    assert set(warehouse.stored_dates(intake.ACCEPTED)) <= {
        started,
        datetime.now(UTC).date(),
    }

    assert cli.main(["compact", "accepted", "--warehouse", warehouse.root]) == cli.DONE
    days = warehouse.stored_dates(intake.ACCEPTED)
    assert len(warehouse.read(intake.ACCEPTED).inputFiles()) == len(days)
    assert collect_sorted_rows(warehouse.read(intake.ACCEPTED), "batch_id") == [
        (0,),
        (1,),
    ]


def test_a_batch_that_is_run_again_on_a_later_day_keeps_its_first_day(
    warehouse, deliver, monkeypatch
):
    def die(*_) -> None:
        raise OSError("the machine went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "append", die)
        deliver(intake.flag_and_quarantine, trip())
    # The batch's recorded clock is set back to a made-up time, which voids its checksum.
    offsets = (
        Path(urlparse(warehouse.root).path)
        / "stream_progress/flag_and_quarantine/offsets"
    )
    record = re.sub(
        r'(?<="batchTimestampMs":)\d+', "1000000000000", (offsets / "0").read_text()
    )
    (offsets / "0").write_text(record)
    (offsets / ".0.crc").unlink(missing_ok=True)
    deliver(intake.flag_and_quarantine)
    assert collect_sorted_rows(warehouse.read(intake.ACCEPTED), intake.ARRIVAL_DAY) == [
        (date(2001, 9, 9),)
    ]


def test_a_replay_deals_out_its_rows_without_holding_them(spark):
    raw = generate_distinct_trips(spark.newSession(), 100)
    streams = []

    def job(stream):
        streams.append(stream)
        return SimpleNamespace(awaitTermination=lambda: None)

    with measured(spark) as work:
        replay(raw, job, deliveries=3)
    assert (len(streams), work.writer_memory) == (3, 0)


def test_a_file_that_was_written_long_ago_is_still_taken_in(
    warehouse, deliver, tmp_path
):
    deliver(intake.load_raw, trip())
    old_file = write_trips(
        tmp_path / "inbox" / "old.parquet", [trip()], schemas.RAW_TRIPS
    )
    os.utime(old_file, (1e9, 1e9))
    deliver(intake.load_raw)
    assert intake.read_streamed_raw(warehouse).count() == 2


def test_the_command_line_catches_up_the_hourly_demand(spark, warehouse, tmp_path):
    warehouse.rebuild_table(
        tables.RAW_ZONES, make_raw_zones_df(spark, (10, "North", "Docks"))
    )
    inbox = tmp_path / "inbox"
    for name, rows in {
        "a": [RESENT_TRIP],
        "b": [ORIGINAL_TRIP, trip(total_amount=None)],
    }.items():
        write_trips(inbox / f"{name}.parquet", rows, schemas.RAW_TRIPS)
        assert (
            cli.main(["stream", "demand", str(inbox), "--warehouse", warehouse.root])
            == cli.DONE
        )
    assert collect_sorted_rows(
        warehouse.read(live_tables.LIVE_ZONE_DEMAND).drop(journal.DAY)
    ) == [(10, datetime(2025, 1, 15, 8), "Docks", "North", 2, 20.75)]


def test_a_running_stream_feeds_a_raw_archive(spark, warehouse, tmp_path: Path):
    write_trips(tmp_path / "inbox" / "a.parquet", [trip()], schemas.RAW_TRIPS)
    stream = read_raw_stream(spark, str(tmp_path / "inbox"))
    query = intake.load_raw(stream, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        written = write_trips(
            tmp_path / "b.parquet", [trip(), trip()], schemas.RAW_TRIPS
        )
        Path(written).rename(tmp_path / "inbox" / "b.parquet")
        # The first wait can end with a look at the inbox that began before the file was there.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    archives = {tables.RAW_TRIPS: intake.streamed_raw_path(warehouse)}
    assert (
        Warehouse(spark, warehouse.root, archives=archives)
        .read(tables.RAW_TRIPS)
        .count()
        == 3
    )
