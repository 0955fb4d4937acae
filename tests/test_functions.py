"""Test exact rounding, wall-clock arithmetic, key generation and month helpers."""

import hashlib
import math
import random
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from tests.trips import collect_sorted_rows
from tripmill.functions import exact, wallclock
from tripmill.functions.keys import fingerprint, surrogate_key
from tripmill.functions.literals import (
    isin_dates,
    create_literal_df,
    timestamp_ntz_literal,
)
from tripmill.months import InvalidMonthError, as_month, month_range, trip_file_name


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def test_rounded_ratios_match_exact_fractions(spark):
    rng = random.Random(1)
    cents = [
        (rng.randint(-9999, 9999), rng.choice([8, 16, 160, 800, 3200, 977]))
        for _ in range(5000)
    ]
    df = create_literal_df(
        spark,
        ((n, tip / 100, fare / 100) for n, (tip, fare) in enumerate(cents)),
        {"n": "int", "tip": "double", "fare": "double"},
    )
    actual = collect_sorted_rows(
        df.select("n", exact.rounded_ratio("tip", "fare", 2, times=100))
    )
    assert actual == [
        (n, round_half_away_from_zero(Fraction(100 * t, f), 2))
        for n, (t, f) in enumerate(cents)
    ]


def test_merged_partial_aggregates_give_exact_sums_and_means(spark):
    rng = random.Random(2)
    groups = [
        [rng.randint(-50_000, 50_000) for _ in range(rng.choice([2, 4, 7]))]
        for _ in range(2000)
    ]
    df = create_literal_df(
        spark,
        (
            (g, thousandths % 3, thousandths / 1000)
            for g, group in enumerate(groups)
            for thousandths in group
        ),
        {"g": "int", "part": "int", "amount": "double"},
    )
    merged_df = (
        df.groupBy("g", "part")
        .agg(exact.tally("amount"))
        .groupBy("g")
        .agg(exact.merge_tallies("amount"))
    )
    actual = collect_sorted_rows(
        merged_df.select(
            "g", exact.rounded_sum("amount", 2), exact.rounded_mean("amount", 3)
        )
    )
    totals = [Fraction(sum(group), 1000) for group in groups]
    assert actual == [
        (
            g,
            round_half_away_from_zero(total, 2),
            round_half_away_from_zero(total / len(groups[g]), 3),
        )
        for g, total in enumerate(totals)
    ]


def test_amounts_with_many_decimal_places_keep_full_precision(spark):
    rng = random.Random(3)
    pairs = [
        (1.0049996, 1.005),
        (1.0, 0.0123456),
        (3.0, 4e-7),
        (1.0049999999999997, 1.005),
    ]
    pairs += [
        (0.1 + 0.2, 1.7099999999999999),
        (123456789012.345, 0.1),
        (-0.0050001, 1e-7),
    ]
    for places in [*range(17)] * 50:
        pairs.append(
            (round(rng.uniform(-9, 9), places), rng.choice([0.8, rng.random()]))
        )
    pairs += [(n / 1e9, round(2.01 - n / 1e9, 9)) for n in range(1, 2000, 7)]
    schema = {"n": "int", "a": "double", "b": "double"}
    df = create_literal_df(spark, ((n, *pair) for n, pair in enumerate(pairs)), schema)
    exact_pairs = [[Fraction(repr(amount)) for amount in pair] for pair in pairs]

    per_row_df = df.select(
        "n", exact.rounded_ratio("a", "b", 2, times=100), exact.exact_sum("ab")
    )
    assert collect_sorted_rows(per_row_df) == [
        (n, round_half_away_from_zero(100 * a / b, 2), float(a + b))
        for n, (a, b) in enumerate(exact_pairs)
    ]
    agg_df = (
        df.selectExpr("n", "stack(2, a, b) AS x").groupBy("n").agg(exact.tally("x"))
    )
    assert collect_sorted_rows(
        agg_df.select("n", exact.rounded_sum("x", 2), exact.rounded_mean("x", 2))
    ) == [
        (
            n,
            round_half_away_from_zero(a + b, 2),
            round_half_away_from_zero((a + b) / 2, 2),
        )
        for n, (a, b) in enumerate(exact_pairs)
    ]


def test_exact_aggregates_handle_rounding_ties_nulls_and_extreme_values(spark):
    groups = {
        "a tie": [1.0, 1.01],
        "b negative tie": [-1.0, -1.01],
        "c null skipped": [None, 0.1, 0.2],
        "d only null": [None],
        "e huge": [4e12 + 0.25, 4e12 + 0.25],
        "f infinite": [math.inf, 1.0],
    }
    df = create_literal_df(
        spark,
        ((name, value) for name, values in groups.items() for value in values),
        {"name": "string", "x": "double"},
    )
    agg_df = df.groupBy("name").agg(exact.tally("x"))
    actual = collect_sorted_rows(
        agg_df.select("name", exact.rounded_sum("x", 2), exact.rounded_mean("x", 2))
    )
    assert [row[1:] for row in actual] == [
        (2.01, 1.01),
        (-2.01, -1.01),
        (0.3, 0.15),
        (None, None),
        (8e12 + 0.5, 4e12 + 0.25),
        (math.inf, math.inf),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    start_times = [
        datetime(1969, 12, 31, 23, 59, 59, 900_000),
        datetime(2024, 11, 3, 1, 30, 0, 900_000),
        datetime(2025, 3, 9, 2, 30, 0, 900_000),
    ]
    timestamps_df = create_literal_df(
        spark,
        ((start, start + timedelta(seconds=3600.2)) for start in start_times),
        {"a": "timestamp_ntz", "b": "timestamp_ntz"},
    ).withColumn("micros", wallclock.to_micros("a"))
    actual_df = timestamps_df.select(
        wallclock.from_micros("micros"),
        wallclock.to_micros("b") - timestamps_df.micros,
        wallclock.seconds_between("a", "b"),
        wallclock.hour_start("date(a)", "hour(a)"),
    )
    assert collect_sorted_rows(actual_df) == [
        (start, 3_600_200_000, 3601, start.replace(minute=0, second=0, microsecond=0))
        for start in start_times
    ]
    assert collect_sorted_rows(
        spark.range(1).select(timestamp_ntz_literal(start_times[2]))
    ) == [(start_times[2],)]


def test_keys_distinguish_null_positions_and_ignore_sign_of_zero(spark):
    key_schema = {"a": "double", "b": "double"}
    df = create_literal_df(
        spark, [(1.5, None), (None, 1.5), (0.0, 2.0), (-0.0, 2.0)], key_schema
    )
    hash_inputs = ["1.5|", "|1.5", "0.0|2.0", "0.0|2.0"]
    digests = sorted((hashlib.md5(text.encode()).hexdigest(),) for text in hash_inputs)
    assert collect_sorted_rows(df.select(surrogate_key(key_schema))) == digests
    assert df.select(fingerprint(key_schema)).distinct().count() == 3


def test_isin_dates_with_empty_list_matches_no_rows(spark):
    dates_df = create_literal_df(spark, [(date(2025, 1, 1),)], {"day": "date"})
    assert dates_df.filter(isin_dates("day", [])).isEmpty()


@pytest.mark.parametrize(
    "text", ["2025-13", "2025-00", "2025-6", "2025-06\n", "２０２５-06", ""]
)
def test_as_month_rejects_malformed_input(text):
    with pytest.raises(InvalidMonthError):
        as_month(text)


def test_month_range_and_trip_file_name():
    assert month_range("2024-12", date(2025, 1, 20)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert month_range("2025-02", "2025-01") == []
    assert trip_file_name("2025-06") == "yellow_tripdata_2025-06.parquet"
