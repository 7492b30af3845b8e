"""Test time-bucketed operators against brute-force reference implementations."""

import random
from datetime import timedelta

import pytest

from farelake import TimeRange
from farelake.operators.audits import (
    find_longest_pickup_gaps,
    match_refunds,
    near_duplicates,
)
from farelake.operators.demand import daily_peak_concurrency
from tests.comparison import assert_same_rows
from tests.rows import at, row, make_trips_df


@pytest.fixture(params=[1, 2])
def records(request) -> list[dict]:
    """Generate distinct trips at short and long intervals, spanning midnight and the DST gap."""
    choice = random.Random(request.param).choice
    pickup, trips = at("03-11 23:30"), []
    for i in range(120):
        pickup += timedelta(
            seconds=choice([0, 1, 30, 59.999999, 60, 60, 60.000001, 119, 3600])
        )
        amount = choice([10.0, 10.0, 10.0, None, -10.0])
        minutes = choice([0, 1, 1, 45, 2000])
        trips.append(
            row(str(pickup), minutes, total_amount=amount, passenger_count=float(i))
        )
    return trips


def test_near_duplicates_match_connected_components(spark, records):
    trips_df = make_trips_df(spark, *records)
    groups = []
    for trip in trips_df.collect():
        connected = [
            group
            for group in groups
            if group[0].total_amount == trip.total_amount
            and any(abs(other[1] - trip[1]) <= timedelta(seconds=60) for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            sum(connected, [trip])
        ]
    expected = [
        (1, 10, 20, group[0].total_amount, 2.0, min(times), max(times), len(times))
        for group in groups
        if len(times := [trip.tpep_pickup_datetime for trip in group]) > 1
    ]
    assert_same_rows(near_duplicates(trips_df).collect(), expected)


def test_finds_pickup_gaps_within_and_across_minute_buckets(spark, records):
    times = sorted({record["tpep_pickup_datetime"] for record in records})
    gaps = sorted(zip(times, times[1:]), key=lambda gap: (gap[0] - gap[1], gap[0]))
    expected = [
        (1, rank, start, end, (end - start).total_seconds())
        for rank, (start, end) in enumerate(gaps[:60], start=1)
    ]
    assert_same_rows(
        find_longest_pickup_gaps(make_trips_df(spark, *records), top=60).collect(),
        expected,
    )


def test_peak_concurrency_counts_active_trips(spark, records):
    trips_df = make_trips_df(spark, *records)
    intervals = [
        trip[1:3] for trip in trips_df.collect() if (trip.total_amount or 0) >= 0
    ]

    def count_active_trips(timestamp) -> int:
        return sum(start <= timestamp < end for start, end in intervals)

    expected = []
    for midnight in (at(f"03-{day}") for day in range(12, 17)):
        pickups = sorted(
            start for start, _ in intervals if start.date() == midnight.date()
        )
        peak_at = max([midnight, *pickups], key=count_active_trips)
        expected.append((midnight.date(), count_active_trips(peak_at), peak_at))
    assert_same_rows(
        daily_peak_concurrency(trips_df, TimeRange(at("03-12"), at("03-17"))).collect(),
        expected,
    )


def test_multiple_refunds_can_match_same_original_trip(spark):
    trips_df = make_trips_df(
        spark,
        *[
            row(vendorid=None, total_amount=x, payment_type=p)
            for x in (9.0, -9.0)
            for p in (1, 2)
        ],
        row(vendorid=None, total_amount=-9.01),
        row(vendorid=2, total_amount=-9.0),
    )
    assert_same_rows(
        match_refunds(trips_df)
        .select("VendorID", "total_amount", "originals", "matched")
        .collect(),
        [*[(None, -9.0, 2, True)] * 2, (None, -9.01, 0, False), (2, -9.0, 0, False)],
    )
