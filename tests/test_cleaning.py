import pytest

from farelake import QualityRules, Rule, TimeRange, clean_trips
from farelake.operators.cleaning import rejected_rows, count_row_copies
from farelake.operators.monitoring import removal_funnel
from tests.comparison import assert_same_rows
from tests.lakes import sorted_column_values
from tests.rows import (
    MARCH,
    at,
    generate_edge_case_rows,
    make_bronze_df,
    row,
    make_trips_df,
)


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        (row(), None),
        (row(None), "null_time"),
        (row(minutes=None), "null_time"),
        (row("2002-01-01", minutes=None), "null_time"),
        (row(minutes=-1), "negative_duration"),
        (row("2002-01-01", minutes=-1), "negative_duration"),
        (row(minutes=0), None),
        (row("01-01 00:00"), None),
        (row("2022-12-31 23:59:59.999999"), "outside_window"),
        (row("05-31 23:59:59.999999"), None),
        (row("06-01 00:00"), "outside_window"),
        (row(total_amount=-12.5), None),
        (row(vendorid=None, passenger_count=None, total_amount=None), None),
    ],
)
def test_row_is_kept_or_rejected_by_first_failing_rule(spark, record, reason):
    bronze_df = make_bronze_df(spark, record)
    assert sorted_column_values(rejected_rows(bronze_df), "reason") == (
        [reason] if reason else []
    )
    assert clean_trips(bronze_df).count() == (0 if reason else 1)


def test_casts_columns_and_derives_period_from_local_pickup_time(spark):
    record = row(
        "03-12 02:30",
        passenger_count=2.9,
        payment_type=2**40,
        total_amount=-3.0,
        month=5,
    )
    times = (at("03-12 02:30"), at("03-12 02:40"))
    (trip,) = make_trips_df(spark, record).collect()
    assert trip == (1, *times, 2, -3.0, 2.0, 10, 20, None, 2023, 3, 2)


def test_deduplicates_after_projection(spark):
    duplicates = [
        row(),
        row(),
        row(tip_amount=3.0),
        row(passenger_count=1.4),
        row(file="b", month=2),
    ]
    with_nulls = [row(passenger_count=None), row(passenger_count=3e10)]
    assert sorted_column_values(
        make_trips_df(spark, *duplicates, *with_nulls), "passenger_count"
    ) == [None, 1]


def test_custom_rules_can_use_any_bronze_column_and_ignore_nulls(spark):
    rules = QualityRules(TimeRange.months(MARCH, MARCH)).plus(
        Rule("modest_tip", "tip_amount > 50"), Rule("cheap", "total_amount > 0", "warn")
    )
    bronze_df = make_bronze_df(
        spark,
        row("03-01", total_amount=1.0, tip_amount=None),
        row("03-01", total_amount=2.0, tip_amount=60.0),
        row("02-28", total_amount=3.0, tip_amount=60.0),
    )
    assert sorted_column_values(clean_trips(bronze_df, rules)) == [1.0]
    assert sorted_column_values(rejected_rows(bronze_df, rules), "reason") == [
        "modest_tip",
        "outside_window",
    ]
    stages = removal_funnel(bronze_df, rules).select("stage", "rows_removed").collect()
    assert stages[-3:] == [("outside_window", 1), ("modest_tip", 1), ("total", 2)]


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="action"):
        Rule("typo", "TRUE", "ignore")


def test_count_row_copies_accounts_for_every_row(spark):
    records = generate_edge_case_rows(400, seed=3, files=["a"], loads=["06-01"])
    row_counts = count_row_copies(make_bronze_df(spark, *records)).collect()
    assert sum(entry.copies for entry in row_counts) == len(records)
    valid_rows = [entry[:9] for entry in row_counts if entry.reason is None]
    deduplicated_trips = make_trips_df(spark, *reversed(records), *records).collect()
    assert_same_rows(valid_rows, [trip[:9] for trip in deduplicated_trips])
