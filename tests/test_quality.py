from dataclasses import replace
from datetime import date, timedelta

import pytest

from farelake import Rule, RuleViolationError
from farelake.operators.fleets import to_canonical_schema
from farelake.operators.monitoring import discard_alerts
from farelake.plans import quality, silver
from farelake.plans.fleets import build_fleets, fleet_table
from tests.comparison import assert_same_rows
from tests.lakes import sorted_column_values, get_file_mtimes, populate_lake
from tests.rows import FEBRUARY, JANUARY, at, make_bronze_df, row, make_df_from_tuples


def test_build_keeps_valid_rows_and_quarantines_invalid_rows(spark, lake):
    lake.bronze.overwrite(
        make_bronze_df(spark, row(), row(), row(None), row(None), row(minutes=-1))
    )
    for _ in range(2):
        assert quality.build_with_quarantine(lake).rows_kept == 1
        reasons = sorted_column_values(quality.quarantine(lake).read(), "reason")
        assert reasons == ["negative_duration", "null_time", "null_time"]


def test_expectations_apply_warn_and_drop_actions(spark, lake):
    rows = [row(total_amount=-1.0), row(total_amount=None), row(total_amount=900.0)]
    lake.bronze.overwrite(make_bronze_df(spark, *rows))
    expectations = [
        *quality.CONTENT_EXPECTATIONS,
        Rule("affordable", "total_amount > 500"),
    ]
    assert quality.validate_and_build(lake, expectations)
    assert sorted_column_values(lake.trips()) == [None, -1.0]
    violations_df = quality.expectation_results_table(lake).read().filter("NOT passed")
    assert sorted_column_values(violations_df, "expectation") == [
        "affordable",
        "total_not_negative",
    ]


def test_fail_expectation_violation_blocks_publishing(spark, lake):
    populate_lake(lake, row())
    mtimes_before = get_file_mtimes(lake.silver)
    lake.bronze.append(make_bronze_df(spark, row("02-05"), row(None, file="")))
    assert not quality.validate_and_build(lake, quality.CONTENT_EXPECTATIONS)
    assert get_file_mtimes(lake.silver) == mtimes_before
    failures = (
        quality.expectation_results_table(lake)
        .read()
        .filter("action = 'fail'")
        .collect()
    )
    assert_same_rows(failures, [("source_file_present", "fail", 3, 1, 100 / 3, False)])


def test_fail_rule_violation_blocks_publishing_in_all_jobs(spark, lake):
    strict_lake = replace(
        lake, rules=lake.rules.plus(Rule("taxed", "mta_tax < 0", "fail"))
    )
    populate_lake(strict_lake, row(mta_tax=None))
    mtimes_before = get_file_mtimes(lake.silver)
    incoming_df = make_bronze_df(spark, row("01-11"), row(minutes=-1, mta_tax=-1.0))
    lake.bronze.append(incoming_df)
    jobs = [
        lambda: silver.build_silver(strict_lake),
        lambda: silver.rebuild_months(strict_lake, [JANUARY]),
        lambda: silver.add_trips(strict_lake, incoming_df),
        lambda: silver.merge_corrections(strict_lake, incoming_df),
        lambda: build_fleets(strict_lake, {"yellow": incoming_df}),
    ]
    for job in jobs:
        with pytest.raises(RuleViolationError, match="1 rows violate taxed"):
            job()
    assert get_file_mtimes(lake.silver) == mtimes_before
    assert not fleet_table(lake).exists()


def test_rerun_overwrites_period_metrics(spark, lake):
    dst_gap_row = row("03-12 02:30", month=1, total_amount=-1.0, passenger_count=3e10)
    lake.bronze.overwrite(
        make_bronze_df(spark, row(), row(), row(), dst_gap_row, row(None, month=2))
    )
    assert quality.read_run_metrics(lake).collect() == []
    for period in (JANUARY, FEBRUARY, JANUARY):
        quality.run_with_metrics(lake, period)
    assert_same_rows(
        quality.read_run_metrics(lake).collect(),
        [
            (2023, 1, 4, 2, 50.0, 1, 1, at("01-10 08:00"), at("03-12 02:30")),
            (2023, 2, 1, 0, 100.0, 0, 0, None, None),
        ],
    )
    assert quality.run_trips_table(lake).read().count() == 2


@pytest.mark.parametrize(
    ("percentages", "alert"),
    [
        ([2, 2, 2, 2, 2, 9], True),
        ([9, 9, 9, 9, 9, 2], True),
        ([2, 2, 2, 2, 9], False),
        ([2, 2, 2, 2, 2, 3], False),
        ([0, 8, 0, 8, 0, 9], False),
        ([90, *[2] * 14, 9], True),
    ],
)
def test_alert_requires_enough_history_and_significant_deviation(
    spark, percentages, alert
):
    run_dates = [
        date(2023, 1, 1) + timedelta(days=2 * run) for run in range(len(percentages))
    ]
    rates_df = spark.createDataFrame(
        zip(run_dates, percentages), "run_date date, discard_pct int"
    )
    assert discard_alerts(rates_df).orderBy("run_date").collect()[-1].alert is alert


def test_fleets_are_deduplicated_and_overwritten_independently(spark, lake):
    timestamps = (at("01-10 08:00"), at("01-10 08:10"))
    schema = "{0}pickup_datetime timestamp_ntz, {0}dropOff_datetime timestamp_ntz"
    green_df, fhv_df = (
        make_df_from_tuples(spark, schema.format(prefix), timestamps, timestamps)
        for prefix in ("lpep_", "")
    )
    fleet_dfs = {
        "green": to_canonical_schema(green_df, "green"),
        "fhv": to_canonical_schema(fhv_df, "fhv"),
    }
    build_fleets(lake, fleet_dfs)
    assert sorted_column_values(spark.table(fleet_table(lake).name), "fleet") == [
        "fhv",
        "green",
    ]
    build_fleets(
        lake,
        {"yellow": make_bronze_df(spark, row()), "green": fleet_dfs["green"].limit(0)},
    )
    assert fleet_table(lake).partitions() == [("fhv", 2023, 1), ("yellow", 2023, 1)]
    with pytest.raises(ValueError, match="lpep_pickup_datetime"):
        to_canonical_schema(fhv_df, "green")
