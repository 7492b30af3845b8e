from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import permutations

import pytest

from farelake import QualityRules, TimeRange
from farelake.operators.reissues import monthly_history
from farelake.plans import bronze, load, restate, silver
from farelake.plans.fleets import build_fleets, fleet_table, publish_fleet
from farelake.plans.summaries import MONTHLY_REPORT, store_summary
from farelake.schema import SOURCE_FILE
from tests.comparison import assert_same_rows
from tests.lakes import (
    assert_silver_matches_bronze,
    sorted_column_values,
    get_file_mtimes,
    populate_lake,
    stop_at,
    stop_mid_swap,
)
from tests.rows import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    MAY,
    at,
    make_bronze_df,
    write_landing_file,
    row,
)


def read_monthly_means(lake) -> dict[int, float]:
    report_df = lake.summary_table(MONTHLY_REPORT).read()
    return dict(report_df.select("pickup_month", "mean_total").collect())


def test_month_rebuild_includes_late_rows_from_any_period(spark, lake):
    populate_lake(lake, row("01-05"), row("02-05"))
    january_mtimes = get_file_mtimes(lake.silver, JANUARY)
    lake.bronze.append(
        make_bronze_df(spark, row("02-06", month=5), row("01-06", month=5))
    )
    silver.rebuild_months(lake, [FEBRUARY])
    assert sorted_column_values(lake.trips(), "pickup_month") == [1, 2, 2]
    assert get_file_mtimes(lake.silver, JANUARY) == january_mtimes


def test_window_change_adds_and_drops_month_partitions(lake):
    populate_lake(lake, row("01-05"), row("05-05"), row("06-01", month=5))
    may_mtimes = get_file_mtimes(lake.silver, MAY)
    shifted_lake = replace(
        lake, rules=QualityRules(TimeRange.months(MAY, MAY.following))
    )
    assert silver.align_with_window(shifted_lake) == [JANUARY, MAY.following]
    assert_silver_matches_bronze(shifted_lake)
    assert get_file_mtimes(lake.silver, MAY) == may_mtimes


@pytest.mark.parametrize(
    "last_step", [None, "_mark_stale", "load_periods", "rebuild_months"]
)
def test_republished_period_rewrites_only_affected_months(lake, last_step):
    old_march_only_row = row("02-20", month=3)
    other_period_row = row("03-31", month=4)
    populate_lake(
        lake,
        row("01-05"),
        old_march_only_row,
        row("03-05"),
        other_period_row,
        row("04-05"),
    )
    unaffected_mtimes = get_file_mtimes(lake.silver, JANUARY, APRIL) | get_file_mtimes(
        lake.bronze, JANUARY, APRIL
    )
    write_landing_file(
        lake.landing_path, MARCH, row("03-06"), row("03-07"), row("05-01")
    )
    if last_step:
        with stop_at(restate, last_step, after=True):
            restate.refresh_republished(lake, MARCH)
    assert restate.refresh_republished(lake, MARCH) == [FEBRUARY, MARCH, MAY]
    assert sorted_column_values(lake.trips(), "pickup_month") == [1, 3, 3, 3, 4, 5]
    assert FEBRUARY not in lake.silver.partitions()
    assert restate.stale_months(lake).partitions() == []
    assert (
        unaffected_mtimes.items()
        <= (get_file_mtimes(lake.silver) | get_file_mtimes(lake.bronze)).items()
    )


@pytest.mark.parametrize("interrupted", [None, "bronze", "silver"])
def test_reissue_updates_deletes_and_inserts_trips(spark, lake, interrupted):
    populate_lake(
        lake,
        row("01-05", file="january", total_amount=1.0),
        row("02-27", file="a", total_amount=2.0, month=3),
        row("03-05", file="a", total_amount=3.0),
        row("03-06", file="a", total_amount=4.0),
        row("03-06", file="b", total_amount=4.0),
    )
    january_mtimes = get_file_mtimes(lake.silver, JANUARY) | get_file_mtimes(
        lake.bronze, JANUARY
    )
    reissues_df = make_bronze_df(
        spark,
        row("03-05", file="a", total_amount=3.5, loaded="07-02"),
        row("03-05", file="a", total_amount=99.0, loaded="07-01"),
        row("04-05", file="never loaded", total_amount=5.0),
    )
    if interrupted:
        with stop_mid_swap(getattr(lake, interrupted)):
            restate.apply_reissues(lake, reissues_df)
    assert restate.apply_reissues(lake, reissues_df) == [FEBRUARY, MARCH, APRIL]
    assert (
        sorted_column_values(lake.bronze.read())
        == sorted_column_values(lake.trips())
        == [1.0, 3.5, 4.0, 5.0]
    )
    assert (
        get_file_mtimes(lake.silver, JANUARY) | get_file_mtimes(lake.bronze, JANUARY)
        == january_mtimes
    )


def test_older_reissue_arriving_late_is_ignored(spark, lake):
    populate_lake(lake, row(total_amount=1.0))
    restate.apply_reissues(
        lake, make_bronze_df(spark, row(total_amount=3.0, loaded="07-03"))
    )
    assert (
        restate.apply_reissues(lake, make_bronze_df(spark, row(loaded="07-02"))) == []
    )
    assert sorted_column_values(lake.trips()) == [3.0]


def test_superseded_load_is_removed_from_bronze_and_silver(lake):
    populate_lake(
        lake,
        row("01-05", file="january", total_amount=1.0),
        row("02-05", loaded="03-01", total_amount=2.0),
        row("03-01", loaded="03-01", total_amount=99.0, month=2),
        *[row("02-05", loaded="03-02", total_amount=amount) for amount in (2.0, 3.0)],
    )
    january_mtimes = get_file_mtimes(lake.silver, JANUARY) | get_file_mtimes(
        lake.bronze, JANUARY
    )
    assert restate.drop_superseded_loads(lake) == [FEBRUARY, MARCH]
    assert (
        sorted_column_values(lake.bronze.read())
        == sorted_column_values(lake.trips())
        == [1.0, 2.0, 3.0]
    )
    assert (
        get_file_mtimes(lake.silver, JANUARY) | get_file_mtimes(lake.bronze, JANUARY)
        == january_mtimes
    )


def test_interrupted_rollback_completes_on_retry(lake):
    reloaded_row = row("02-05", loaded="03-01")
    populate_lake(
        lake,
        row("02-05", loaded="02-28 23:59"),
        reloaded_row,
        row("03-01", loaded="03-02"),
    )
    with stop_mid_swap(lake.bronze):
        restate.roll_back_loads(lake, at("03-01"))
    assert restate.roll_back_loads(lake, at("03-01")) == [FEBRUARY, MARCH]
    assert (
        sorted_column_values(lake.bronze.read(), "month")
        == sorted_column_values(lake.trips(), "pickup_month")
        == [2]
    )


def test_freshness_flags_months_a_rebuild_would_change(spark, lake):
    populate_lake(lake, row("01-05"), row("02-05"), row("03-05"))
    silver.merge_corrections(
        lake, make_bronze_df(spark, row("01-05", total_amount=1.0))
    )
    new_bronze_rows = [row("01-05"), row("02-05", total_amount=2.0), row("04-05")]
    lake.bronze.overwrite(make_bronze_df(spark, *new_bronze_rows))
    assert_same_rows(
        silver.freshness(lake).drop("pickup_year").collect(),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 0, False), (4, 0, 1, False)],
    )


@pytest.mark.parametrize(
    ("stop", "left_to_rewrite"), [("logged", [FEBRUARY, MARCH]), ("swap", [])]
)
def test_latest_corrections_replace_all_trips_with_same_key(
    spark, lake, stop, left_to_rewrite
):
    populate_lake(
        lake,
        row("01-05", total_amount=1.0),
        row("02-05", vendorid=None, total_amount=2.0),
        row("02-05", vendorid=None, total_amount=2.5),
        row("02-06", total_amount=3.0),
    )
    january_mtimes = get_file_mtimes(lake.silver, JANUARY)
    corrections_df = make_bronze_df(
        spark,
        *[
            row("02-05", vendorid=None, total_amount=x, loaded="07-02")
            for x in (7.0, 7.0, -7.0)
        ],
        row("02-05", vendorid=None, total_amount=6.0, loaded="07-01"),
        row("03-05", total_amount=8.0),
        row("01-05", minutes=-1),
    )
    stop_after_logging = stop_at(silver, "log_corrections", after=True)
    with stop_after_logging if stop == "logged" else stop_mid_swap(lake.silver):
        silver.merge_corrections(lake, corrections_df)
    for expected_months in (left_to_rewrite, []):
        assert silver.merge_corrections(lake, corrections_df) == expected_months
        assert sorted_column_values(lake.trips()) == [-7.0, 1.0, 3.0, 7.0, 8.0]
    assert get_file_mtimes(lake.silver, JANUARY) == january_mtimes


def test_later_jobs_preserve_corrections(spark, lake):
    populate_lake(lake, row(total_amount=1.0))
    silver.merge_corrections(
        lake, make_bronze_df(spark, row(total_amount=3.0, loaded="07-03"))
    )
    later_jobs = [
        lambda: silver.merge_corrections(
            lake, make_bronze_df(spark, row(loaded="07-02"))
        ),
        lambda: silver.add_trips(lake, lake.bronze.read()),
        lambda: silver.rebuild_months(lake, [JANUARY]),
        lambda: silver.build_silver(lake),
    ]
    for job in later_jobs:
        job()
        assert sorted_column_values(lake.trips()) == [3.0]


@pytest.mark.parametrize(
    "order", list(permutations(["merge", "reissue", "republish"])), ids="-".join
)
@pytest.mark.parametrize("newest", ["first", "last"])
def test_latest_change_wins_regardless_of_arrival_order(
    spark, lake, monkeypatch, order, newest
):
    amounts = {"merge": 2.0, "reissue": 3.0, "republish": 4.0}
    write_landing_file(
        lake.landing_path, JANUARY, row(total_amount=amounts["republish"])
    )
    (source_file,) = sorted_column_values(lake.landing.scan()[0], SOURCE_FILE)
    populate_lake(lake, row(file=source_file, total_amount=1.0))
    load_dates = sorted(["07-01", "08-01", "09-01"], reverse=newest == "first")
    for change, load_date in zip(order, load_dates):
        update_df = make_bronze_df(
            spark, row(file=source_file, total_amount=amounts[change], loaded=load_date)
        )
        if change == "republish":
            for module in (bronze, restate):
                monkeypatch.setattr(module, "ingestion_time", partial(at, load_date))
            restate.refresh_republished(lake, JANUARY)
        else:
            (silver.merge_corrections if change == "merge" else restate.apply_reissues)(
                lake, update_df
            )
        assert sorted_column_values(lake.trips()) == [
            amounts[order[0] if newest == "first" else change]
        ]
    assert sorted_column_values(silver.freshness(lake), "up_to_date") == [True]


def test_rollback_discards_later_corrections_and_reissues(spark, lake):
    def make_update_df(amount: float, load_date: str):
        return make_bronze_df(spark, row(total_amount=amount, loaded=load_date))

    populate_lake(lake, row(total_amount=1.0))
    restate.apply_reissues(lake, make_update_df(2.0, "07-01"))
    silver.merge_corrections(lake, make_update_df(3.0, "07-15"))
    silver.merge_corrections(lake, make_update_df(999.0, "08-01"))
    assert restate.roll_back_loads(lake, at("08-01")) == [JANUARY]
    assert sorted_column_values(lake.trips()) == [3.0]

    restate.apply_reissues(lake, make_update_df(999.0, "08-02"))
    restate.roll_back_loads(lake, at("08-01"))
    assert sorted_column_values(lake.trips()) == [3.0]
    restate.apply_reissues(lake, make_update_df(2.0, "07-01"))
    assert (
        sorted_column_values(lake.bronze.read()),
        sorted_column_values(lake.trips()),
    ) == ([2.0], [3.0])


def test_fleet_table_stays_in_sync_with_published_lake(spark, lake):
    populate_lake(
        lake, row("01-05", total_amount=1.0), row("02-05", file="b", total_amount=2.0)
    )
    silver.merge_corrections(
        lake, make_bronze_df(spark, row("01-05", total_amount=3.0))
    )
    build_fleets(
        lake, {"yellow": lake.bronze.read(), "green": make_bronze_df(spark, row())}
    )
    unpublished_lake = replace(lake, silver_table=f"{lake.silver_table}_trial")
    correction_df = make_bronze_df(
        spark, row("01-05", total_amount=5.0, loaded="07-01")
    )
    with stop_at(silver, "pass_on_changes"):
        silver.merge_corrections(lake, correction_df)
    assert sorted_column_values(fleet_table(lake).read()) == [2.0, 3.0, 10.0]
    for job in [
        lambda: silver.merge_corrections(lake, correction_df),
        lambda: silver.build_silver(unpublished_lake),
        *[
            lambda: silver.add_trips(
                lake, make_bronze_df(spark, row("01-06", total_amount=4.0))
            )
        ]
        * 2,
        lambda: restate.apply_reissues(
            lake, make_bronze_df(spark, row("03-05", file="b", month=2))
        ),
        lambda: silver.build_silver(lake),
    ]:
        job()
        assert sorted_column_values(fleet_table(lake).read()) == [
            *sorted_column_values(lake.trips()),
            10.0,
        ]


@pytest.mark.parametrize(
    ("module", "step"), [(load, "add_trips"), (silver, "pass_on_additions")]
)
def test_retried_batch_appends_to_fleet_table_once_without_rewriting_files(
    spark, lake, module, step
):
    green_tables = {
        "bronze_table": f"{lake.bronze_table}2",
        "silver_table": f"{lake.silver_table}2",
    }
    green_lake = replace(lake, fleet="green", **green_tables)
    for fleet_lake in (lake, green_lake):
        populate_lake(fleet_lake, row("01-05"), row("02-05"))
        publish_fleet(fleet_lake)
    mtimes_before = get_file_mtimes(fleet_table(lake))
    days = ["01-05", "01-06", "03-05", None]
    batch_df = make_bronze_df(spark, *[row(day, file="b", month=3) for day in days])
    with stop_at(module, step):
        load.load_bronze_batch(green_lake, batch_df)
    load.load_bronze_batch(green_lake, batch_df)
    assert load.load_bronze_batch(green_lake, batch_df).trips == 0
    assert green_lake.bronze.read().count() == 6
    trip_counts_df = fleet_table(lake).read().groupBy("fleet").count()
    assert dict(trip_counts_df.collect()) == {"yellow": 2, "green": 4}
    assert mtimes_before.items() <= get_file_mtimes(fleet_table(lake)).items()


def test_rebuild_and_repeated_merge_do_not_reapply_superseded_corrections(spark, lake):
    def make_rows(amount: float, load_date: str, files: str = "abc") -> list[dict]:
        day_file_pairs = zip(["01-05", "02-05", "03-05"], files)
        return [
            row(day, file=file, total_amount=amount, loaded=load_date)
            for day, file in day_file_pairs
        ]

    populate_lake(lake, *make_rows(1.0, "06-01"))
    corrections_df = make_bronze_df(spark, *make_rows(2.0, "2999-07-01"))
    silver.merge_corrections(lake, corrections_df)
    restate.apply_reissues(
        lake, make_bronze_df(spark, *make_rows(3.0, "2999-08-01", files="a"))
    )
    write_landing_file(lake.landing_path, MARCH, row("03-05", total_amount=4.0))
    restate.refresh_republished(lake, MARCH, dated=at("2999-09-01"))
    assert sorted_column_values(lake.trips()) == [2.0, 3.0, 4.0]
    assert silver.merge_corrections(lake, corrections_df) == []
    silver.build_silver(lake)
    assert sorted_column_values(lake.trips()) == [2.0, 3.0, 4.0]


def test_rebuild_from_empty_bronze_preserves_corrections(spark, lake):
    populate_lake(lake, row(total_amount=1.0))
    silver.merge_corrections(lake, make_bronze_df(spark, row(total_amount=3.0)))
    lake.bronze.drop_partitions([JANUARY])
    assert silver.build_silver(lake) == silver.BuildReport(0, 0)
    assert sorted_column_values(lake.trips()) == [3.0]


def test_summary_is_refreshed_only_for_given_months(spark, lake):
    populate_lake(lake, row("01-05"), row("02-05"), row("03-05"))
    report_table = lake.summary_table(MONTHLY_REPORT)
    store_summary(lake, MONTHLY_REPORT, lake.trips())
    january_mtimes = get_file_mtimes(report_table, JANUARY)
    add_result = silver.add_trips(
        lake, make_bronze_df(spark, row("02-06", total_amount=10.01))
    )
    lake.silver.drop_partitions([MARCH])
    store_summary(lake, MONTHLY_REPORT, lake.trips(), [*add_result.months, MARCH])
    assert_same_rows(
        report_table.read().collect(), [(1, 10.0, 2023, 1), (2, 10.01, 2023, 2)]
    )
    assert get_file_mtimes(report_table, JANUARY) == january_mtimes


def test_jobs_that_change_trips_refresh_configured_summaries(spark, lake):
    lake = replace(lake, summaries=(MONTHLY_REPORT,))
    write_landing_file(lake.landing_path, FEBRUARY, row("03-01", total_amount=4.0))
    jobs = [
        lambda: populate_lake(lake, row("01-05"), row("02-05")),
        lambda: silver.add_trips(
            lake, make_bronze_df(spark, row("04-05", total_amount=2.0))
        ),
        lambda: silver.merge_corrections(
            lake, make_bronze_df(spark, row("01-05", total_amount=3.0))
        ),
        lambda: restate.refresh_republished(lake, FEBRUARY),
    ]
    expected = [
        {1: 10, 2: 10},
        {1: 10, 2: 10, 4: 2},
        {1: 3, 2: 10, 4: 2},
        {1: 3, 3: 4, 4: 2},
    ]
    for job, expected_means in zip(jobs, expected):
        job()
        assert read_monthly_means(lake) == expected_means


def test_retry_completes_missed_summary_refresh(spark, lake):
    lake = replace(lake, summaries=(MONTHLY_REPORT,))
    populate_lake(lake, row("02-27", month=3), row("03-05"))
    reissues_df = make_bronze_df(spark, row("03-05", total_amount=3.0, loaded="07-02"))
    with stop_at(silver, "refresh_summaries"):
        restate.apply_reissues(lake, reissues_df)
    restate.apply_reissues(lake, reissues_df)
    assert read_monthly_means(lake) == {3: 3.0}


def test_summary_can_be_restated_without_modifying_bronze_or_silver(spark, lake):
    lake = replace(lake, summaries=(MONTHLY_REPORT,))
    populate_lake(
        lake, row("01-05", file="january"), row("02-27", month=3), row("03-05")
    )
    report_table = lake.summary_table(MONTHLY_REPORT)
    unaffected_mtimes = (
        get_file_mtimes(lake.bronze)
        | get_file_mtimes(lake.silver)
        | get_file_mtimes(report_table, JANUARY)
    )
    reissues_df = make_bronze_df(spark, row("03-05", total_amount=3.0, loaded="07-02"))
    assert restate.restate_summary(lake, MONTHLY_REPORT, reissues_df) == [
        FEBRUARY,
        MARCH,
    ]
    assert read_monthly_means(lake) == {1: 10.0, 3: 3.0}
    assert (
        get_file_mtimes(lake.bronze)
        | get_file_mtimes(lake.silver)
        | get_file_mtimes(report_table, JANUARY)
        == unaffected_mtimes
    )


def test_monthly_history_uses_latest_version_as_of_each_cutoff(spark):
    bronze_df = make_bronze_df(spark, row(total_amount=1.0, loaded="02-01 00:00"))
    reissues_df = make_bronze_df(
        spark,
        row(total_amount=2.0, loaded="03-01 04:00"),
        row(minutes=-1, loaded="04-20 04:00"),
    )
    cutoffs = [date(2023, 2, 1) + timedelta(days=offset) for offset in range(90)]
    history_df = monthly_history(bronze_df, reissues_df, cutoffs).select(
        "as_of", "mean_total"
    )
    assert dict(history_df.collect()) == {
        cutoff: 1.0 if cutoff <= date(2023, 3, 1) else 2.0
        for cutoff in cutoffs
        if date(2023, 2, 1) < cutoff <= date(2023, 4, 20)
    }
