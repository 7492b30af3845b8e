"""Test the rows each job reads, shuffles and writes, using Spark task metrics."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, expr, lit, sequence

from farelake import Lake, QualityRules, TimeRange
from farelake.plans import silver
from farelake.plans.fleets import build_fleets, fleet_table, publish_fleet
from farelake.plans.reports import monthly_report, profile_report
from farelake.plans.summaries import MONTHLY_REPORT, SUMMARIES
from farelake.schema import DROPOFF, PICKUP
from farelake.streaming.runner import read_bronze_stream
from farelake.streaming.trips import follow_bronze
from tests.comparison import assert_same_rows
from tests.lakes import get_file_mtimes
from tests.plans import measured, scanned_columns
from tests.rows import (
    FEBRUARY,
    JANUARY,
    make_arrow_table,
    make_bronze_df,
    row,
    write_file,
)

PER_DAY, DAYS = 2000, 59


@pytest.fixture
def busy(spark, lake) -> Lake:
    """Return a lake with `PER_DAY` distinct bronze trips per day in January and February."""
    trip_numbers = explode(sequence(lit(1), lit(PER_DAY * DAYS)))
    shifted_times = {
        name: expr(f"timestampadd(DAY, no % {DAYS}, {name})")
        for name in (PICKUP, DROPOFF)
    }
    df = (
        make_bronze_df(spark, row("01-01 08:00"))
        .withColumn("no", trip_numbers)
        .withColumns(shifted_times)
    )
    lake.bronze.overwrite(df.withColumn("total_amount", col("no") / 100).drop("no"))
    return lake


@pytest.fixture
def default_writers(spark, settings) -> None:
    """Use Spark's default output writer setting, as in a session created outside the library."""
    settings({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")


def test_build_silver_filters_before_shuffle(spark, busy, tmp_path):
    february_lake = replace(
        busy, rules=QualityRules(TimeRange.months(FEBRUARY, FEBRUARY))
    )
    with measured(spark, tmp_path) as metrics:
        report = silver.build_silver(february_lake)
    assert report == silver.BuildReport(DAYS * PER_DAY, 28 * PER_DAY)
    assert metrics.read == report.rows_read
    assert max(metrics.shuffled.values()) <= report.rows_kept + 8


def test_builds_write_one_file_per_partition(settings, busy):
    settings({"spark.sql.shuffle.partitions": "64"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    silver.build_silver(busy)
    build_fleets(busy, dict.fromkeys(["yellow", "green"], busy.bronze.read()))
    assert (
        len(get_file_mtimes(busy.silver)),
        len(get_file_mtimes(fleet_table(busy))),
    ) == (2, 4)


def test_publish_fleet_preserves_layout_without_shuffle(spark, busy, tmp_path):
    silver.build_silver(busy)
    for _ in range(2):
        with measured(spark, tmp_path) as metrics:
            publish_fleet(busy)
        assert metrics.shuffled.total() == 0
        files = sorted(get_file_mtimes(fleet_table(busy)))
        monthly_pickups = [
            pq.ParquetFile(file).read([PICKUP])[PICKUP].to_pylist() for file in files
        ]
        assert list(map(len, monthly_pickups)) == [31 * PER_DAY, 28 * PER_DAY]
        assert all(pickups == sorted(pickups) for pickups in monthly_pickups)


def test_micro_batches_read_about_one_day_per_pass(spark, busy, tmp_path):
    lake = replace(busy, summaries=tuple(SUMMARIES.values()))
    silver.build_silver(lake)
    days = ["01-20", "02-03", "01-20", "01-02", "02-28"]
    for index, day in enumerate(days):
        write_file(
            tmp_path / "inbox" / f"{index}.parquet",
            make_arrow_table([row(f"{day} 09:00")]),
        )
    stream_df = read_bronze_stream(spark, str(tmp_path / "inbox"), files_per_batch=1)
    with measured(spark, tmp_path) as metrics:
        follow_bronze(lake, stream_df, str(tmp_path / "progress")).awaitTermination()
    pass_count = len(days) * (1 + len(SUMMARIES))
    assert metrics.read < 1.1 * pass_count * PER_DAY
    assert lake.trips().count() == DAYS * PER_DAY + len(set(days))
    summary_df = lake.summary_table(MONTHLY_REPORT).read()
    actual_df = summary_df.select("pickup_year", "pickup_month", "trips", "mean_total")
    assert_same_rows(actual_df.collect(), monthly_report(lake).collect())


def test_corrections_join_does_not_shuffle_unaffected_trips(
    spark, settings, busy, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    silver.build_silver(busy)
    corrections_df = make_bronze_df(
        spark, *[row(f"01-{day:02d} 09:00") for day in range(1, 32)]
    )
    january_row_count = 31 * PER_DAY
    # A merge shuffles the month once for the write layout; a rebuild shuffles again to deduplicate.
    with measured(spark, tmp_path) as merge_metrics:
        assert silver.merge_corrections(busy, corrections_df) == [JANUARY]
    with measured(spark, tmp_path) as rebuild_metrics:
        silver.rebuild_months(busy, [JANUARY])
    assert merge_metrics.shuffled.total() < 1.1 * january_row_count
    assert rebuild_metrics.shuffled.total() < 2.1 * january_row_count
    assert busy.trips().count() == DAYS * PER_DAY + 31


@pytest.mark.parametrize("write", ["create", "overwrite", "append", "rewrite"])
def test_bronze_writes_do_not_buffer_rows_in_memory(
    spark, busy, default_writers, tmp_path, write
):
    bronze_df = busy.bronze.read()
    table = replace(busy.bronze, name=f"{busy.bronze_table}_copy")
    if write != "create":
        table.overwrite(bronze_df)
    with measured(spark, tmp_path) as metrics:
        if write == "rewrite":
            table.rewrite_partitions([JANUARY])
        elif write == "append":
            table.append(bronze_df)
        else:
            table.overwrite(bronze_df)
    assert (metrics.written, metrics.task_memory) == (DAYS * PER_DAY, 0)


def test_profile_report_scans_each_table_once(busy):
    silver.build_silver(busy)
    assert len(scanned_columns(profile_report(busy))) == 2
