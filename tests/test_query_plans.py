"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from farelake import clean_trips
from farelake.plans.reports import hourly_report
from farelake.queries import (
    audits,
    distributions,
    lineage,
    profiles,
    quality,
    reports,
    restating,
)
from farelake.queries.inputs import read_trips
from farelake.schema import SILVER_COLUMNS
from tests.lakes import sorted_column_values, populate_lake
from tests.plans import (
    physical_plan,
    count_shuffled_rows,
    scanned_columns,
    shuffle_partitionings,
)
from tests.rows import MAY, make_bronze_df, row


def test_cleaning_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, ordinary_folder
):
    trips_df = read_trips(spark, ordinary_folder)
    assert scanned_columns(trips_df) == [{name.lower() for name in SILVER_COLUMNS}]
    assert "PushedFilters: [IsNotNull(tpep_" in physical_plan(trips_df)
    assert shuffle_partitionings(trips_df) == ["hashpartitioning"]


def test_hourly_report_prunes_columns_and_partitions(lake):
    populate_lake(lake, row("04-30"), row("05-01"))
    report_df = hourly_report(lake, MAY)
    assert scanned_columns(report_df) == [{"passenger_count", "pickup_hour"}]
    assert ["/pickup_month=5/" in path for path in report_df.inputFiles()] == [True]


def test_sampling_runs_before_shuffle(spark, ordinary_folder):
    plan = physical_plan(distributions.sampled_monthly_average(spark, ordinary_folder))
    assert plan.index("xxhash64") > plan.rindex("Exchange")


@pytest.mark.parametrize(
    "query",
    [
        quality.quality_funnel,
        quality.discard_rate_alert,
        lineage.layer_reconciliation,
        lineage.row_lineage,
        profiles.bronze_column_profile,
        audits.near_duplicate_trips,
        audits.vendor_reporting_gaps,
        reports.daily_zone_trend,
        distributions.approx_frequent_routes,
    ],
)
def test_bronze_is_scanned_once(spark, ordinary_folder, query):
    assert len(scanned_columns(query(spark, ordinary_folder))) == 1


@pytest.mark.parametrize(
    "query",
    [
        profiles.layer_volume,
        reports.weekday_hour_demand,
        reports.daily_zone_trend,
        reports.peak_concurrent_trips,
        restating.monthly_report_as_of,
        audits.refund_matching,
        distributions.monthly_distribution_shift,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_collect_aggregates(
    spark, ordinary_folder, query
):
    plan = physical_plan(query(spark, ordinary_folder))
    assert not re.search("Cartesian|NestedLoop|Python|collect_list|collect_set", plan)


@pytest.mark.parametrize(
    "query",
    [
        audits.near_duplicate_trips,
        audits.vendor_reporting_gaps,
        distributions.monthly_distribution_shift,
        distributions.zone_amount_percentiles,
        reports.daily_zone_trend,
        reports.peak_concurrent_trips,
        reports.top_routes_per_month,
    ],
)
def test_ordered_operations_avoid_single_partition_shuffle(
    spark, ordinary_folder, query
):
    assert set(shuffle_partitionings(query(spark, ordinary_folder))) == {
        "hashpartitioning"
    }


def test_duplicates_and_hot_routes_do_not_skew_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    numbered_df = make_bronze_df(spark, row()).withColumn(
        "no", expr("explode(sequence(1, 30000))")
    )
    amount = expr("IF(no % 3 = 0, 10D, no + 0.5D)")
    trips_df = clean_trips(numbered_df.withColumn("total_amount", amount))
    rows_per_partition = sorted_column_values(
        trips_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(rows_per_partition) < 1.1 * sum(rows_per_partition) / 8
    assert count_shuffled_rows(trips_df) == sum(rows_per_partition) == 20_001
