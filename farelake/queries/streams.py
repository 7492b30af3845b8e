"""Queries that replay stored rows through the streaming jobs, with a restart from checkpoint."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from farelake.functions.clock import timestamp
from farelake.lake import Lake, Summary
from farelake.plans.bronze import ingestion_time
from farelake.plans.summaries import HOURLY_TOTALS, MONTHLY_REPORT
from farelake.queries.inputs import (
    PUBLISHED_PERIODS,
    build_lake,
    create_empty_lake,
    land,
    read_bronze,
    read_reissues,
)
from farelake.queries.loading import SILVER_BUILD_SQL
from farelake.queries.reports import MONTHLY_AVERAGE_TOTAL_SQL
from farelake.queries.restating import SILVER_MERGE_CORRECTIONS_SQL
from farelake.queries.sql_parts import CLEAN_TRIPS, REJECTION_REASON, landed
from farelake.schema import (
    FILE_PERIOD,
    INGESTED_AT,
    PICKUP_DAY,
    PICKUP_MONTH,
    TRIP_COLUMNS,
)
from farelake.sources.scratch import create_scratch_folder
from farelake.streaming.landing import watch_landing_zone
from farelake.streaming.monitor import (
    count_outcomes,
    daily_metrics_table,
    quarantine_rejects,
)
from farelake.streaming.runner import read_bronze_stream
from farelake.streaming.trips import follow_bronze, follow_corrections

StreamJob = Callable[[Lake, DataFrame, str], StreamingQuery]

_RESTART_CUTOFF = datetime(2023, 4, 15)


def replay(
    lake: Lake, df: DataFrame, first_run_filter: Column, *jobs: StreamJob
) -> None:
    """Stream bronze rows matching `first_run_filter` to the jobs, then restart them on the rest."""
    folder = create_scratch_folder(lake.spark, "replay")
    input_folder = folder / "inbox"
    for batch_df in (
        df.filter(first_run_filter),
        df.filter(~first_run_filter.eqNullSafe(True)),
    ):
        batch_df.write.parquet(input_folder.path, mode="append")
        stream_df = read_bronze_stream(lake.spark, input_folder.pattern)
        for query in [
            job(lake, stream_df, (folder / job.__name__).path) for job in jobs
        ]:
            query.awaitTermination()


def _replay_bronze(lake: Lake, data_dir: str, *jobs: StreamJob) -> None:
    is_before_cutoff = col(INGESTED_AT) < timestamp(_RESTART_CUTOFF)
    replay(lake, read_bronze(lake.spark, data_dir), is_before_cutoff, *jobs)


def _run_summary_stream(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    lake = replace(create_empty_lake(spark), summaries=(summary,))
    _replay_bronze(lake, data_dir, follow_bronze)
    return lake.summary_table(summary).read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing zone in three streaming runs: two months, no new files, then three more."""
    lake = create_empty_lake(spark)
    checkpoint = create_scratch_folder(spark, "checkpoint")
    load_run = lit(0)
    for new_periods in (PUBLISHED_PERIODS[:2], [], PUBLISHED_PERIODS[2:]):
        land(lake, data_dir, new_periods)
        load_run += (col(INGESTED_AT) >= timestamp(ingestion_time())).cast("int")
        watch_landing_zone(lake, checkpoint.path).awaitTermination()
    return lake.bronze.read().select(
        *TRIP_COLUMNS, *FILE_PERIOD, load_run.alias("load_run")
    )


STREAM_BRONZE_INGEST_SQL = f"SELECT *, IF(month <= 2, 1, 3) AS load_run FROM {landed()}"


def stream_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows into a new silver table and return the table."""
    lake = create_empty_lake(spark)
    _replay_bronze(lake, data_dir, follow_bronze)
    return lake.trips()


STREAM_SILVER_BUILD_SQL = SILVER_BUILD_SQL


def stream_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reissued rows into silver out of order (newer rows first) and return the table."""
    lake = build_lake(spark, data_dir)
    is_recent = col(INGESTED_AT) >= timestamp(_RESTART_CUTOFF)
    replay(lake, read_reissues(spark, data_dir), is_recent, follow_corrections)
    return lake.trips()


STREAM_MERGE_CORRECTIONS_SQL = SILVER_MERGE_CORRECTIONS_SQL


def stream_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored monthly report from the bronze stream and return it."""
    summary_df = _run_summary_stream(spark, data_dir, MONTHLY_REPORT)
    report_df = summary_df.select(*PICKUP_MONTH, "trips", "mean_total")
    return report_df.toDF("ano", "mes", "qtd_corridas", "media_total_amount").orderBy(
        "ano", "mes"
    )


STREAM_MONTHLY_AVERAGE_SQL = MONTHLY_AVERAGE_TOTAL_SQL


def stream_hourly_zone_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the totals per hour and zone from the bronze stream and return them."""
    return _run_summary_stream(spark, data_dir, HOURLY_TOTALS).drop(*PICKUP_DAY)


STREAM_HOURLY_ZONE_PASSENGERS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, PULocationID, count(*) AS trips,
       count(passenger_count) AS counted_trips,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM {CLEAN_TRIPS} GROUP BY ALL
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze rows through the quality monitor and return its counts per ingestion date."""
    lake = create_empty_lake(spark)
    _replay_bronze(lake, data_dir, count_outcomes, quarantine_rejects)
    return daily_metrics_table(lake).read()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT _ingestion_timestamp::DATE AS run_date, count(*) AS rows_in,
       count(*) FILTER (reason = 'null_time') AS null_time,
       count(*) FILTER (reason = 'negative_duration') AS negative_duration,
       count(*) FILTER (reason = 'outside_window') AS outside_window,
       count(*) FILTER (reason IS NULL) AS passed,
       count(*) FILTER (reason IS NULL AND tpep_pickup_datetime < make_date(year, month, 1))
           AS late_rows
FROM (SELECT *, {REJECTION_REASON} AS reason FROM yellow_trips) GROUP BY ALL
"""
