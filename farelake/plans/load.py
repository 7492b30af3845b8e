"""Bronze and silver load jobs: full load, backfill and monthly incremental load."""

import logging
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from farelake.functions.clock import timestamp
from farelake.functions.counts import percent
from farelake.lake import Lake
from farelake.operators.frames import explode_rows, single_row_df, collect_periods
from farelake.operators.monitoring import discard_alerts
from farelake.operators.profile import monthly_trips
from farelake.periods import Period
from farelake.plans.bronze import (
    build_bronze,
    ingestion_time,
    load_periods,
    store_files,
)
from farelake.plans.silver import (
    AppendResult,
    BuildReport,
    add_trips,
    build_silver,
    count_new_trips,
)
from farelake.schema import FILE_PERIOD
from farelake.sources.table import Table

log = logging.getLogger(__name__)


def load_everything(lake: Lake) -> BuildReport:
    """Rebuild bronze from the landing zone and, on success, rebuild silver.

    Neither table is modified if a required column is missing from every landed file.
    """
    periods = lake.landing.periods()
    build_bronze(lake, for_publishing=True)
    report = build_silver(lake)
    _log_run(lake, periods, report.rows_read, report.rows_kept)
    _record_finished_periods(
        lake,
        periods,
        _get_next_attempt(lake),
        replacing=finished_periods(lake).partitions(),
    )
    return report


def backfill(lake: Lake, periods: Iterable[Period]) -> list[Period]:
    """Load the given periods that are not marked as finished, oldest first, and return them.

    A period is marked as finished only after both tables are written. Retrying an interrupted
    period is idempotent: its bronze partition is overwritten and only missing trips are appended.

    Metrics are collected during the writes. An interrupted period may already have some trips in
    silver, so its count of added trips is recomputed from bronze instead.
    """
    pending = sorted(set(periods) - set(finished_periods(lake).partitions()))
    if not pending:
        return []
    attempt = _get_next_attempt(lake)
    started = set(lake.bronze.partitions())
    published = started.difference(pending)
    for period in pending:
        rows_in = load_periods(lake, [period], for_publishing=True)
        bronze_df = lake.bronze.read([period])
        trips_added = add_trips(lake, bronze_df).trips
        if period in started:
            trips_added = count_new_trips(lake, bronze_df, lake.bronze.read(published))
        _log_run(lake, [period], rows_in, trips_added)
        _record_finished_periods(lake, [period], attempt)
        published.add(period)
    return pending


def load_newest_period(lake: Lake) -> list[Period]:
    """Run the monthly incremental load for the latest landed period, unless already loaded."""
    landed = lake.landing.periods()
    if skipped := sorted(set(landed[:-1]) - set(finished_periods(lake).partitions())):
        log.warning(
            "Still not loaded, and left to a backfill: %s", ", ".join(map(str, skipped))
        )
    return backfill(lake, landed[-1:])


def load_bronze_batch(lake: Lake, rows: DataFrame) -> AppendResult:
    """Load bronze rows from new files into bronze and silver, bypassing the landing zone.

    Idempotent: replaying a batch only completes the work left by an interrupted run.
    """
    store_files(lake, rows, collect_periods(rows, FILE_PERIOD))
    return add_trips(lake, rows)


def finished_periods(lake: Lake) -> Table:
    """Return the checkpoint table of loaded periods, with attempt number and completion time."""
    return lake.side_table("finished_periods", FILE_PERIOD)


def load_metrics(lake: Lake) -> Table:
    """Return the table that tracks rows read and trips added to silver per loaded period.

    Previously delivered trips count as discarded. A full load writes a single row, stored under
    its latest period and covering all periods from `first_period` onward.
    """
    return lake.side_table("load_metrics", FILE_PERIOD)


def load_alerts(lake: Lake) -> DataFrame:
    """Return `load_metrics` with alerts where the discard rate deviates from all earlier periods.

    An alert requires at least two earlier periods. No trip data is read.
    """
    metrics_df = load_metrics(lake).read()
    return discard_alerts(
        metrics_df, history_runs=None, min_history=2, order_by=FILE_PERIOD
    )


def reset_periods_since(lake: Lake, since: datetime) -> None:
    """Delete checkpoints and metrics for periods finished at or after `since` so they reload."""
    checkpoint_table = finished_periods(lake)
    if checkpoint_table.exists():
        recent_df = checkpoint_table.read().filter(
            col("finished_at") >= timestamp(since)
        )
        periods = collect_periods(recent_df, FILE_PERIOD)
        load_metrics(lake).drop_partitions(periods)
        checkpoint_table.drop_partitions(periods)


def load_status(lake: Lake) -> DataFrame:
    """Return each finished period's attempt, bronze row count and trip count by pickup month."""
    period_cols = list(FILE_PERIOD)
    bronze_counts_df = (
        lake.bronze.read().groupBy(*period_cols).agg(count("*").alias("bronze_rows"))
    )
    silver_counts_df = monthly_trips(lake.trips()).toDF(*period_cols, "silver_rows")
    finished_df = (
        finished_periods(lake).read().select(*period_cols, "finished_in_attempt")
    )
    return (
        finished_df.join(bronze_counts_df, period_cols, "left")
        .join(silver_counts_df, period_cols, "left")
        .fillna(0)
    )


def _get_next_attempt(lake: Lake) -> int:
    checkpoint_table = finished_periods(lake)
    if not checkpoint_table.partitions():
        return 1
    return checkpoint_table.read().agg(F.max("finished_in_attempt")).first()[0] + 1


def _log_run(
    lake: Lake, periods: Sequence[Period], rows_in: int, trips_added: int
) -> None:
    metrics_df = single_row_df(lake.spark).select(
        *[lit(value).alias(name) for name, value in zip(FILE_PERIOD, periods[-1])],
        lit(str(periods[0])).alias("first_period"),
        timestamp(ingestion_time()).alias("loaded_at"),
        lit(rows_in).cast("long").alias("rows_in"),
        lit(trips_added).cast("long").alias("trips_added"),
    )
    discard_pct = percent("rows_in - trips_added", "rows_in")
    load_metrics(lake).replace_partitions(
        metrics_df.withColumn("discard_pct", discard_pct), periods[-1:]
    )


def _record_finished_periods(
    lake: Lake,
    periods: Collection[Period],
    attempt: int,
    replacing: Collection[Period] = (),
) -> None:
    checkpoints_df = single_row_df(lake.spark).select(
        explode_rows(
            {"year": str(year), "month": str(month)} for year, month in periods
        ),
        lit(attempt).alias("finished_in_attempt"),
        timestamp(ingestion_time()).alias("finished_at"),
    )
    finished_periods(lake).replace_partitions(checkpoints_df, replacing)
