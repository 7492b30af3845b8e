"""Bronze-to-silver jobs: full builds, rebuilds by pickup month, appends and correction upserts.

The silver (consumption) table holds the cleaned bronze trips with active corrections applied (see
`history`).

Each job starts by validating its input against the lake's "fail" rules and ends by refreshing the
summaries and the combined fleet table. The refresh runs even if the job changed nothing, in case an
earlier run was interrupted before that step.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count

from farelake.functions.clock import on_days, within, within_months
from farelake.functions.counts import count_where, total
from farelake.lake import Lake
from farelake.operators.cleaning import (
    clean_trips,
    rebalance_partitions,
    sort_by_pickup,
    laid_out,
    count_trip_copies,
    filter_valid_rows,
    with_pickup_parts,
)
from farelake.operators.corrections import find_changed_trips, upsert_trips
from farelake.operators.differences import (
    compare_months,
    count_rows_per_day,
    find_new_trips,
)
from farelake.operators.expectations import require_no_failures
from farelake.operators.frames import collect_periods
from farelake.operators.joins import join_null_safe
from farelake.periods import Period, TimeRange
from farelake.plans.fleets import pass_on_additions, pass_on_changes, sync_fleet_months
from farelake.plans.history import (
    apply_active_corrections,
    get_active_corrections,
    log_corrections,
)
from farelake.plans.summaries import refresh_days, refresh_summaries
from farelake.schema import (
    CONSUMPTION_COLUMNS,
    FILE_PERIOD,
    PICKUP,
    PICKUP_DATE,
    PICKUP_MONTH,
    TRIP_KEY,
)
from farelake.sources.scratch import materialize
from farelake.sources.table import build_partition_filter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Counts of bronze rows read and of trips remaining after validation and deduplication."""

    rows_read: int
    rows_kept: int

    @property
    def removed_pct(self) -> float:
        return (
            100 * (self.rows_read - self.rows_kept) / self.rows_read
            if self.rows_read
            else 0.0
        )

    def __str__(self) -> str:
        return f"{self.rows_read} rows read, {self.rows_kept} kept, {self.removed_pct:.2f}% removed"


@dataclass(frozen=True)
class AppendResult:
    """The pickup months in a bronze batch and the number of trips appended to silver."""

    months: list[Period]
    trips: int


def build_silver(lake: Lake) -> BuildReport:
    """Overwrite the silver table from a single scan of bronze.

    Each task pre-aggregates its duplicate and rejected rows, so only trips are shuffled. Row counts
    are observed in the write stage, where Spark accumulates each task's metrics exactly once. This
    keeps the report accurate when executors are lost and earlier stages are retried.
    """
    lake.bronze.recover()
    bronze = lake.bronze.read()
    observation = Observation()
    require_no_failures(bronze, lake.rules)
    trip_counts_df = rebalance_partitions(
        with_pickup_parts(count_trip_copies(bronze, lake.rules))
    )
    trips = (
        trip_counts_df.observe(observation, *_row_count_exprs())
        .filter("reason IS NULL")
        .select(*CONSUMPTION_COLUMNS)
    )
    if (corrections := get_active_corrections(lake)) is not None:
        trips = rebalance_partitions(upsert_trips(materialize(trips), corrections))
    lake.silver.overwrite(sort_by_pickup(trips))
    refresh_summaries(lake)
    sync_fleet_months(lake)
    report = BuildReport(**observation.get)
    log.info("Built %s: %s", lake.silver_table, report)
    return report


def rebuild_months(lake: Lake, months: Collection[Period]) -> None:
    """Rebuild the given pickup months from bronze, dropping any that end up empty.

    Late-arriving rows can be in any file period, and Spark does not push TIMESTAMP_NTZ predicates
    down to Parquet. A scan of just the pickup column therefore finds the relevant periods first,
    and only those are read in full.
    """
    if not months:
        return
    lake.bronze.recover()
    pickup_filter = within_months(PICKUP, months)
    periods = collect_periods(lake.bronze.read().filter(pickup_filter), FILE_PERIOD)
    bronze = lake.bronze.read(periods).filter(pickup_filter)
    require_no_failures(bronze, lake.rules)
    trips = apply_active_corrections(lake, clean_trips(bronze, lake.rules), months)
    lake.silver.replace_partitions(laid_out(trips), months)
    refresh_summaries(lake, months)
    sync_fleet_months(lake, months)
    log.info("Rebuilt %s of %s", ", ".join(map(str, months)), lake.silver_table)


def align_with_window(lake: Lake) -> list[Period]:
    """Add and drop months to match a pickup window shifted by whole months, and return them.

    Bronze may already hold a new month's first trips, previously rejected as outside the window.
    """
    existing_months = {Period(*month) for month in lake.silver.partitions()}
    months = sorted(existing_months.symmetric_difference(lake.rules.window.periods))
    rebuild_months(lake, months)
    return months


def add_trips(lake: Lake, bronze: DataFrame) -> AppendResult:
    """Append the new trips in a bronze batch to silver, counting them during the write.

    Existing trips are read only for the batch's pickup days, and no files are rewritten. Replaying
    a batch after a complete or interrupted run creates no duplicates.
    """
    require_no_failures(bronze, lake.rules)
    valid_df = filter_valid_rows(bronze, lake.rules)
    daily_counts = count_rows_per_day(valid_df)
    months = sorted({Period.of(day) for day in daily_counts})
    new_df = valid_df.distinct()
    if lake.silver.exists():
        if not months:
            return AppendResult([], 0)
        lake.silver.recover()
        new_df = find_new_trips(valid_df, lake.trips_on(daily_counts), daily_counts)
    new_df = rebalance_partitions(
        with_pickup_parts(_exclude_corrected_trips(lake, new_df, months))
    )
    observation = Observation()
    lake.silver.append(
        sort_by_pickup(new_df.observe(observation, count("*").alias("trips")))
    )
    refresh_days(lake, daily_counts)
    pass_on_additions(lake, daily_counts)
    return AppendResult(months, observation.get["trips"])


def count_new_trips(lake: Lake, bronze: DataFrame, previous_bronze: DataFrame) -> int:
    """Count the trips that a bronze batch adds to a silver table built from `previous_bronze`."""
    valid_df = filter_valid_rows(bronze, lake.rules)
    daily_counts = count_rows_per_day(valid_df)
    new_df = find_new_trips(
        valid_df, filter_valid_rows(previous_bronze, lake.rules), daily_counts
    )
    return _exclude_corrected_trips(
        lake, new_df, {Period.of(day) for day in daily_counts}
    ).count()


def merge_corrections(lake: Lake, corrections: DataFrame) -> list[Period]:
    """Upsert corrected bronze rows by trip key and return the rewritten pickup months.

    The latest corrections per key across all merges take precedence, so calls are idempotent and
    order-independent. A month is rewritten only if one of its trips changes.
    """
    require_no_failures(corrections, lake.rules)
    daily_counts = count_rows_per_day(filter_valid_rows(corrections, lake.rules))
    months = {Period.of(day) for day in daily_counts}
    if not months:
        return []
    lake.silver.recover()
    existing_df = lake.trips_on(daily_counts)
    log_corrections(lake, corrections, months)
    active_corrections_df = materialize(
        get_active_corrections(lake, months).filter(on_days(PICKUP, daily_counts))
    )
    changed_months = collect_periods(
        find_changed_trips(existing_df, active_corrections_df), PICKUP_MONTH
    )
    updates_df = active_corrections_df.filter(
        build_partition_filter(PICKUP_MONTH, changed_months)
    )
    lake.silver.rewrite_partitions(
        changed_months, lambda trips: upsert_trips(trips, updates_df), laid_out
    )
    refresh_days(lake, daily_counts)
    pass_on_changes(lake, daily_counts)
    log.info(
        "Corrections changed %d months of %s", len(changed_months), lake.silver_table
    )
    return changed_months


def compute_corrected_trips(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Return the cleaned, corrected trips that a silver build from `bronze` would produce."""
    return apply_active_corrections(lake, clean_trips(bronze, lake.rules))


def freshness(lake: Lake) -> DataFrame:
    """Report whether each pickup month in silver matches a fresh rebuild. Read-only."""
    return compare_months(
        lake.trips(), compute_corrected_trips(lake, lake.bronze.read())
    )


def read_pickup_range(lake: Lake, time_range: TimeRange) -> DataFrame:
    """Read the trips picked up within `time_range`, using partition pruning.

    Filtering on the timestamp alone would cause a full table scan.
    """
    date_filter = col(PICKUP_DATE).between(time_range.first_day, time_range.last_day)
    trips = lake.silver.read(time_range.periods).filter(
        date_filter & within(PICKUP, time_range)
    )
    return trips.select(*CONSUMPTION_COLUMNS)


def _exclude_corrected_trips(
    lake: Lake, trips: DataFrame, months: Collection[Period]
) -> DataFrame:
    if (corrections := get_active_corrections(lake, months)) is None:
        return trips
    return join_null_safe(
        trips, corrections.select(*TRIP_KEY).distinct(), TRIP_KEY, "anti"
    )


def _row_count_exprs() -> tuple[Column, Column]:
    return total("copies").alias("rows_read"), count_where("reason IS NULL").alias(
        "rows_kept"
    )
