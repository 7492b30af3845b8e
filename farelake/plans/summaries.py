"""Materialized aggregates of the silver table, refreshed incrementally by day.

Each day is fully recomputed, so an interrupted refresh is safe to retry.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from farelake.lake import Lake, Summary
from farelake.operators.demand import hourly_zone_totals
from farelake.operators.estimates import daily_route_sketches
from farelake.operators.revenue import daily_amounts, monthly_averages
from farelake.periods import Period
from farelake.schema import PICKUP_DAY, PICKUP_MONTH
from farelake.sources.table import Partition, build_partition_filter

MONTHLY_REPORT = Summary("monthly", daily_amounts, monthly_averages)
HOURLY_TOTALS = Summary("hourly", hourly_zone_totals)
ROUTE_SKETCHES = Summary("route_sketches", daily_route_sketches)

SUMMARIES = {
    summary.name: summary for summary in (MONTHLY_REPORT, HOURLY_TOTALS, ROUTE_SKETCHES)
}


def refresh_summaries(lake: Lake, months: Collection[Period] | None = None) -> None:
    """Recompute the lake's summaries from silver for the given months (default: all)."""
    for summary in lake.summaries:
        store_summary(lake, summary, lake.trips(), months)


def refresh_days(lake: Lake, days: Collection[date]) -> None:
    """Refresh summaries from only the given pickup days. Missing summaries are built in full."""
    for summary in lake.summaries:
        if not _summary_exists(lake, summary):
            store_summary(lake, summary, lake.trips())
        elif days:
            _replace(
                lake,
                summary,
                lake.trips_on(days),
                [(d.year, d.month, d.day) for d in days],
            )


def store_summary(
    lake: Lake,
    summary: Summary,
    trips: DataFrame,
    months: Collection[Period] | None = None,
) -> None:
    """Compute and write a summary of `trips`. If it already exists, `months` limits the refresh."""
    if months is None or not _summary_exists(lake, summary):
        daily_table = lake.daily_table(summary)
        daily_table.overwrite(_aggregate_daily(summary, trips))
        if summary.per_month:
            lake.summary_table(summary).overwrite(summary.per_month(daily_table.read()))
    elif months:
        days = [(*month, day) for month in months for day in range(1, 32)]
        _replace(
            lake,
            summary,
            trips.filter(build_partition_filter(PICKUP_MONTH, months)),
            days,
        )


def _summary_exists(lake: Lake, summary: Summary) -> bool:
    return lake.daily_table(summary).exists() and lake.summary_table(summary).exists()


def _replace(
    lake: Lake, summary: Summary, trips: DataFrame, days: Collection[Partition]
) -> None:
    daily_table = lake.daily_table(summary)
    months = {day[:2] for day in days}
    daily_table.replace_partitions(_aggregate_daily(summary, trips), days)
    if summary.per_month:
        monthly_df = summary.per_month(
            daily_table.read().filter(build_partition_filter(PICKUP_MONTH, months))
        )
        lake.summary_table(summary).replace_partitions(monthly_df, months)


def _aggregate_daily(summary: Summary, trips: DataFrame) -> DataFrame:
    return summary.per_day(trips).hint("rebalance", *PICKUP_DAY)
