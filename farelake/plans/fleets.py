"""A consumption table shared by multiple fleets.

Once a lake has published its fleet to this table, every job that changes its trips also syncs them.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farelake.functions.clock import on_days
from farelake.lake import Lake
from farelake.operators.cleaning import clean_trips, laid_out
from farelake.operators.differences import compare_months
from farelake.operators.expectations import require_no_failures
from farelake.operators.frames import single_row_df, collect_periods, union_all
from farelake.operators.joins import join_null_safe
from farelake.periods import Period
from farelake.plans.history import apply_active_corrections
from farelake.schema import PICKUP_DATE, PICKUP_MONTH, SILVER_COLUMNS
from farelake.sources.table import Table

_FLEET_PARTITION_COLUMNS = ("fleet", *PICKUP_MONTH)


def fleet_table(lake: Lake) -> Table:
    """Return the `all_fleets` table in the consumption table's namespace."""
    namespace, dot, _ = lake.silver_table.rpartition(".")
    return lake.trip_table(f"{namespace}{dot}all_fleets", _FLEET_PARTITION_COLUMNS)


def build_fleets(lake: Lake, records_by_fleet: Mapping[str, DataFrame]) -> None:
    """Replace the given fleets' trips in `fleet_table`, leaving other fleets unchanged.

    `records_by_fleet` maps each fleet to its bronze rows, or to source rows converted with
    `to_canonical_schema`. The lake's own fleet has the lake's corrections applied and is registered
    for future syncs.
    """
    for rows in records_by_fleet.values():
        require_no_failures(rows, lake.rules)
    trips_by_fleet = {
        fleet: clean_trips(rows, lake.rules) for fleet, rows in records_by_fleet.items()
    }
    if lake.fleet in trips_by_fleet:
        trips_by_fleet[lake.fleet] = apply_active_corrections(
            lake, trips_by_fleet[lake.fleet]
        )
    table = fleet_table(lake)
    existing_partitions = [
        partition
        for partition in table.partitions()
        if partition[0] in records_by_fleet
    ]
    table.replace_partitions(_union_fleet_trips(trips_by_fleet), existing_partitions)
    if lake.fleet in trips_by_fleet:
        _register_fleet(lake)


def publish_fleet(lake: Lake) -> None:
    """Copy the consumption table into `fleet_table` and register the fleet for future syncs."""
    _copy_months(lake, None)
    _register_fleet(lake)


def sync_fleet_months(lake: Lake, months: Collection[Period] | None = None) -> None:
    """Copy the given pickup months (default: all) to `fleet_table` if the fleet is published."""
    if _membership_table(lake).exists():
        _copy_months(lake, months)


def pass_on_additions(lake: Lake, days: Collection[date]) -> None:
    """Append new trips for the given days to `fleet_table` if the fleet is published."""
    if not _membership_table(lake).exists():
        return
    join_keys = list(SILVER_COLUMNS)
    new_trips = join_null_safe(
        lake.trips_on(days),
        _read_published_days(lake, days).select(*join_keys),
        join_keys,
        "anti",
    )
    fleet_table(lake).append(_union_fleet_trips({lake.fleet: new_trips}))


def pass_on_changes(lake: Lake, days: Collection[date]) -> None:
    """Run `sync_fleet_months` for the months where the two tables differ on the given days."""
    if not _membership_table(lake).exists():
        return
    comparison = compare_months(_read_published_days(lake, days), lake.trips_on(days))
    if stale_months := collect_periods(
        comparison.filter("NOT up_to_date"), PICKUP_MONTH
    ):
        sync_fleet_months(lake, stale_months)


def _copy_months(lake: Lake, months: Collection[Period] | None) -> None:
    """Copy months to `fleet_table` without a shuffle, as they already have the target layout."""
    table = fleet_table(lake)
    existing_partitions = [
        (fleet, *month)
        for fleet, *month in table.partitions()
        if fleet == lake.fleet and (months is None or tuple(month) in months)
    ]
    trips = lake.silver.read(months).withColumn("fleet", lit(lake.fleet))
    table.replace_partitions(trips, existing_partitions)


def _read_published_days(lake: Lake, days: Collection[date]) -> DataFrame:
    trips = fleet_table(lake).read({(lake.fleet, *Period.of(day)) for day in days})
    return trips.filter(on_days(PICKUP_DATE, days))


def _membership_table(lake: Lake) -> Table:
    return lake.side_table("in_all_fleets")


def _register_fleet(lake: Lake) -> None:
    if not _membership_table(lake).exists():
        _membership_table(lake).overwrite(
            single_row_df(lake.spark).select(lit(lake.fleet).alias("fleet"))
        )


def _union_fleet_trips(trips_by_fleet: Mapping[str, DataFrame]) -> DataFrame:
    fleet_dfs = (
        rows.withColumn("fleet", lit(fleet)) for fleet, rows in trips_by_fleet.items()
    )
    return laid_out(union_all(fleet_dfs), _FLEET_PARTITION_COLUMNS)
