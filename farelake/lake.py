"""Configuration for a dataset's three layers, passed as the first argument to every job."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.clock import on_days
from farelake.functions.quoting import quoted
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.periods import Period
from farelake.schema import (
    BRONZE_COLUMNS,
    CONSUMPTION_COLUMNS,
    FILE_PERIOD,
    FLEET_TIME_COLUMNS,
    GENERATED_COLUMNS,
    PICKUP_DATE,
    PICKUP_DAY,
    PICKUP_MONTH,
)
from farelake.sources.landing import LandingZone
from farelake.sources.table import Table


@dataclass(frozen=True)
class Summary:
    """A materialized aggregate, refreshed incrementally by recomputing only changed pickup days.

    `per_day` aggregates trips into rows that each include the `PICKUP_DAY` columns and depend only
    on that day's trips. If set, `per_month` rolls those daily rows up into the final summary.
    """

    name: str
    per_day: Callable[[DataFrame], DataFrame]
    per_month: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Lake:
    """Layer locations, storage settings and data quality rules for a trip dataset.

    * landing: raw source files, organised by the period they were published for;
    * bronze: all source rows conformed to one schema, with lineage, partitioned by that period;
    * silver (the consumption table): cleaned trips, partitioned by pickup month.

    `fleet` determines the timestamp column names in the source files. Every job that modifies the
    consumption table also refreshes the `summaries`. If `location` is set, tables are stored there
    instead of in the catalog's warehouse, and any session can open them using only these settings.
    """

    spark: SparkSession
    landing_path: str | None = None
    bronze_table: str = "bronze.yellow_tripdata"
    silver_table: str = "consumo.yellow_tripdata"
    storage_format: str = "parquet"
    rules: QualityRules = DEFAULT_RULES
    fleet: str = "yellow"
    summaries: tuple[Summary, ...] = ()
    zones_table: str = "taxi_zones"
    location: str | None = None

    def __post_init__(self) -> None:
        if self.fleet not in FLEET_TIME_COLUMNS:
            raise ValueError(
                f"The fleet must be one of {', '.join(FLEET_TIME_COLUMNS)}"
            )

    @property
    def landing(self) -> LandingZone:
        if not self.landing_path:
            raise ValueError("This job needs the path of the landing zone")
        return LandingZone(self.spark, self.landing_path)

    @property
    def bronze(self) -> Table:
        return Table(
            self.spark,
            self.bronze_table,
            FILE_PERIOD,
            self.storage_format,
            root=self.location,
        )

    @property
    def silver(self) -> Table:
        return self.trip_table(self.silver_table, PICKUP_MONTH)

    def trip_table(self, name: str, partition_by: tuple[str, ...]) -> Table:
        return Table(
            self.spark,
            name,
            partition_by,
            self.storage_format,
            GENERATED_COLUMNS,
            self.location,
        )

    def side_table(self, suffix: str, partition_by: tuple[str, ...] = ()) -> Table:
        """Return an auxiliary table named after the consumption table, with the given suffix."""
        return Table(
            self.spark,
            f"{self.silver_table}_{suffix}",
            partition_by,
            root=self.location,
        )

    def summary_table(self, summary: Summary) -> Table:
        return self.side_table(
            summary.name, PICKUP_MONTH if summary.per_month else PICKUP_DAY
        )

    def daily_table(self, summary: Summary) -> Table:
        """Return the table of `per_day` rows (the summary table if there is no monthly rollup)."""
        return self.side_table(
            summary.name + ("_by_day" if summary.per_month else ""), PICKUP_DAY
        )

    def reopen(self) -> None:
        """Register bronze and silver for SQL access if they are missing from the session catalog.

        Jobs do this automatically. No data files are read or rewritten.
        """
        for table in (self.bronze, self.silver):
            table.recover()
            table.require()

    def bronze_rows(self) -> DataFrame:
        """Read bronze in its declared column order, as the catalog puts partition columns last."""
        bronze_df = self.bronze.read()
        extra_columns = [
            quoted(name) for name in bronze_df.columns if name not in BRONZE_COLUMNS
        ]
        return bronze_df.select(*BRONZE_COLUMNS, *extra_columns)

    def trips(self) -> DataFrame:
        """Read the consumption table in its declared column order."""
        return self.silver.read().select(*CONSUMPTION_COLUMNS)

    def trips_on(self, days: Collection[date]) -> DataFrame:
        """Read trips for the given pickup days, skipping files and pages with no matching rows."""
        trips_df = self.silver.read({Period.of(day) for day in days})
        return trips_df.filter(on_days(PICKUP_DATE, days)).select(*CONSUMPTION_COLUMNS)

    def zones(self) -> DataFrame:
        """Return the read-only zone lookup table (locationid, district, zone_name)."""
        return self.spark.table(self.zones_table)
