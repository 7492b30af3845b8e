"""Queries that combine the yellow, green and for-hire fleets."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from farelake.functions.clock import timestamp
from farelake.lake import Lake
from farelake.operators import fleets
from farelake.plans.bronze import to_bronze_rows
from farelake.plans.fleets import build_fleets, fleet_table, publish_fleet
from farelake.plans.load import load_bronze_batch
from farelake.plans.silver import build_silver, merge_corrections
from farelake.queries.inputs import (
    APRIL,
    MAY,
    create_empty_lake,
    read_reissues,
    read_table,
    read_tables,
)
from farelake.queries.restating import SILVER_MERGE_CORRECTIONS_SQL
from farelake.queries.sql_parts import (
    CLEAN_TRIPS,
    clean_trips_sql,
    funnel,
    rounded_mean,
)
from farelake.schema import CONSUMPTION_COLUMNS, FLEET_TIME_COLUMNS
from farelake.sources.parallel import run_concurrently

_GREEN_TRIPS = """(
    SELECT *, lpep_pickup_datetime AS tpep_pickup_datetime,
           lpep_dropoff_datetime AS tpep_dropoff_datetime
    FROM green_trips)"""
_FHV_TRIPS = """(
    SELECT pickup_datetime AS tpep_pickup_datetime, dropoff_datetime AS tpep_dropoff_datetime,
           TRY_CAST(pulocationid AS INTEGER) AS pulocationid,
           TRY_CAST(dolocationid AS INTEGER) AS dolocationid
    FROM fhv_trips UNION ALL BY NAME FROM yellow_trips WHERE FALSE)"""


def _read_fleet_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = read_tables(
        spark, data_dir, [f"{fleet}_trips" for fleet in FLEET_TIME_COLUMNS]
    )
    return {
        fleet: fleets.to_canonical_schema(df, fleet)
        for fleet, df in zip(FLEET_TIME_COLUMNS, tables.values())
    }


def multi_fleet_consumption_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same cleaning rules to all three fleets and return the combined table."""
    lake = create_empty_lake(spark)
    build_fleets(lake, _read_fleet_records(spark, data_dir))
    return fleet_table(lake).read().select("fleet", *CONSUMPTION_COLUMNS)


MULTI_FLEET_CONSUMPTION_BUILD_SQL = f"""
SELECT 'yellow' AS fleet, * FROM {CLEAN_TRIPS}
UNION ALL SELECT 'green', * FROM {clean_trips_sql(_GREEN_TRIPS)}
UNION ALL SELECT 'fhv', * FROM {clean_trips_sql(_FHV_TRIPS)}
"""


def all_fleets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each fleet's incremental batch, then the yellow corrections, to the combined table.

    Each fleet has its own bronze and consumption tables, initially loaded through the end of April.
    """
    shared_lake = create_empty_lake(spark)

    def run_initial_load(fleet: str) -> tuple[Lake, DataFrame]:
        bronze_table = f"{shared_lake.bronze_table}_{fleet}"
        silver_table = f"{shared_lake.silver_table}_{fleet}"
        lake = replace(
            shared_lake,
            fleet=fleet,
            bronze_table=bronze_table,
            silver_table=silver_table,
        )
        initial_df, incremental_df = _split_initial_and_incremental(
            read_table(spark, data_dir, f"{fleet}_trips"), fleet
        )
        lake.bronze.overwrite(initial_df)
        build_silver(lake)
        return lake, incremental_df

    loads_by_fleet = dict(
        zip(
            FLEET_TIME_COLUMNS,
            run_concurrently(spark, run_initial_load, FLEET_TIME_COLUMNS),
        )
    )
    for lake, _ in loads_by_fleet.values():
        publish_fleet(lake)
    for lake, incremental_df in loads_by_fleet.values():
        load_bronze_batch(lake, incremental_df)
    yellow_lake, _ = loads_by_fleet["yellow"]
    merge_corrections(yellow_lake, read_reissues(spark, data_dir))
    return fleet_table(shared_lake).read().select("fleet", *CONSUMPTION_COLUMNS)


ALL_FLEETS_REFRESH_SQL = f"""
SELECT 'yellow' AS fleet, * FROM ({SILVER_MERGE_CORRECTIONS_SQL})
UNION ALL FROM ({MULTI_FLEET_CONSUMPTION_BUILD_SQL}) WHERE fleet <> 'yellow'
"""


def _split_initial_and_incremental(
    df: DataFrame, fleet: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into an initial bronze batch (before May) and an incremental batch (the rest).

    Yellow trips are split by file period. The other fleets have none, so they use dropoff time.
    """
    if fleet == "yellow":
        is_initial = expr(
            f"year < {MAY.year} OR year = {MAY.year} AND month < {MAY.month}"
        )
        return df.filter(is_initial), df.filter(~is_initial)
    _, dropoff_column = FLEET_TIME_COLUMNS[fleet]
    is_initial = (col(dropoff_column) < timestamp(datetime(*MAY, 1))).eqNullSafe(True)
    return (
        to_bronze_rows(df.filter(is_initial), fleet, APRIL, "first delivery"),
        to_bronze_rows(df.filter(~is_initial), fleet, MAY, "increment"),
    )


def all_fleets_may_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return May's trip count and mean passenger count by hour of day across all fleets."""
    trips_df = fleets.clean_fleet_trips(_read_fleet_records(spark, data_dir))
    return fleets.pooled_hourly_passengers(trips_df, MAY)


ALL_FLEETS_MAY_HOURLY_PASSENGERS_SQL = f"""
SELECT pickup_hour AS hora_do_dia, count(*) AS qtd_corridas,
       count(passenger_count) AS counted_trips,
       {rounded_mean("passenger_count")} AS media_passenger_count
FROM ({MULTI_FLEET_CONSUMPTION_BUILD_SQL}) WHERE pickup_month = 5 GROUP BY ALL ORDER BY ALL
"""


def fleet_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's trip count and the yellow fleet's share by month and pickup zone."""
    return fleets.zone_shares(
        fleets.clean_fleet_trips(_read_fleet_records(spark, data_dir))
    )


FLEET_SHARE_BY_ZONE_SQL = f"""
SELECT pickup_year, pickup_month, PULocationID, count(*) FILTER (fleet = 'yellow') AS yellow_count,
       count(*) FILTER (fleet = 'green') AS green_count,
       count(*) FILTER (fleet = 'fhv') AS fhv_count,
       100 * yellow_count / count(*) AS yellow_share_pct
FROM ({MULTI_FLEET_CONSUMPTION_BUILD_SQL}) GROUP BY pickup_year, pickup_month, PULocationID
"""


def fleet_quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication and by each quality rule, per fleet."""
    return fleets.fleet_funnels(_read_fleet_records(spark, data_dir))


FLEET_QUALITY_FUNNEL_SQL = f"""
SELECT 'yellow' AS fleet, * FROM ({funnel("yellow_trips")})
UNION ALL SELECT 'green', * FROM ({funnel(_GREEN_TRIPS)})
UNION ALL SELECT 'fhv', * FROM ({funnel(_FHV_TRIPS)})
"""
