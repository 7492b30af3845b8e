"""Helpers for reading input tables from a data directory and creating temporary lakes from them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.quoting import string_literal_sql
from farelake.lake import Lake
from farelake.operators.cleaning import clean_trips
from farelake.periods import DEFAULT_WINDOW, Period
from farelake.plans.silver import build_silver
from farelake.session import ensure_local_checkpoint_dir
from farelake.sources.parallel import run_concurrently
from farelake.sources.scratch import create_scratch_folder
from farelake.sources.storage import escape_glob

PUBLISHED_PERIODS = DEFAULT_WINDOW.periods
JANUARY, FEBRUARY, MARCH, APRIL, MAY = PUBLISHED_PERIODS
_PUBLISHED_TABLE_TEMPLATE = "landing_{year}_{month:02d}"

# Prefix for the temporary namespaces created by this process.
_TEMP_NAMESPACE_PREFIX = f"lake_{uuid4().hex}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_local_checkpoint_dir(spark)
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return dict(
        zip(names, run_concurrently(spark, partial(read_table, spark, data_dir), names))
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_reissues")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips, computed from bronze without being materialized."""
    return clean_trips(read_bronze(spark, data_dir))


def published_table_name(period: Period) -> str:
    """Return the name of the table that holds a month's raw published file."""
    return _PUBLISHED_TABLE_TEMPLATE.format(**period._asdict())


def land(
    lake: Lake, data_dir: str, periods: Sequence[Period] = PUBLISHED_PERIODS
) -> list[Period]:
    escaped_dir = str(data_dir).replace("{", "{{").replace("}", "}}")
    return lake.landing.land(
        f"{escaped_dir}/{_PUBLISHED_TABLE_TEMPLATE}.parquet", periods
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with a unique namespace in the shared scratch space."""
    ensure_local_checkpoint_dir(spark)
    folder = create_scratch_folder(spark, "lake")
    namespace = f"{_TEMP_NAMESPACE_PREFIX}_{uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {string_literal_sql((folder / 'tables').qualified())}"
    )
    return Lake(
        spark, (folder / "landing").path, f"{namespace}.bronze", f"{namespace}.trips"
    )


def create_external_lake(
    spark: SparkSession, landing_path: str, storage_format: str
) -> Lake:
    """Create an empty lake with its own external location, so table data outlives the catalog."""
    lake = replace(
        create_empty_lake(spark),
        landing_path=landing_path,
        storage_format=storage_format,
    )
    return replace(lake, location=create_scratch_folder(spark, "tables").path)


def drop_temp_lakes(spark: SparkSession) -> None:
    """Drop the namespaces created by `create_empty_lake` in this process.

    They would otherwise persist in the metastore.
    """
    for namespace in spark.catalog.listDatabases(f"{_TEMP_NAMESPACE_PREFIX}_*"):
        spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")


def create_lake_with_bronze_view(bronze_df: DataFrame) -> Lake:
    """Create a lake whose bronze table is a read-only view of `bronze_df`, without copying data."""
    view_name = f"bronze_{uuid4().hex}"
    bronze_df.createTempView(view_name)
    return replace(create_empty_lake(bronze_df.sparkSession), bronze_table=view_name)


def create_lake_with_bronze_table(bronze_df: DataFrame) -> Lake:
    """Create a lake and write `bronze_df` to its bronze table, for jobs that modify bronze."""
    lake = create_empty_lake(bronze_df.sparkSession)
    lake.bronze.overwrite(bronze_df)
    return lake


def build_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and build its consumption table from the bronze data in `data_dir`."""
    lake = create_lake_with_bronze_view(read_bronze(spark, data_dir))
    build_silver(lake)
    return lake


def build_writable_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a lake like `build_lake`, but with its own writable bronze table."""
    lake = create_lake_with_bronze_table(read_bronze(spark, data_dir))
    build_silver(lake)
    return lake
