"""Lineage and reconciliation of row counts and amounts between bronze and the consumption table."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import lineage
from farelake.queries.inputs import read_bronze
from farelake.queries.sql_parts import (
    AMOUNT_CENTS,
    IS_VALID,
    PICKUP_PARTS,
    TRIP_COLUMN_LIST,
    SILVER_COLUMN_LIST,
    SILVER_PROJECTION,
)

_RANKED_DUPLICATES = f"""(
    SELECT *, {IS_VALID} AS passes,
           row_number() OVER (PARTITION BY {SILVER_COLUMN_LIST} ORDER BY _ingestion_timestamp, _source_file)
               AS copy_no
    FROM (SELECT {SILVER_PROJECTION}, _source_file, _ingestion_timestamp FROM yellow_trips))"""


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip with its first source file and row count before deduplication."""
    return lineage.trip_lineage(read_bronze(spark, data_dir))


ROW_LINEAGE_SQL = f"""
SELECT {SILVER_COLUMN_LIST}, count(*) AS source_rows, count(DISTINCT _source_file) AS source_files,
       min(_source_file) FILTER (copy_no = 1) AS first_source_file,
       min(_ingestion_timestamp) AS first_ingested_at
FROM {_RANKED_DUPLICATES} WHERE passes GROUP BY ALL
"""


def file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and delivered rows per source file."""
    return lineage.reconcile_files(read_bronze(spark, data_dir))


FILE_CONTRIBUTION_SQL = f"""
SELECT _source_file AS source_file, count(*) AS bronze_rows,
       count(*) FILTER (NOT passes) AS rejected_rows,
       count(*) FILTER (passes AND copy_no > 1) AS duplicate_rows,
       count(*) FILTER (passes AND copy_no = 1) AS delivered_trips
FROM {_RANKED_DUPLICATES} GROUP BY ALL
"""


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicate group and whether its source rows are exact duplicates."""
    return lineage.duplicate_groups(read_bronze(spark, data_dir))


DUPLICATE_TRIP_AUDIT_SQL = f"""
SELECT {SILVER_COLUMN_LIST}, count(*) AS copies, count(DISTINCT record) AS variants,
       count(DISTINCT _source_file) AS source_files
FROM (SELECT struct_pack({TRIP_COLUMN_LIST}) AS record, _source_file, {SILVER_PROJECTION} FROM yellow_trips)
GROUP BY ALL HAVING copies > 1
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between bronze and silver for each pickup month."""
    return lineage.reconcile_layers(read_bronze(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
WITH classed AS (
    SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_period,
           {AMOUNT_CENTS} AS cents,
           CASE WHEN NOT passes THEN 'rejected' WHEN copy_no > 1 THEN 'duplicate'
                ELSE 'silver' END AS fate
    FROM {_RANKED_DUPLICATES})
SELECT pickup_period, count(*) AS bronze_rows, sum(cents)::BIGINT AS bronze_cents,
       count(*) FILTER (fate = 'rejected') AS rejected_rows,
       sum(IF(fate = 'rejected', cents, 0))::BIGINT AS rejected_cents,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       sum(IF(fate = 'duplicate', cents, 0))::BIGINT AS duplicate_cents,
       count(*) FILTER (fate = 'silver') AS silver_rows,
       sum(IF(fate = 'silver', cents, 0))::BIGINT AS silver_cents
FROM classed GROUP BY ALL
"""


def reloaded_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files that were loaded into bronze more than once."""
    return lineage.reloaded_files(read_bronze(spark, data_dir))


RELOADED_SOURCE_FILES_SQL = """
SELECT _source_file AS source_file, count(DISTINCT _ingestion_timestamp) AS loads,
       min(_ingestion_timestamp) AS first_loaded_at, max(_ingestion_timestamp) AS last_loaded_at,
       count(*) FILTER (age = 1) AS last_load_rows, count(*) FILTER (age > 1) AS earlier_rows
FROM (SELECT *, rank() OVER (PARTITION BY _source_file ORDER BY _ingestion_timestamp DESC) AS age
      FROM yellow_trips)
GROUP BY ALL HAVING loads > 1
"""


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's trips ingested by month end and up to four weeks later."""
    return lineage.month_completeness(read_bronze(spark, data_dir))


MONTH_COMPLETENESS_SQL = f"""
SELECT pickup_year, pickup_month, days_after,
       count(*) FILTER (
           _ingestion_timestamp < make_date(pickup_year, pickup_month + 1, 1) + days_after
       ) AS known_trips,
       count(*) AS trips, 100 * known_trips / trips AS known_pct
FROM (SELECT {PICKUP_PARTS}, _ingestion_timestamp, unnest([0, 1, 2, 3, 7, 14, 28]) AS days_after
      FROM {_RANKED_DUPLICATES} WHERE passes AND copy_no = 1)
GROUP BY pickup_year, pickup_month, days_after
"""
