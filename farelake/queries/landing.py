"""Queries that land, track and validate source files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from farelake.operators import drift, listing
from farelake.operators.frames import union_all
from farelake.queries.inputs import (
    PUBLISHED_PERIODS,
    create_empty_lake,
    land,
    published_table_name,
    read_table,
    read_tables,
)
from farelake.queries.sql_parts import canonical_cast_sql
from farelake.schema import FILE_PERIOD, REQUIRED_COLUMNS, TRIP_COLUMNS
from farelake.sources.table import build_partition_filter

_MONTHLY_TABLES = [published_table_name(period) for period in PUBLISHED_PERIODS]
_INCOMING_TABLES = [*_MONTHLY_TABLES, "green_trips", "fhv_trips"]


def landing_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land three months, then all five, and report each call's actions and the resulting files."""
    lake = create_empty_lake(spark)
    call_reports = []
    for call_no, periods in enumerate(
        [PUBLISHED_PERIODS[:3], PUBLISHED_PERIODS], start=1
    ):
        is_new = build_partition_filter(FILE_PERIOD, land(lake, data_dir, periods))
        call_reports.append(
            lake.landing.contents(periods).select(
                lit(call_no).alias("call_no"),
                *FILE_PERIOD,
                "folder",
                when(is_new, "landed").otherwise("skipped").alias("action"),
                "row_count",
                "column_count",
            )
        )
    return union_all(call_reports)


LANDING_ZONE_LOAD_SQL = " UNION ALL ".join(
    f"""
    SELECT {call_no} AS call_no, {period.year} AS year, {period.month} AS month,
           '{period.folder}' AS folder,
           IF({call_no} = 2 AND {period.month} <= 3, 'skipped', 'landed') AS action,
           (SELECT count(*) FROM {published_table_name(period)}) AS row_count,
           (SELECT count(*) FROM (DESCRIBE {published_table_name(period)}))::INTEGER AS column_count"""
    for call_no, month_count in ((1, 3), (2, 5))
    for period in PUBLISHED_PERIODS[:month_count]
)

_DATA_FILES = r"""(
    SELECT path, part[2] AS dataset, TRY_CAST(part[3][6:] AS INTEGER) AS year,
           TRY_CAST(part[4][7:] AS INTEGER) AS month, part[5] AS file_name, size_bytes, modified_at
    FROM (SELECT *, string_split(path, '/') AS part FROM landing_files)
    WHERE regexp_full_match(path, 'landing/[^/]+/year=\d{4}/month=(0?[1-9]|1[0-2])/[^/]+\.parquet')
)"""


def landing_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing zone's data files, with the dataset and period parsed from each path."""
    return listing.discover_files(read_table(spark, data_dir, "landing_files"))


LANDING_FILE_DISCOVERY_SQL = f"SELECT * EXCLUDE (modified_at) FROM {_DATA_FILES}"


def pending_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files the next run must load, classified as new, changed or retry."""
    files_df = read_table(spark, data_dir, "landing_files")
    return listing.find_pending_files(
        files_df, read_table(spark, data_dir, "ingest_log")
    )


PENDING_LANDING_FILES_SQL = f"""
SELECT f.path, f.size_bytes, f.modified_at,
       CASE WHEN bool_or(status = 'succeeded') THEN 'changed'
            WHEN count(status) > 0 THEN 'retry' ELSE 'new' END AS reason,
       count(*) FILTER (l.size_bytes = f.size_bytes AND l.modified_at = f.modified_at) AS attempts
FROM {_DATA_FILES} f LEFT JOIN ingest_log l ON l.path = f.path
GROUP BY f.path, f.size_bytes, f.modified_at
HAVING count(*) FILTER (
    l.size_bytes = f.size_bytes AND l.modified_at = f.modified_at AND status = 'succeeded') = 0
"""


def landing_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per dataset, flagging months that are missing or have only empty files."""
    return listing.period_coverage(read_table(spark, data_dir, "landing_files"))


LANDING_PERIOD_GAPS_SQL = f"""
WITH files AS (SELECT dataset, 12 * year + month - 1 AS no, size_bytes FROM {_DATA_FILES}),
months AS (SELECT dataset, unnest(generate_series(min(no), max(no))) AS no FROM files GROUP BY 1)
SELECT dataset, (no // 12)::INTEGER AS year, (no % 12 + 1)::INTEGER AS month,
       count(size_bytes) AS file_count, count(*) FILTER (size_bytes = 0) AS empty_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       CASE WHEN file_count = 0 THEN 'missing' WHEN file_count = empty_files THEN 'empty'
            ELSE 'present' END AS status
FROM months LEFT JOIN files USING (dataset, no)
GROUP BY dataset, no
"""


def vanished_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that were loaded but are no longer in the landing zone."""
    files_df = read_table(spark, data_dir, "landing_files")
    return listing.find_missing_files(
        files_df, read_table(spark, data_dir, "ingest_log")
    )


VANISHED_LANDING_FILES_SQL = """
SELECT path, count(*) AS loads, max(started_at) AS last_loaded_at
FROM ingest_log WHERE status = 'succeeded' AND path NOT IN (SELECT path FROM landing_files)
GROUP BY path
"""


def daily_load_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load attempt counts by status, with bytes loaded and the longest duration."""
    return listing.daily_reliability(read_table(spark, data_dir, "ingest_log"))


DAILY_LOAD_RELIABILITY_SQL = """
SELECT started_at::DATE AS run_date, count(*) AS attempts,
       count(*) FILTER (status = 'succeeded') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed, count(*) - count(finished_at) AS never_ended,
       sum(IF(status = 'succeeded', size_bytes, 0))::BIGINT AS bytes_loaded,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1E6 AS longest_seconds
FROM ingest_log GROUP BY ALL
"""


def _columns_sql(tables: list[str]) -> str:
    """Build a subquery that lists each table's column names, column types and row count."""
    schema_queries = [
        f"""SELECT '{table}' AS source, lower(d.column_name) AS column_name,
                   d.column_name AS source_name,
                   CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
                   END AS source_type,
                   (SELECT count(*) FROM {table}) AS row_count
            FROM (DESCRIBE {table}) d""" for table in tables
    ]
    return f"({' UNION ALL '.join(schema_queries)})"


def _cells_sql(tables: list[str]) -> str:
    """Build a subquery that unpivots the tables to one row per non-null value, cast to string."""
    unpivot_queries = [
        f"""SELECT '{table}' AS source, lower(name) AS column_name, value
            FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*))"""
        for table in tables
    ]
    return f"({' UNION ALL '.join(unpivot_queries)})"


_CANONICAL_TYPES = f"(VALUES {', '.join(map(str, TRIP_COLUMNS.items()))}) c(column_name, canonical_type)"


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each monthly file and the canonical schema."""
    return drift.schema_drift(read_tables(spark, data_dir, _MONTHLY_TABLES))


SCHEMA_DRIFT_REPORT_SQL = f"""
SELECT source, column_name, source_name, source_type, canonical_type,
       CASE WHEN source_type IS NULL THEN 'missing' WHEN canonical_type IS NULL THEN 'unknown'
            WHEN source_type = canonical_type THEN 'same_type' ELSE 'retyped' END AS status,
       coalesce(filled, 0) AS non_null_rows
FROM (SELECT unnest({_MONTHLY_TABLES}) AS source, * FROM {_CANONICAL_TYPES})
FULL JOIN {_columns_sql(_MONTHLY_TABLES)} USING (source, column_name)
LEFT JOIN (
    SELECT source, column_name, count(*) AS filled FROM {_cells_sql(_MONTHLY_TABLES)} GROUP BY ALL
) USING (source, column_name)
"""


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in each monthly file that fail to cast to the canonical types."""
    return drift.cast_failures(read_tables(spark, data_dir, _MONTHLY_TABLES))


CAST_FAILURE_REPORT_SQL = f"""
WITH cells AS (
    SELECT source, column_name, value, value IS NOT NULL AND CASE canonical_type
               WHEN 'int' THEN {canonical_cast_sql("value", "int")} IS NULL
               WHEN 'bigint' THEN {canonical_cast_sql("value", "bigint")} IS NULL
               WHEN 'double' THEN {canonical_cast_sql("value", "double")} IS NULL END AS failed
    FROM {_columns_sql(_MONTHLY_TABLES)} JOIN {_CANONICAL_TYPES} USING (column_name)
    LEFT JOIN {_cells_sql(_MONTHLY_TABLES)} USING (source, column_name))
SELECT source, column_name, count(value) AS non_null_rows, count(*) FILTER (failed) AS failed_rows,
       min(value) FILTER (failed) AS smallest_failure
FROM cells GROUP BY ALL
"""


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources have the consumption table's required columns, and what the rest lack."""
    return drift.required_column_report(read_tables(spark, data_dir, _INCOMING_TABLES))


REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH wanted AS (
    SELECT unnest({_INCOMING_TABLES}) AS source, required_column, lower(required_column) column_name
    FROM (SELECT unnest({list(REQUIRED_COLUMNS)}) AS required_column))
SELECT source, required_column, source_name IS NOT NULL AS present,
       row_count - coalesce(filled, 0) AS null_rows,
       bool_and(source_name IS NOT NULL) OVER (PARTITION BY source) AS source_accepted
FROM wanted LEFT JOIN {_columns_sql(_INCOMING_TABLES)} USING (source, column_name)
LEFT JOIN (
    SELECT source, column_name, count(*) AS filled FROM {_cells_sql(_INCOMING_TABLES)} GROUP BY ALL
) USING (source, column_name)
"""
