"""Data profiling queries for the bronze and consumption tables."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import profile
from farelake.plans.reports import profile_report
from farelake.queries.inputs import build_lake, read_bronze, read_trips
from farelake.queries.sql_parts import CLEAN_TRIPS
from farelake.schema import MEASURES, PICKUP_MONTH, REQUIRED_COLUMNS, TRIP_COLUMNS


def layer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and consumption row counts, with the number and percentage of rows removed."""
    return profile.volume(read_bronze(spark, data_dir), read_trips(spark, data_dir))


LAYER_VOLUME_SQL = f"""
SELECT *, bronze_rows - silver_rows AS removed_rows,
       IF(bronze_rows = 0, 0, 100 * removed_rows / bronze_rows) AS removed_pct
FROM (SELECT (SELECT count(*) FROM yellow_trips) AS bronze_rows, count(*) AS silver_rows
      FROM {CLEAN_TRIPS})
"""


def trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned trips per pickup month, in chronological order."""
    return profile.monthly_trips(read_trips(spark, data_dir)).orderBy(*PICKUP_MONTH)


TRIPS_PER_MONTH_SQL = f"""
SELECT pickup_year, pickup_month, count(*) AS trips FROM {CLEAN_TRIPS} GROUP BY ALL ORDER BY ALL
"""


def measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the cleaned trips' amount, distance and passenger count."""
    return profile.statistics(read_trips(spark, data_dir))


MEASURE_STATISTICS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS count, avg({name}) AS mean,
           stddev_samp({name}) AS stddev, min({name})::DOUBLE AS min, max({name})::DOUBLE AS max
    FROM {CLEAN_TRIPS}""" for name in MEASURES)


def required_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null percentage of each required column in the cleaned trips."""
    return profile.null_percentages(read_trips(spark, data_dir))


REQUIRED_NULL_SHARES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, 100 * (count(*) - count({name})) / nullif(count(*), 0) null_pct
    FROM {CLEAN_TRIPS}""" for name in REQUIRED_COLUMNS)


def top_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payment types by cleaned trip count, in descending order."""
    return profile.most_frequent_values(read_trips(spark, data_dir))


TOP_PAYMENT_TYPES_SQL = f"""
SELECT payment_type, count(*) AS trips FROM {CLEAN_TRIPS}
GROUP BY ALL ORDER BY trips DESC, payment_type NULLS LAST LIMIT 10
"""


def exploratory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consumption table, and return the five profiles above as one long-format table."""
    return profile_report(build_lake(spark, data_dir))


EXPLORATORY_PROFILE_SQL = f"""
SELECT 'volume' AS section, 'all' AS item,
       unnest(['bronze_rows', 'silver_rows', 'removed_rows', 'removed_pct']) AS metric,
       unnest([bronze_rows, silver_rows, removed_rows, removed_pct])::DOUBLE AS value
FROM ({LAYER_VOLUME_SQL})
UNION ALL
SELECT 'months', printf('%04d-%02d', pickup_year, pickup_month), 'trips', trips
FROM ({TRIPS_PER_MONTH_SQL})
UNION ALL
SELECT 'statistics', column_name, unnest(['count', 'mean', 'stddev', 'min', 'max']),
       unnest([count, mean, stddev, min, max])
FROM ({MEASURE_STATISTICS_SQL})
UNION ALL
SELECT 'nulls', column_name, 'null_pct', null_pct FROM ({REQUIRED_NULL_SHARES_SQL})
UNION ALL
SELECT 'payment', coalesce(payment_type::VARCHAR, 'null'), 'trips', trips
FROM ({TOP_PAYMENT_TYPES_SQL})
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, negative and distinct counts and min/max per numeric column and file period."""
    return profile.column_profile(read_bronze(spark, data_dir))


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT year, month, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_rows, count(*) FILTER ({name} < 0) AS negative_rows,
           count(DISTINCT {name}) AS distinct_values,
           min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM yellow_trips GROUP BY year, month"""
    for name, data_type in TRIP_COLUMNS.items()
    if data_type not in ("string", "timestamp_ntz")
)
