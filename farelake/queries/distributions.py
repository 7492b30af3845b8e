"""Exact distributions of amounts, distances and routes, with approximations for long histories."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import distributions, estimates
from farelake.operators.cleaning import filter_valid_rows
from farelake.plans.summaries import ROUTE_SKETCHES, store_summary
from farelake.queries.inputs import create_empty_lake, read_bronze, read_trips
from farelake.queries.sql_parts import CLEAN_TRIPS


def zone_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact p50, p90 and p99 of the total amount per month and pickup zone."""
    return distributions.amount_percentiles(read_trips(spark, data_dir))


ZONE_AMOUNT_PERCENTILES_SQL = f"""
SELECT pickup_year, pickup_month, PULocationID, trips, amounts[(50 * trips + 99) // 100] AS p50,
       amounts[(90 * trips + 99) // 100] AS p90, amounts[(99 * trips + 99) // 100] AS p99
FROM (SELECT pickup_year, pickup_month, PULocationID, count(*) AS trips,
             list_sort(list(total_amount)) AS amounts
      FROM {CLEAN_TRIPS} WHERE total_amount IS NOT NULL GROUP BY ALL)
"""


def monthly_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in amount, distance and passenger count."""
    return distributions.monthly_shift(read_trips(spark, data_dir))


MONTHLY_DISTRIBUTION_SHIFT_SQL = f"""
WITH cells AS (
    SELECT pickup_year, pickup_month,
           unnest(['total_amount', 'trip_distance', 'passenger_count']) AS column_name,
           unnest([total_amount, trip_distance, passenger_count]) AS value
    FROM {CLEAN_TRIPS}),
paired AS (
    SELECT column_name, pickup_year, pickup_month + unnest([0, 1]) AS pickup_month,
           unnest([TRUE, FALSE]) AS own, value
    FROM cells WHERE value IS NOT NULL),
shares AS (
    SELECT *, count(*) FILTER (own) OVER (month ORDER BY value) / count(*) FILTER (own) OVER month
              - count(*) FILTER (NOT own) OVER (month ORDER BY value)
                / count(*) FILTER (NOT own) OVER month AS gap
    FROM paired WINDOW month AS (PARTITION BY column_name, pickup_month))
SELECT column_name, pickup_year, pickup_month, count(*) FILTER (own) AS value_count,
       count(*) FILTER (NOT own) AS previous_count, max(abs(gap)) AS max_share_gap
FROM shares GROUP BY ALL HAVING value_count > 0 AND previous_count > 0
"""


def distance_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly distance statistics, clipping extreme outliers that would skew them."""
    return distributions.clipped_distance_stats(read_trips(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of amount and distance per pickup month."""
    return estimates.monthly_quantiles(read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct routes per month and overall."""
    lake = create_empty_lake(spark)
    store_summary(lake, ROUTE_SKETCHES, filter_valid_rows(read_bronze(spark, data_dir)))
    return estimates.distinct_routes(lake.summary_table(ROUTE_SKETCHES).read())


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of trips, with approximate counts."""
    return estimates.frequent_routes(read_trips(spark, data_dir))


def sampled_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly report from a deterministic 10% sample."""
    return estimates.estimate_monthly_summary(read_trips(spark, data_dir))
