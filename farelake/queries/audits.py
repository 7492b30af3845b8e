"""Audits for issues the rules miss: unmatched refunds, near-duplicates, overcharges and outages."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import audits
from farelake.operators.cleaning import filter_valid_rows
from farelake.queries.inputs import read_bronze, read_trips
from farelake.queries.sql_parts import (
    AMOUNT_CENTS,
    CLEAN_TRIPS,
    SILVER_COLUMN_LIST,
    same,
)
from farelake.schema import TRIP_KEY


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund with the number of matching original charges."""
    return audits.match_refunds(read_trips(spark, data_dir))


REFUND_MATCHING_SQL = f"""
WITH trips AS (SELECT {SILVER_COLUMN_LIST} FROM {CLEAN_TRIPS})
SELECT refund.*, count(charge.total_amount) AS originals, count(charge.total_amount) > 0 AS matched
FROM trips refund LEFT JOIN trips charge
  ON {same(TRIP_KEY, "refund", "charge")} AND charge.total_amount = -refund.total_amount
WHERE refund.total_amount < 0 GROUP BY ALL
"""


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of likely duplicate trips with consecutive pickups at most a minute apart."""
    return audits.near_duplicates(read_trips(spark, data_dir))


_NEAR_DUPLICATE_KEY = (
    "VendorID, PULocationID, DOLocationID, total_amount, trip_distance"
)
NEAR_DUPLICATE_TRIPS_SQL = f"""
WITH flagged AS (
    SELECT {_NEAR_DUPLICATE_KEY}, tpep_pickup_datetime AS pickup,
           pickup > lag(pickup) OVER ride + INTERVAL 60 SECONDS AS apart
    FROM {CLEAN_TRIPS} WINDOW ride AS (PARTITION BY {_NEAR_DUPLICATE_KEY} ORDER BY pickup)),
numbered AS (
    SELECT *, count(*) FILTER (apart) OVER (PARTITION BY {_NEAR_DUPLICATE_KEY} ORDER BY pickup) AS no
    FROM flagged)
SELECT {_NEAR_DUPLICATE_KEY}, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trips
FROM numbered GROUP BY {_NEAR_DUPLICATE_KEY}, no HAVING trips > 1
"""


def route_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose total amount is a high outlier for their route."""
    valid_df = filter_valid_rows(read_bronze(spark, data_dir))
    return audits.find_overcharged_trips(
        valid_df, audits.route_quartiles(valid_df.distinct())
    ).distinct()


ROUTE_AMOUNT_OUTLIERS_SQL = f"""
WITH charged AS (SELECT *, {AMOUNT_CENTS} AS cents FROM {CLEAN_TRIPS} WHERE total_amount > 0),
routes AS (
    SELECT PULocationID, DOLocationID, count(*) AS route_trips,
           list_sort(list(cents))[(route_trips + 3) // 4] AS q1_cents,
           list_sort(list(cents))[(3 * route_trips + 3) // 4] AS q3_cents
    FROM charged GROUP BY PULocationID, DOLocationID HAVING route_trips >= 5)
SELECT {SILVER_COLUMN_LIST}, route_trips, q1_cents, q3_cents
FROM charged JOIN routes USING (PULocationID, DOLocationID)
WHERE cents > q3_cents + 3 * (q3_cents - q1_cents)
"""


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest gaps between pickups for each vendor."""
    return audits.find_longest_pickup_gaps(read_trips(spark, data_dir))


VENDOR_REPORTING_GAPS_SQL = f"""
WITH gaps AS (
    SELECT *, lag(gap_end) OVER (PARTITION BY VendorID ORDER BY gap_end) AS gap_start
    FROM (SELECT DISTINCT VendorID, tpep_pickup_datetime AS gap_end FROM {CLEAN_TRIPS})),
measured AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1E6 AS gap_seconds
    FROM gaps WHERE VendorID IS NOT NULL AND gap_start IS NOT NULL)
SELECT VendorID,
       (row_number() OVER (PARTITION BY VendorID ORDER BY gap_seconds DESC, gap_start))::INTEGER
           AS gap_rank,
       gap_start, gap_end, gap_seconds
FROM measured QUALIFY gap_rank <= 5
"""
