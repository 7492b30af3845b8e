"""Queries that report rejected rows and monitor data quality over time."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import monitoring
from farelake.operators.frames import collect_periods
from farelake.plans import quality
from farelake.queries.inputs import (
    create_lake_with_bronze_view,
    read_bronze,
    read_zones,
)
from farelake.queries.sql_parts import (
    IS_VALID,
    PICKUP_PARTS,
    REJECTION_REASON,
    SILVER_PROJECTION,
    funnel,
)
from farelake.schema import BRONZE_COLUMNS, CHARGE_COLUMNS, FILE_PERIOD


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by deduplication and by each rule between bronze and consumption."""
    return monitoring.removal_funnel(read_bronze(spark, data_dir))


QUALITY_FUNNEL_SQL = funnel("yellow_trips")


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consumption table, and return the quarantined rows with their rejection reasons."""
    lake = create_lake_with_bronze_view(read_bronze(spark, data_dir))
    quality.build_with_quarantine(lake)
    return quality.quarantine(lake).read().select("reason", *BRONZE_COLUMNS)


QUALITY_QUARANTINE_SQL = (
    f"SELECT {REJECTION_REASON} AS reason, * FROM yellow_trips WHERE reason IS NOT NULL"
)


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with warn, drop and fail expectations, and return the violation count for each."""
    lake = create_lake_with_bronze_view(read_bronze(spark, data_dir))
    quality.validate_and_build(lake, quality.CONTENT_EXPECTATIONS)
    return quality.expectation_results_table(lake).read()


QUALITY_EXPECTATIONS_SQL = """
WITH checks AS (
    SELECT unnest(['times_present', 'duration_not_negative', 'pickup_in_window',
                   'passenger_count_present', 'total_not_negative', 'source_file_present'])
               AS expectation,
           unnest(['drop', 'drop', 'drop', 'warn', 'warn', 'fail']) AS action,
           count(*) AS checked_rows,
           unnest([
               count(*) FILTER (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL),
               count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime),
               count(*) FILTER (
                   tpep_pickup_datetime::DATE NOT BETWEEN '2023-01-01' AND '2023-05-31'),
               count(*) FILTER (passenger_count IS NULL),
               count(*) FILTER (total_amount < 0),
               count(*) FILTER (coalesce(_source_file, '') = '')]) AS violations
    FROM yellow_trips)
SELECT *, IF(checked_rows = 0, 0, 100 * violations / checked_rows) AS violation_pct,
       violations = 0 AS passed
FROM checks
"""


def discard_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discard rate per load date, alerting on deviations from its rolling baseline."""
    return monitoring.discard_alerts(
        monitoring.discard_rates(read_bronze(spark, data_dir))
    )


DISCARD_RATE_ALERT_SQL = f"""
WITH tally AS (
    SELECT _ingestion_timestamp::DATE AS run_date, {SILVER_PROJECTION}, count(*) AS copies
    FROM yellow_trips GROUP BY ALL),
runs AS (
    SELECT run_date, sum(copies)::BIGINT AS rows_in, count(*) FILTER ({IS_VALID}) AS rows_kept,
           100 * (rows_in - rows_kept) / rows_in AS discard_pct
    FROM tally GROUP BY run_date),
compared AS (
    SELECT *, (count(*) OVER history)::INTEGER AS history_runs,
           avg(discard_pct) OVER history AS history_mean,
           stddev_samp(discard_pct) OVER history AS history_stddev
    FROM runs WINDOW history AS (ORDER BY run_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT *, history_runs >= 5 AND abs(discard_pct - history_mean) > 3 * history_stddev
          AND abs(discard_pct - history_mean) > 1 AS alert
FROM compared
"""


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each file period in a separate run, and return the recorded run metrics."""
    bronze_df = read_bronze(spark, data_dir)
    lake = create_lake_with_bronze_view(bronze_df)
    for period in collect_periods(bronze_df, FILE_PERIOD):
        quality.run_with_metrics(lake, period)
    return quality.read_run_metrics(lake)


RUN_METRICS_LOG_SQL = f"""
WITH tally AS (
    SELECT year, month, {SILVER_PROJECTION}, {IS_VALID} AS kept, count(*) AS copies
    FROM yellow_trips GROUP BY ALL)
SELECT year, month, sum(copies)::BIGINT AS rows_in, count(*) FILTER (kept) AS rows_out,
       100 * (rows_in - rows_out) / rows_in AS removed_pct,
       count(*) FILTER (kept AND total_amount < 0) AS negative_totals,
       count(*) FILTER (kept AND passenger_count IS NULL) AS null_passengers,
       min(tpep_pickup_datetime) FILTER (kept) AS first_pickup,
       max(tpep_pickup_datetime) FILTER (kept) AS last_pickup
FROM tally GROUP BY year, month
"""


def late_rows_by_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file period's row distribution by pickup month to show late-arriving data."""
    return monitoring.pickup_lag_distribution(read_bronze(spark, data_dir))


LATE_ROWS_BY_FILE_MONTH_SQL = f"""
SELECT year, month, pickup_year, pickup_month,
       12 * (year - pickup_year) + month - pickup_month AS months_late, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share_pct
FROM (SELECT year, month, {PICKUP_PARTS} FROM yellow_trips)
GROUP BY year, month, pickup_year, pickup_month
"""


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of data quality issue per vendor and file period."""
    return monitoring.vendor_scorecard(
        read_bronze(spark, data_dir), read_zones(spark, data_dir)
    )


_CHARGES_SUM = " + ".join(f"coalesce({name}, 0)" for name in CHARGE_COLUMNS)
VENDOR_QUALITY_SCORECARD_SQL = f"""
SELECT vendorid, year, month, count(*) AS row_count,
       count(*) FILTER (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS null_time,
       count(*) FILTER (tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
       count(*) FILTER (passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (trip_distance = 0) AS zero_distance,
       count(*) FILTER (origin.locationid IS NULL OR destination.locationid IS NULL) unlisted_zone,
       count(*) FILTER (abs(total_amount - ({_CHARGES_SUM})) > 0.005) AS total_mismatch
FROM yellow_trips
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
GROUP BY ALL
"""


def unlisted_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze zone IDs that are missing from the zone lookup table, which may be stale."""
    return monitoring.unlisted_zones(
        read_bronze(spark, data_dir), read_zones(spark, data_dir)
    )


UNLISTED_ZONE_IDS_SQL = """
WITH ends AS (
    SELECT pulocationid AS locationid, TRUE AS is_pickup, _ingestion_timestamp FROM yellow_trips
    UNION ALL SELECT dolocationid, FALSE, _ingestion_timestamp FROM yellow_trips)
SELECT locationid, count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs,
       min(_ingestion_timestamp) AS first_loaded_at, max(_ingestion_timestamp) AS last_loaded_at
FROM ends ANTI JOIN taxi_zones USING (locationid) WHERE locationid IS NOT NULL GROUP BY ALL
"""
