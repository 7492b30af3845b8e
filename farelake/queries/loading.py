"""Full and incremental loads of the bronze and consumption tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from farelake.functions.counts import count_where, total
from farelake.functions.money import rounded_sum
from farelake.operators.profile import compare_monthly_summaries, monthly_trips
from farelake.plans.bronze import build_bronze, load_periods
from farelake.plans.load import (
    backfill,
    load_alerts,
    load_everything,
    load_newest_period,
    load_status,
)
from farelake.queries.inputs import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MAY,
    PUBLISHED_PERIODS,
    build_lake,
    create_empty_lake,
    create_lake_with_bronze_table,
    land,
    read_bronze,
)
from farelake.queries.sql_parts import (
    AMOUNT_SUM,
    CLEAN_TRIPS,
    IS_VALID,
    SILVER_PROJECTION,
    clean_trips_sql,
    landed,
)
from farelake.schema import FILE_PERIOD, PICKUP_MONTH
from farelake.sources.scratch import materialize

REPUBLISHED_BRONZE_SQL = f"""(
    FROM yellow_trips WHERE NOT (year = 2023 AND month = 3) UNION ALL BY NAME FROM {landed([MARCH])}
)"""


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest all five monthly files, and return the bronze table."""
    lake = create_empty_lake(spark)
    land(lake, data_dir)
    build_bronze(lake)
    return lake.bronze_rows()


# Excludes the last two columns (ingestion metadata), which vary between runs.
BRONZE_WITHOUT_ORIGIN_SQL = f"FROM {landed()}"


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consumption table from the bronze rows, and return it."""
    return build_lake(spark, data_dir).trips()


SILVER_BUILD_SQL = f"FROM {CLEAN_TRIPS}"


def landing_to_consumption_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end load of the five monthly files, and return the consumption table."""
    lake = create_empty_lake(spark)
    land(lake, data_dir)
    load_everything(lake)
    return lake.trips()


LANDING_TO_CONSUMPTION_RUN_SQL = f"FROM {clean_trips_sql(landed())}"


def bronze_reload_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load March into an existing bronze table twice, then summarize each file period."""
    lake = create_lake_with_bronze_table(read_bronze(spark, data_dir))
    land(lake, data_dir, [MARCH])
    load_periods(lake, [MARCH])
    load_periods(lake, [MARCH])
    grouped_by_period = lake.bronze.read().groupBy(*FILE_PERIOD)
    return grouped_by_period.agg(
        count("*").alias("row_count"),
        rounded_sum("total_amount").alias("total_amount_sum"),
        count_where("airport_fee IS NULL").alias("null_airport_fees"),
    )


BRONZE_RELOAD_MONTH_SQL = f"""
SELECT year, month, count(*) AS row_count, {AMOUNT_SUM} AS total_amount_sum,
       count(*) - count(airport_fee) AS null_airport_fees
FROM {REPUBLISHED_BRONZE_SQL} GROUP BY ALL
"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the months one by one, keeping new columns; show where the dispatch notes ended up."""
    lake = create_empty_lake(spark)
    for period in land(lake, data_dir):
        load_periods(lake, [period], evolve_schema=True)
    grouped_by_period = lake.bronze.read().groupBy(*FILE_PERIOD)
    return grouped_by_period.agg(
        count("*").alias("row_count"),
        count("dispatch_note").alias("notes"),
        total("char_length(dispatch_note)").alias("note_chars"),
        count("airport_fee").alias("airport_fees"),
    )


BRONZE_SCHEMA_EVOLUTION_SQL = """
SELECT 2023 AS year, month, count(*) AS row_count, count(dispatch_note) AS notes,
       coalesce(sum(length(dispatch_note)), 0)::BIGINT AS note_chars,
       count(airport_fee) AS airport_fees
FROM (SELECT 1 AS month, * FROM landing_2023_01
      UNION ALL BY NAME SELECT 2 AS month, * FROM landing_2023_02
      UNION ALL BY NAME SELECT 3 AS month, * FROM landing_2023_03
      UNION ALL BY NAME SELECT 4 AS month, * FROM landing_2023_04
      UNION ALL BY NAME SELECT 5 AS month, * FROM landing_2023_05)
GROUP BY month
"""


def newest_month_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four months, then the fifth incrementally, and count trips added per pickup month."""
    lake = create_empty_lake(spark)
    land(lake, data_dir, PUBLISHED_PERIODS[:-1])
    load_everything(lake)
    baseline_df = materialize(monthly_trips(lake.trips()))
    land(lake, data_dir, [MAY])
    load_newest_period(lake)
    return compare_monthly_summaries(
        baseline_df, monthly_trips(lake.trips())
    ).selectExpr(
        *PICKUP_MONTH,
        "trips_before",
        "trips_after - trips_before AS trips_added",
        "trips_after",
    )


NEWEST_MONTH_INCREMENT_SQL = f"""
SELECT pickup_year, pickup_month, count(*) FILTER (earlier) AS trips_before,
       count(*) - 2 * trips_before AS trips_added, count(*) FILTER (NOT earlier) AS trips_after
FROM (SELECT TRUE AS earlier, * FROM {clean_trips_sql(landed(PUBLISHED_PERIODS[:-1]))}
      UNION ALL SELECT FALSE, * FROM {clean_trips_sql(landed())})
GROUP BY pickup_year, pickup_month
"""


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill that was interrupted after loading March into bronze."""
    lake = create_empty_lake(spark)
    land(lake, data_dir)
    backfill(lake, [JANUARY, FEBRUARY])
    load_periods(lake, [MARCH])
    backfill(lake, PUBLISHED_PERIODS)
    return load_status(lake)


BACKFILL_RESUME_AFTER_STOP_SQL = f"""
WITH bronze AS MATERIALIZED {landed()}, trips AS MATERIALIZED {clean_trips_sql("bronze")}
SELECT 2023 AS year, no::INTEGER AS month, IF(no <= 2, 1, 2) AS finished_in_attempt,
       (SELECT count(*) FROM bronze WHERE bronze.month = no) AS bronze_rows,
       (SELECT count(*) FROM trips WHERE pickup_month = no) AS silver_rows
FROM range(1, 6) months(no)
"""


def monitored_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full, backfill and incremental loads, and return alerts based on their stored metrics.

    The full load covers January, the backfill February to April, and the incremental load May.
    """
    lake = create_empty_lake(spark)
    land(lake, data_dir, [JANUARY])
    load_everything(lake)
    land(lake, data_dir)
    backfill(lake, PUBLISHED_PERIODS[:-1])
    load_newest_period(lake)
    metric_columns = [
        "rows_in",
        "trips_added",
        "discard_pct",
        "history_mean",
        "history_stddev",
        "alert",
    ]
    return load_alerts(lake).select(*FILE_PERIOD, *metric_columns)


MONITORED_LOAD_RUN_SQL = f"""
WITH bronze AS MATERIALIZED {landed()},
trips AS (SELECT {SILVER_PROJECTION}, min(month) AS first_month FROM bronze WHERE {IS_VALID} GROUP BY ALL),
loads AS (
    SELECT 2023 AS year, no::INTEGER AS month,
           (SELECT count(*) FROM bronze WHERE bronze.month = no) AS rows_in,
           (SELECT count(*) FROM trips WHERE first_month = no) AS trips_added
    FROM range(1, 6) months(no)),
rates AS (
    SELECT *, IF(rows_in = 0, 0, 100 * (rows_in - trips_added) / rows_in) AS discard_pct FROM loads)
SELECT *, avg(discard_pct) OVER earlier AS history_mean,
       stddev_samp(discard_pct) OVER earlier AS history_stddev,
       month > 2 AND abs(discard_pct - history_mean) > greatest(3 * history_stddev, 1) AS alert
FROM rates
WINDOW earlier AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
