"""Restatements of tables and reports: new rules, late-arriving rows, reissues and corrections."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest

from farelake.functions.clock import timestamp
from farelake.functions.money import rounded_sum
from farelake.operators import reissues
from farelake.operators.changes import split_first_and_later_issues
from farelake.operators.cleaning import clean_trips
from farelake.operators.profile import compare_monthly_summaries, monthly_trips
from farelake.operators.rules import QualityRules, Rule
from farelake.periods import TimeRange
from farelake.plans import restate
from farelake.plans.bronze import ingestion_time
from farelake.plans.silver import (
    align_with_window,
    build_silver,
    merge_corrections,
    rebuild_months,
)
from farelake.plans.summaries import MONTHLY_REPORT, store_summary
from farelake.queries.inputs import (
    FEBRUARY,
    MARCH,
    MAY,
    build_lake,
    create_lake_with_bronze_view,
    land,
    read_bronze,
    read_reissues,
    build_writable_lake,
)
from farelake.queries.loading import REPUBLISHED_BRONZE_SQL
from farelake.queries.sql_parts import (
    AMOUNT_SUM,
    AMOUNT_CENTS,
    CLEAN_TRIPS,
    IS_VALID,
    PICKUP_PARTS,
    TRIP_COLUMN_LIST,
    SILVER_COLUMN_LIST,
    SILVER_PROJECTION,
    clean_trips_sql,
    landed,
    rounded_mean,
    same,
)
from farelake.schema import DROPOFF, INGESTED_AT, PICKUP, PICKUP_MONTH, TRIP_KEY
from farelake.sources.scratch import materialize

PLAUSIBLE_LENGTH_RULE = Rule(
    "plausible_length",
    f"{DROPOFF} - {PICKUP} > INTERVAL 24 HOURS OR trip_distance > 500",
)
REPORT_CUTOFFS = [date(2023, month, 1) for month in range(2, 10)]


def silver_rebuild_new_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with an extra quality rule and compare monthly metrics before and after."""
    lake = build_lake(spark, data_dir)
    mean_distance = avg("trip_distance").alias("mean_distance")
    before_df = materialize(monthly_trips(lake.trips(), mean_distance))
    build_silver(replace(lake, rules=lake.rules.plus(PLAUSIBLE_LENGTH_RULE)))
    return compare_monthly_summaries(
        before_df, monthly_trips(lake.trips(), mean_distance)
    )


SILVER_REBUILD_NEW_RULE_SQL = f"""
SELECT pickup_year, pickup_month, count(*) AS trips_before, count(*) FILTER (stays) AS trips_after,
       avg(trip_distance) AS mean_distance_before,
       avg(trip_distance) FILTER (stays) AS mean_distance_after
FROM (SELECT *, tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOURS
                AND coalesce(trip_distance, 0) <= 500 AS stays
      FROM {CLEAN_TRIPS})
GROUP BY ALL
"""


def silver_reprocess_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess February in a silver table that was last built in mid-March."""
    bronze_df = read_bronze(spark, data_dir)
    lake = create_lake_with_bronze_view(bronze_df)
    snapshot_df = bronze_df.filter(col(INGESTED_AT) < timestamp(datetime(2023, 3, 15)))
    lake.silver.overwrite(clean_trips(snapshot_df))
    amount_sum = rounded_sum("total_amount").alias("amount")
    before_df = materialize(monthly_trips(lake.trips(), amount_sum))
    rebuild_months(lake, [FEBRUARY])
    return compare_monthly_summaries(
        before_df, monthly_trips(lake.trips(), amount_sum)
    ).selectExpr(
        *PICKUP_MONTH, "trips_before", "trips_after", "amount_after AS total_amount_sum"
    )


SILVER_REPROCESS_MONTH_SQL = f"""
WITH known AS (FROM yellow_trips WHERE _ingestion_timestamp < TIMESTAMP '2023-03-15'),
stale AS {clean_trips_sql("known")},
final AS (FROM stale WHERE pickup_month <> 2 UNION ALL FROM {CLEAN_TRIPS} WHERE pickup_month = 2)
SELECT pickup_year, pickup_month,
       (SELECT count(*) FROM stale WHERE stale.pickup_month = final.pickup_month) AS trips_before,
       count(*) AS trips_after, {AMOUNT_SUM} AS total_amount_sum
FROM final GROUP BY pickup_year, pickup_month
"""


def silver_move_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the silver table's date window forward one month and compare monthly trip counts."""
    lake = build_lake(spark, data_dir)
    before_df = materialize(monthly_trips(lake.trips()))
    shifted_rules = QualityRules(TimeRange.months(FEBRUARY, MAY.following))
    align_with_window(replace(lake, rules=shifted_rules))
    return compare_monthly_summaries(before_df, monthly_trips(lake.trips()))


SILVER_MOVE_WINDOW_SQL = f"""
SELECT pickup_year, pickup_month, count(*) FILTER (pickup_month <= 5) AS trips_before,
       count(*) FILTER (pickup_month >= 2) AS trips_after
FROM (SELECT DISTINCT {SILVER_PROJECTION}, {PICKUP_PARTS} FROM yellow_trips)
WHERE tpep_dropoff_datetime >= tpep_pickup_datetime AND pickup_year = 2023 AND pickup_month <= 6
GROUP BY ALL
"""


def republished_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh bronze and silver with republished March data and return the silver table."""
    lake = build_writable_lake(spark, data_dir)
    land(lake, data_dir, [MARCH])
    restate.refresh_republished(lake, MARCH)
    return lake.trips()


REPUBLISHED_MONTH_REFRESH_SQL = f"FROM {clean_trips_sql(REPUBLISHED_BRONZE_SQL)}"


def silver_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued rows into the silver table by trip key and return the table."""
    lake = build_lake(spark, data_dir)
    merge_corrections(lake, read_reissues(spark, data_dir))
    return lake.trips()


def _merge_corrections_sql(trips: str, corrections: str) -> str:
    return f"""
WITH newest AS (
    FROM {corrections} WHERE {IS_VALID}
    QUALIFY rank() OVER (PARTITION BY {", ".join(TRIP_KEY)} ORDER BY _ingestion_timestamp DESC) = 1)
SELECT t.* FROM {trips} t ANTI JOIN newest ON {same(TRIP_KEY, "t", "newest")}
UNION ALL FROM {clean_trips_sql("newest")}
"""


SILVER_MERGE_CORRECTIONS_SQL = _merge_corrections_sql(CLEAN_TRIPS, "yellow_reissues")

_LATEST_LOAD_FILTER = """
    QUALIFY rank() OVER (PARTITION BY _source_file ORDER BY _ingestion_timestamp DESC) = 1"""


def _reissued_bronze_sql(predicate: str = "TRUE") -> str:
    return f"""(
        FROM yellow_trips
        WHERE {predicate}
          AND _source_file NOT IN (SELECT _source_file FROM yellow_reissues WHERE {predicate})
        UNION ALL BY NAME (FROM yellow_reissues WHERE {predicate} {_LATEST_LOAD_FILTER}))"""


def silver_replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each reissued file's latest version to bronze and silver; return the silver table."""
    lake = build_writable_lake(spark, data_dir)
    restate.apply_reissues(lake, read_reissues(spark, data_dir))
    return lake.trips()


SILVER_REPLACE_REISSUED_FILES_SQL = f"FROM {clean_trips_sql(_reissued_bronze_sql())}"


def combined_changes_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, reissues and republished March data in order; return the silver table.

    Each file's earliest reissue is merged as corrections, and later reissues replace the file.
    A correction remains in effect unless its file is reissued or its period is republished.
    """
    lake = build_writable_lake(spark, data_dir)
    reissues_df = read_reissues(spark, data_dir)
    corrections_df, later_reissues_df = split_first_and_later_issues(reissues_df)
    merge_corrections(lake, corrections_df)
    restate.apply_reissues(lake, later_reissues_df)
    land(lake, data_dir, [MARCH])
    [max_ts] = reissues_df.agg(
        greatest(F.max(INGESTED_AT), timestamp(ingestion_time()))
    ).first()
    restate.refresh_republished(lake, MARCH, dated=max_ts + timedelta.resolution)
    return lake.trips()


COMBINED_CHANGES_REFRESH_SQL = f"""
WITH issues AS (
    SELECT *, rank() OVER (PARTITION BY _source_file ORDER BY _ingestion_timestamp) > 1 AS is_later
    FROM yellow_reissues),
reissued AS (FROM issues WHERE is_later {_LATEST_LOAD_FILTER}),
bronze AS (
    FROM (FROM yellow_trips ANTI JOIN reissued USING (_source_file) UNION ALL BY NAME FROM reissued)
    WHERE NOT (year = 2023 AND month = 3)
    UNION ALL BY NAME FROM {landed([MARCH])}),
in_force AS (
    FROM issues ANTI JOIN reissued USING (_source_file) WHERE NOT (year = 2023 AND month = 3))
FROM ({_merge_corrections_sql(clean_trips_sql("bronze"), "in_force")})
"""


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly report, refresh months affected by reissues, and compare both versions."""
    lake = create_lake_with_bronze_view(read_bronze(spark, data_dir))
    report_table = lake.summary_table(MONTHLY_REPORT)
    store_summary(lake, MONTHLY_REPORT, clean_trips(lake.bronze.read()))
    before_df = materialize(report_table.read())
    restate.restate_summary(lake, MONTHLY_REPORT, read_reissues(spark, data_dir))
    return compare_monthly_summaries(before_df, report_table.read()).withColumnsRenamed(
        {"mean_total_before": "mean_before", "mean_total_after": "mean_after"}
    )


MONTHLY_REPORT_REFRESH_SQL = f"""
WITH earlier AS (
    SELECT pickup_year, pickup_month, count(*) AS n, {rounded_mean("total_amount")} AS mean_before
    FROM {CLEAN_TRIPS} GROUP BY ALL),
later AS (
    SELECT pickup_year, pickup_month, count(*) AS n, {rounded_mean("total_amount")} AS mean_after
    FROM {clean_trips_sql(_reissued_bronze_sql())} GROUP BY ALL)
SELECT pickup_year, pickup_month, coalesce(earlier.n, 0) AS trips_before,
       coalesce(later.n, 0) AS trips_after, mean_before, mean_after
FROM earlier FULL JOIN later USING (pickup_year, pickup_month)
"""


def monthly_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report as of the first day of each month from February to September."""
    bronze_df = read_bronze(spark, data_dir)
    reissues_df = read_reissues(spark, data_dir)
    return reissues.monthly_history(bronze_df, reissues_df, REPORT_CUTOFFS)


MONTHLY_REPORT_AS_OF_SQL = " UNION ALL ".join(f"""
    SELECT DATE '{day}' AS as_of, pickup_year, pickup_month, count(*) AS trips,
           avg(total_amount) AS mean_total
    FROM {clean_trips_sql(_reissued_bronze_sql(f"_ingestion_timestamp < DATE '{day}'"))}
    GROUP BY pickup_year, pickup_month""" for day in REPORT_CUTOFFS)


def reissue_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row and amount changes for each reissued file without applying them."""
    return reissues.reissue_changes(
        read_bronze(spark, data_dir), read_reissues(spark, data_dir)
    )


REISSUE_ROW_DIFF_SQL = f"""
WITH loaded AS (SELECT _source_file AS source_file, {TRIP_COLUMN_LIST} FROM yellow_trips {_LATEST_LOAD_FILTER}),
issued AS (SELECT _source_file AS source_file, {TRIP_COLUMN_LIST} FROM yellow_reissues {_LATEST_LOAD_FILTER}),
sides AS (
    SELECT -1 AS side, * FROM loaded UNION ALL SELECT 1, * FROM issued
    UNION ALL SELECT 0, * FROM (FROM loaded INTERSECT ALL FROM issued))
SELECT source_file, count(*) FILTER (side = -1) AS old_rows, count(*) FILTER (side = 1) AS new_rows,
       count(*) FILTER (side = 0) AS unchanged_rows, old_rows - unchanged_rows AS removed_rows,
       new_rows - unchanged_rows AS added_rows, sum(side * {AMOUNT_CENTS})::BIGINT AS change_cents
FROM sides GROUP BY source_file HAVING new_rows > 0
"""


def reissue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of inserts and deletes that applies reissues to a silver replica."""
    return reissues.trip_changes(
        read_bronze(spark, data_dir), read_reissues(spark, data_dir)
    )


REISSUE_CHANGE_FEED_SQL = f"""
WITH earlier AS (SELECT {SILVER_COLUMN_LIST} FROM {CLEAN_TRIPS}),
later AS (SELECT {SILVER_COLUMN_LIST} FROM {clean_trips_sql(_reissued_bronze_sql())})
SELECT 'insert' AS change, * FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT 'delete', * FROM (FROM earlier EXCEPT FROM later)
"""


def superseded_load_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only each file's latest load in bronze and silver, and return the bronze table."""
    lake = build_writable_lake(spark, data_dir)
    restate.drop_superseded_loads(lake)
    return lake.bronze_rows()


SUPERSEDED_LOAD_CLEANUP_SQL = f"FROM yellow_trips {_LATEST_LOAD_FILTER}"


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back loads from 15 May onward in bronze and silver, and return the silver table."""
    lake = build_writable_lake(spark, data_dir)
    restate.roll_back_loads(lake, since=datetime(2023, 5, 15))
    return lake.trips()


LOAD_ROLLBACK_SQL = f"""
WITH known AS (FROM yellow_trips WHERE _ingestion_timestamp < TIMESTAMP '2023-05-15')
FROM {clean_trips_sql("known")}
"""
