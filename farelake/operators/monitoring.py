"""Data quality metrics by rule, load run, vendor and file period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, stddev_samp

from farelake.functions.clock import month_index
from farelake.functions.counts import percent, count_where, total
from farelake.functions.quoting import string_literal_sql
from farelake.operators.cleaning import (
    count_row_copies,
    count_trip_copies,
    with_pickup_parts,
)
from farelake.operators.frames import explode_rows
from farelake.operators.joins import LookupTable
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.schema import (
    CHARGE_COLUMNS,
    DROPOFF,
    FILE_PERIOD,
    INGESTED_AT,
    PICKUP,
    PICKUP_MONTH,
)

# Half a cent: a larger difference between a total and its charges is not a rounding error.
_TOTAL_TOLERANCE = 0.005


def removal_funnel(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Count the rows removed by deduplication and then each drop rule, with a final total row."""
    # SQL expressions for the row count before the first stage and after each stage.
    row_counts = ["coalesce(sum(copies), 0L)", "count(*)"]
    for label in rules.labels:
        row_counts.append(
            f"{row_counts[-1]} - count_if(reason = {string_literal_sql(label)})"
        )
    stages = [
        *zip(["duplicate", *rules.labels], row_counts, row_counts[1:]),
        ("total", row_counts[0], row_counts[-1]),
    ]
    report_rows = explode_rows(
        {
            "stage_no": str(stage_no),
            "stage": string_literal_sql(stage),
            "rows_in": rows_in,
            "rows_removed": f"{rows_in} - ({rows_out})",
            "rows_out": rows_out,
            "all_rows": row_counts[0],
        }
        for stage_no, (stage, rows_in, rows_out) in enumerate(stages, start=1)
    )
    funnel = count_row_copies(bronze, rules).agg(report_rows)
    return funnel.withColumn("removed_pct", percent("rows_removed", "all_rows")).drop(
        "all_rows"
    )


def discard_rates(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Compute rows loaded, trips kept and percent discarded, independently per ingestion date."""
    with_run_date = bronze.withColumn("run_date", col(INGESTED_AT).cast("date"))
    return (
        count_trip_copies(with_run_date, rules, within=["run_date"])
        .groupBy("run_date")
        .agg(
            total("copies").alias("rows_in"),
            count_where("reason IS NULL").alias("rows_kept"),
        )
        .withColumn("discard_pct", percent("rows_in - rows_kept", "rows_in"))
    )


def discard_alerts(
    rates: DataFrame,
    history_runs: int | None = 14,
    min_history: int = 5,
    num_stddevs: float = 3.0,
    min_pct_points: float = 1.0,
    order_by: tuple[str, ...] = ("run_date",),
) -> DataFrame:
    """Add rolling statistics and an anomaly `alert` flag to the output of `discard_rates`.

    A run must deviate by more than both `num_stddevs` standard deviations and `min_pct_points`
    percentage points, so that a low-variance history does not turn noise into alerts. If
    `history_runs` is None, all earlier runs are used. The window processes only one row per run.
    """
    window_start = Window.unboundedPreceding if history_runs is None else -history_runs
    history_window = Window.orderBy(*order_by).rowsBetween(window_start, -1)
    deviation = F.abs(col("discard_pct") - col("history_mean"))
    threshold = greatest(num_stddevs * col("history_stddev"), lit(min_pct_points))
    return rates.withColumns(
        {
            "history_runs": count("*").over(history_window).cast("int"),
            "history_mean": avg("discard_pct").over(history_window),
            "history_stddev": stddev_samp("discard_pct").over(history_window),
        }
    ).withColumn(
        "alert", (col("history_runs") >= max(min_history, 1)) & (deviation > threshold)
    )


def daily_outcomes(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Count rejected (by first violated rule), passed and late rows per ingestion date.

    A row is late if it passes and was picked up before its file's period. Every metric is a plain
    count, so results are additive across batches.
    """
    is_late = month_index(*PICKUP_MONTH) < month_index(*FILE_PERIOD)
    return (
        with_pickup_parts(bronze)
        .withColumns({"reason": rules.reason(), "late": is_late})
        .groupBy(col(INGESTED_AT).cast("date").alias("run_date"))
        .agg(
            count("*").alias("rows_in"),
            *[
                count_where(f"reason = {string_literal_sql(label)}").alias(label)
                for label in rules.labels
            ],
            count_where("reason IS NULL").alias("passed"),
            count_where("reason IS NULL AND late").alias("late_rows"),
        )
    )


def pickup_lag_distribution(bronze: DataFrame) -> DataFrame:
    """Count each file period's rows by pickup month. `months_late` is negative for early rows."""
    return (
        with_pickup_parts(bronze)
        .groupBy(*FILE_PERIOD, *PICKUP_MONTH)
        .agg(count("*").alias("row_count"))
        .withColumn(
            "period_rows", F.sum("row_count").over(Window.partitionBy(*FILE_PERIOD))
        )
        .select(
            *FILE_PERIOD,
            *PICKUP_MONTH,
            (month_index(*FILE_PERIOD) - month_index(*PICKUP_MONTH)).alias(
                "months_late"
            ),
            "row_count",
            percent("row_count", "period_rows").alias("share_pct"),
        )
    )


def vendor_scorecard(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rows failing each quality check per vendor and file period. A row may fail several."""
    enriched = bronze
    for column in ("pulocationid", "dolocationid"):
        zone_lookup = zones.selectExpr(
            f"locationid AS {column}", f"TRUE AS {column}_listed"
        )
        enriched = LookupTable(zone_lookup, [column]).join(enriched, "left")
    charges_sum = " + ".join(f"coalesce({charge}, 0D)" for charge in CHARGE_COLUMNS)
    failure_conditions = {
        "null_time": f"{PICKUP} IS NULL OR {DROPOFF} IS NULL",
        "negative_duration": f"{DROPOFF} < {PICKUP}",
        "null_passengers": "passenger_count IS NULL",
        "zero_distance": "trip_distance = 0",
        "unlisted_zone": "pulocationid_listed IS NULL OR dolocationid_listed IS NULL",
        "total_mismatch": f"abs(total_amount - ({charges_sum})) > {_TOTAL_TOLERANCE}",
    }
    return enriched.groupBy("vendorid", *FILE_PERIOD).agg(
        count("*").alias("row_count"),
        *[
            count_where(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def unlisted_zones(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zone IDs missing from `zones`, with their counts and first and last load times."""
    trip_endpoints = explode_rows(
        [
            {"locationid": "pulocationid", "is_pickup": "TRUE"},
            {"locationid": "dolocationid", "is_pickup": "FALSE"},
        ]
    )
    return (
        bronze.select(INGESTED_AT, trip_endpoints)
        .filter("locationid IS NOT NULL")
        .groupBy("locationid")
        .agg(
            count_where("is_pickup").alias("pickups"),
            count_where("NOT is_pickup").alias("dropoffs"),
            F.min(INGESTED_AT).alias("first_loaded_at"),
            F.max(INGESTED_AT).alias("last_loaded_at"),
        )
        .join(zones, "locationid", "anti")
    )
