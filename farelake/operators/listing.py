"""File discovery and load auditing for a landing zone that is too large to list on demand.

These operators read an inventory table with path, size_bytes and modified_at, as exported by object
stores, and a log with one row per file load attempt.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    sequence,
    split,
)

from farelake.functions.clock import month_index, seconds_between, split_month_index
from farelake.functions.counts import count_where, total
from farelake.schema import FILE_PERIOD
from farelake.sources.landing import PERIOD_FOLDER_PATTERN

FILE_VERSION = ["path", "size_bytes", "modified_at"]
_DATA_FILE_PATTERN = rf"^landing/[^/]+/{PERIOD_FOLDER_PATTERN}/[^/]+[.]parquet\z"


def parse_data_file_paths(listing: DataFrame) -> DataFrame:
    """Filter to landing/DATASET/year=YYYY/month=M/NAME.parquet paths and parse their components."""
    files = listing.filter(col("path").rlike(_DATA_FILE_PATTERN)).withColumn(
        "part", split("path", "/")
    )
    return files.selectExpr(
        "path",
        "part[1] AS dataset",
        "TRY_CAST(substring_index(part[2], '=', -1) AS INT) AS year",
        "TRY_CAST(substring_index(part[3], '=', -1) AS INT) AS month",
        "part[4] AS file_name",
        "size_bytes",
        "modified_at",
    )


def discover_files(listing: DataFrame) -> DataFrame:
    """Return the data files found by `parse_data_file_paths`.

    Raises if there are none, since that suggests the listing is wrong.
    """
    files = parse_data_file_paths(listing)
    if files.isEmpty():
        raise FileNotFoundError("The listing of the landing zone has no data file")
    return files.drop("modified_at")


def find_pending_files(listing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the data files whose current version has never been loaded, with the reason.

    The log is aggregated to one row per version and one per path before the joins, so a heavily
    retried file does not cause skew.
    """
    version_status = attempts.groupBy(*FILE_VERSION).agg(
        count("*").alias("attempts"), expr("bool_or(status = 'succeeded') AS loaded")
    )
    path_status = version_status.groupBy("path").agg(
        bool_or("loaded").alias("ever_loaded")
    )
    reason = "CASE ever_loaded WHEN TRUE THEN 'changed' WHEN FALSE THEN 'retry' ELSE 'new' END"
    return (
        parse_data_file_paths(listing)
        .join(version_status, FILE_VERSION, "left")
        .filter("loaded IS NOT TRUE")
        .join(path_status, "path", "left")
        .selectExpr(
            *FILE_VERSION, f"{reason} AS reason", "coalesce(attempts, 0) AS attempts"
        )
    )


def period_coverage(listing: DataFrame) -> DataFrame:
    """Label every month from a dataset's first to its last as 'present', 'empty' or 'missing'."""
    monthly_stats = (
        parse_data_file_paths(listing)
        .groupBy("dataset", month_index(*FILE_PERIOD).alias("landed_month"))
        .agg(
            count("*").alias("file_count"),
            count_where("size_bytes = 0").alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    next_landed_month = lead("landed_month").over(
        Window.partitionBy("dataset").orderBy("landed_month")
    )
    month_range = sequence(
        "landed_month", coalesce(next_landed_month - 1, "landed_month")
    )
    all_months = monthly_stats.withColumn("months", month_range).withColumn(
        "any_month", explode("months")
    )
    metrics = [
        expr(f"IF(any_month = landed_month, {name}, 0) AS {name}")
        for name in ("file_count", "empty_files", "total_bytes")
    ]
    status = "IF(file_count = 0, 'missing', IF(file_count = empty_files, 'empty', 'present'))"
    return all_months.select(
        "dataset", *split_month_index("any_month", FILE_PERIOD), *metrics
    ).withColumn("status", expr(status))


def find_missing_files(listing: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return loaded files that are no longer listed. Rebuilding bronze would lose their data."""
    loaded_files = (
        attempts.filter("status = 'succeeded'")
        .groupBy("path")
        .agg(count("*").alias("loads"), F.max("started_at").alias("last_loaded_at"))
    )
    return loaded_files.join(listing, "path", "anti")


def daily_reliability(attempts: DataFrame) -> DataFrame:
    """Summarize load attempt outcomes and bytes loaded by start date."""
    return attempts.groupBy(col("started_at").cast("date").alias("run_date")).agg(
        count("*").alias("attempts"),
        count_where("status = 'succeeded'").alias("succeeded"),
        count_where("status = 'failed'").alias("failed"),
        count_where("finished_at IS NULL").alias("never_ended"),
        total("size_bytes", where="status = 'succeeded'").alias("bytes_loaded"),
        F.max(seconds_between("started_at", "finished_at")).alias("longest_seconds"),
    )
