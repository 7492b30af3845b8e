"""Lineage and reconciliation between the bronze and consumption layers.

These operators rely on map-side partial aggregation to handle heavily duplicated rows and huge
files. No step sends all duplicates of a trip or all rows of a file to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct

from farelake.functions.clock import month_label
from farelake.functions.counts import percent, count_where, total
from farelake.functions.hashes import row_hash
from farelake.functions.money import cents_to_bigint_sql, cents
from farelake.operators.cleaning import (
    count_row_copies,
    select_trip_columns,
    filter_valid_rows,
    with_pickup_parts,
)
from farelake.operators.frames import explode_rows
from farelake.operators.joins import LookupTable
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.schema import (
    INGESTED_AT,
    PICKUP,
    PICKUP_MONTH,
    SILVER_COLUMNS,
    SOURCE_FILE,
    TRIP_COLUMNS,
)
from farelake.sources.scratch import materialize

# Find the bronze columns that cannot be recovered from silver because they are dropped or narrowed.
_PRESERVED_COLUMNS = {(name.lower(), dtype) for name, dtype in SILVER_COLUMNS.items()}
_DROPPED_OR_CAST_COLUMNS = [
    name
    for name, dtype in TRIP_COLUMNS.items()
    if (name, dtype) not in _PRESERVED_COLUMNS
]


def trip_lineage(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return each clean trip with its source row and file counts, and its earliest ingestion."""
    per_file = (
        filter_valid_rows(bronze, rules, keep=[SOURCE_FILE, INGESTED_AT])
        .groupBy(*SILVER_COLUMNS, SOURCE_FILE)
        .agg(count("*").alias("copies"), F.min(INGESTED_AT).alias(INGESTED_AT))
    )
    first_load = F.min(struct(INGESTED_AT, SOURCE_FILE))
    return per_file.groupBy(*SILVER_COLUMNS).agg(
        F.sum("copies").alias("source_rows"),
        count("*").alias("source_files"),
        first_load[SOURCE_FILE].alias("first_source_file"),
        first_load[INGESTED_AT].alias("first_ingested_at"),
    )


def reconcile_files(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rejected, duplicate and delivered rows per source file.

    A trip found in several files is attributed to the one loaded first, with ties broken by the
    smallest path.
    """
    loaded_rows = bronze.select(
        SOURCE_FILE, lit(1).alias("loaded"), rules.reason().alias("reason")
    )
    attributed_trips = (
        filter_valid_rows(bronze, rules, keep=[SOURCE_FILE, INGESTED_AT])
        .groupBy(*SILVER_COLUMNS)
        .agg(F.min(struct(INGESTED_AT, SOURCE_FILE))[SOURCE_FILE].alias(SOURCE_FILE))
        .select(SOURCE_FILE, lit(1).alias("credited"))
    )
    return (
        loaded_rows.unionByName(attributed_trips, allowMissingColumns=True)
        .groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            count("loaded").alias("bronze_rows"),
            count("reason").alias("rejected_rows"),
            expr("count(loaded) - count(reason) - count(credited) AS duplicate_rows"),
            count("credited").alias("delivered_trips"),
        )
    )


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Find the groups of rows that deduplication would merge, whether or not they pass the rules.

    `variants` counts the distinct bronze records in a group. More than one means that the rows
    differ in data that the consumption table does not keep, such as the tip.

    Most rows are unique, and counting their 8-byte hashes filters them out cheaply. The rest are
    grouped by their actual values, so a hash collision cannot change the result.
    """
    dedup_keys = list(SILVER_COLUMNS)
    with_detail = bronze.withColumn("detail", struct(*_DROPPED_OR_CAST_COLUMNS))
    hashed_rows = select_trip_columns(with_detail, ["detail", SOURCE_FILE]).withColumn(
        "hash", row_hash(dedup_keys)
    )
    duplicate_hashes = materialize(
        hashed_rows.groupBy("hash").count().filter("count > 1")
    )
    variant_and_file_counts = (
        LookupTable(duplicate_hashes, ["hash"])
        .join(hashed_rows, "semi", key_counts=duplicate_hashes)
        .groupingSets(
            [[*dedup_keys, "detail"], [*dedup_keys, SOURCE_FILE]],
            *dedup_keys,
            "detail",
            SOURCE_FILE,
        )
        .agg(count("*").alias("copies"))
    )
    return (
        variant_and_file_counts.groupBy(*dedup_keys)
        .agg(
            total("copies", where="detail IS NOT NULL").alias("copies"),
            count("detail").alias("variants"),
            count_where("detail IS NULL").alias("source_files"),
        )
        .filter("copies > 1")
    )


def reconcile_layers(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile row counts and cents per pickup month: bronze = rejected + duplicate + silver."""
    row_count_exprs = {
        "bronze": "copies",
        "rejected": "IF(reason IS NULL, 0, copies)",
        "duplicate": "IF(reason IS NULL, copies - 1, 0)",
        "silver": "IF(reason IS NULL, 1, 0)",
    }
    sums = {}
    for category, count_sql in row_count_exprs.items():
        sums[f"{category}_rows"] = total(count_sql)
        sums[f"{category}_cents"] = total(cents_to_bigint_sql(f"{count_sql} * cents"))
    period = coalesce(month_label(*PICKUP_MONTH), lit("unknown"))
    return (
        with_pickup_parts(count_row_copies(bronze, rules))
        .withColumn("cents", cents("total_amount"))
        .groupBy(*PICKUP_MONTH)
        .agg(*[column.alias(name) for name, column in sums.items()])
        .select(period.alias("pickup_period"), *sums)
    )


def reloaded_files(bronze: DataFrame) -> DataFrame:
    """Find files loaded into bronze more than once and count the rows left from earlier loads."""
    loads = bronze.groupBy(SOURCE_FILE, INGESTED_AT).count()
    last_load_rows = max_by("count", INGESTED_AT)
    return (
        loads.groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            count("*").alias("loads"),
            F.min(INGESTED_AT).alias("first_loaded_at"),
            F.max(INGESTED_AT).alias("last_loaded_at"),
            last_load_rows.alias("last_load_rows"),
            (F.sum("count") - last_load_rows).alias("earlier_rows"),
        )
        .filter("loads > 1")
    )


def month_completeness(
    bronze: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    days_after: Sequence[int] = (0, 1, 2, 3, 7, 14, 28),
) -> DataFrame:
    """Count each pickup month's trips loaded by each `days_after` cutoff past month end.

    This shows how long to wait for late-arriving data before treating a monthly report as final.
    """
    first_loads = (
        filter_valid_rows(bronze, rules, keep=[INGESTED_AT])
        .groupBy(*SILVER_COLUMNS)
        .agg(expr(f"datediff(min({INGESTED_AT}), last_day({PICKUP})) AS delay"))
    )
    report_rows = explode_rows(
        {
            "days_after": str(days),
            "known_trips": f"count_if(delay <= {days})",
            "trips": "count(*)",
        }
        for days in days_after
    )
    monthly_counts = (
        with_pickup_parts(first_loads).groupBy(*PICKUP_MONTH).agg(report_rows)
    )
    return monthly_counts.withColumn("known_pct", percent("known_trips", "trips"))
