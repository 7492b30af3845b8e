"""Cast, validate and deduplicate bronze rows to produce clean trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, day, isnull, month, when, year

from farelake.operators.conform import conform, require_columns
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.schema import PICKUP, PICKUP_DAY, PICKUP_MONTH, SILVER_COLUMNS


def select_trip_columns(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project all rows onto the typed silver columns, plus the bronze columns in `keep`."""
    require_columns(bronze)
    return conform(bronze, SILVER_COLUMNS, keep)


def filter_valid_rows(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return rows that pass the rules, projected as in `select_trip_columns`. Keeps duplicates."""
    require_columns(bronze)
    return conform(bronze.filter(rules.passes()), SILVER_COLUMNS, keep)


def with_pickup_parts(df: DataFrame) -> DataFrame:
    """Add the year, month and hour of the wall-clock pickup time."""
    return df.selectExpr(
        "*",
        f"year({PICKUP}) AS pickup_year",
        f"month({PICKUP}) AS pickup_month",
        f"hour({PICKUP}) AS pickup_hour",
    )


def pickup_day() -> list[Column]:
    """Return the column expressions for `PICKUP_DAY`."""
    return [
        part(PICKUP).alias(name) for part, name in zip((year, month, day), PICKUP_DAY)
    ]


def rebalance_partitions(
    trips: DataFrame, partition_by: Sequence[str] = PICKUP_MONTH
) -> DataFrame:
    """Rebalance by the partition columns so that file count depends on data size, not task count.

    Spark splits a large month across several tasks and coalesces small months into one.
    """
    return trips.hint("rebalance", *partition_by)


def sort_by_pickup(
    trips: DataFrame, partition_by: Sequence[str] = PICKUP_MONTH
) -> DataFrame:
    """Sort within partitions by pickup time so that each day spans few pages in the output files."""
    return trips.sortWithinPartitions(*partition_by, PICKUP)


def laid_out(trips: DataFrame, partition_by: Sequence[str] = PICKUP_MONTH) -> DataFrame:
    """Rebalance and sort trips for writing."""
    return sort_by_pickup(rebalance_partitions(trips, partition_by), partition_by)


def clean_trips(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid, deduplicated trips for the silver table.

    Deduplication runs after the projection, so rows that differ only in a dropped column become
    one trip. The single shuffle is keyed on all nine columns and follows map-side deduplication,
    so neither a busy zone nor a heavily duplicated row causes skew.
    """
    return with_pickup_parts(filter_valid_rows(bronze, rules).distinct())


def rejected_rows(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the bronze rows that fail a rule, unchanged except for a leading `reason` column."""
    return bronze.select(rules.reason().alias("reason"), "*").filter(
        "reason IS NOT NULL"
    )


def count_row_copies(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct `select_trip_columns` row with its `reason` and number of `copies`.

    Rows with a null reason are the clean trips. `copies` sums to the input row count, so a single
    pass accounts for every bronze row. The `within` columns are added to the grouping key.
    """
    require_columns(bronze)
    df = conform(
        bronze.withColumn("reason", rules.reason()), SILVER_COLUMNS, [*within, "reason"]
    )
    return df.groupBy(*df.columns).agg(_copy_count())


def count_trip_copies(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Like `count_row_copies`, but null out rejected rows' values so they aggregate map-side."""
    require_columns(bronze)
    df = conform(
        bronze.withColumn("reason", rules.reason()), SILVER_COLUMNS, [*within, "reason"]
    )
    masked_cols = [
        when(isnull("reason"), col(name)).alias(name) for name in SILVER_COLUMNS
    ]
    return (
        df.select(*masked_cols, *within, "reason")
        .groupBy(*df.columns)
        .agg(_copy_count())
    )


def pickup_months(bronze: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct silver table months that the valid rows belong to."""
    return (
        bronze.filter(rules.passes())
        .select(*pickup_day())
        .select(*PICKUP_MONTH)
        .distinct()
    )


def _copy_count() -> Column:
    return count("*").alias("copies")
