"""Compare two sets of trips to find new trips and stale months."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from farelake.functions.clock import on_days
from farelake.functions.hashes import checksum, row_hash
from farelake.operators.joins import join_null_safe
from farelake.operators.profile import compare_monthly_summaries, monthly_trips
from farelake.schema import PICKUP, PICKUP_MONTH, SILVER_COLUMNS

MAX_BROADCAST_HASHES = 1_000_000


def count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    """Run a job to count `filter_valid_rows` output by pickup day, bounded by the rules' window."""
    return dict(rows.groupBy(col(PICKUP).cast("date")).count().collect())


def find_new_trips(
    rows: DataFrame, stored: DataFrame, daily_counts: Mapping[date, int]
) -> DataFrame:
    """Return the distinct trips in `rows` (from `filter_valid_rows`) that are not yet stored.

    `daily_counts` is the result of `count_rows_per_day(rows)`. Only stored trips from the same days
    are compared. A few late-arriving rows can span weeks of stored data, so row hashes for the
    days with the fewest rows are broadcast to prefilter the stored trips before the shuffle. The
    remaining candidates are compared by their actual column values.
    """
    join_key = list(SILVER_COLUMNS)
    days = sorted(daily_counts, key=daily_counts.get)
    running_totals = accumulate(daily_counts[day] for day in days)
    sparse_days = [
        day for day, count in zip(days, running_totals) if count <= MAX_BROADCAST_HASHES
    ]
    on_sparse_day = on_days(PICKUP, sparse_days)
    hashes = (
        rows.filter(on_sparse_day).select(row_hash(join_key).alias("hash")).distinct()
    )
    candidates = (
        stored.filter(on_days(PICKUP, days))
        .join(broadcast(hashes), row_hash(join_key) == col("hash"), "left")
        .filter(~on_sparse_day | col("hash").isNotNull())
    )
    return join_null_safe(
        rows.distinct(), candidates.select(*join_key), join_key, "anti"
    )


def compare_months(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare stored and expected trips per pickup month by row count and checksum."""
    checksum_col = checksum(SILVER_COLUMNS).alias("checksum")
    comparison = compare_monthly_summaries(
        monthly_trips(stored, checksum_col), monthly_trips(expected, checksum_col)
    )
    return comparison.selectExpr(
        *PICKUP_MONTH,
        "trips_before AS stored_trips",
        "trips_after AS expected_trips",
        "trips_before = trips_after AND checksum_before = checksum_after AS up_to_date",
    )
