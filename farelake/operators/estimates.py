"""Approximate aggregations using fixed-size sketches and sampling, for multi-year trip data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    xxhash64,
)

from farelake.functions.clock import month_label
from farelake.functions.quoting import string_literal_sql
from farelake.operators.cleaning import pickup_day
from farelake.operators.frames import explode_rows
from farelake.schema import PICKUP, PICKUP_MONTH, ROUTE_KEY, SILVER_COLUMNS

# HyperLogLog sketches with 2^14 registers have a relative standard error of 0.8 percent.
_SKETCH_BITS = 14
_SKETCHES_PER_MERGE = 256
_HASH_RANGE = 2**64


def monthly_quantiles(
    trips: DataFrame,
    columns: Sequence[str] = ("total_amount", "trip_distance"),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0004,
) -> DataFrame:
    """Compute approximate percentiles per month and column.

    Each estimate is an observed value within `rank_error` of the target rank.
    """
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    accuracy = math.ceil(1 / rank_error)
    report_rows = explode_rows(
        {
            "column_name": string_literal_sql(name),
            "percentile": str(percent),
            "value_count": f"count({name})",
            "estimate": f"percentile_approx({name}, array({fractions}), {accuracy})[{index}]",
        }
        for name in columns
        for index, percent in enumerate(percents)
    )
    return trips.groupBy(*PICKUP_MONTH).agg(report_rows).filter("value_count > 0")


def daily_route_sketches(rows: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct routes and route-hours per pickup day.

    Duplicates do not affect a sketch, so `rows` may be valid rows that were never deduplicated.
    """
    day = col(PICKUP).cast("date")
    route_hash = xxhash64(*ROUTE_KEY)
    route_hour_hash = xxhash64(*ROUTE_KEY, day, hour(PICKUP))
    return (
        rows.dropna(subset=ROUTE_KEY)
        .groupBy(*pickup_day())
        .agg(
            hll_sketch_agg(route_hash, _SKETCH_BITS).alias("routes"),
            hll_sketch_agg(route_hour_hash, _SKETCH_BITS).alias("route_hours"),
        )
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct route and route-hour counts per month and overall ('all').

    Reads only the output of `daily_route_sketches`.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("routes", "route_hours")
    ]
    monthly_counts = sketches.groupBy(
        month_label(*PICKUP_MONTH).alias("pickup_period")
    ).agg(*estimates)
    return monthly_counts.unionByName(
        sketches.agg(lit("all").alias("pickup_period"), *estimates)
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least `min_share` of the trips, and none below half that share.

    Only one frequent-items sketch per task is shuffled, and the sketches are merged in two stages
    so that no single task receives them all. They track enough routes to keep the count error
    below a fifth of the threshold.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    packed_route = "shiftleft(BIGINT(PULocationID), 32) | (DOLocationID & 4294967295)"
    sketches = (
        trips.dropna(subset=ROUTE_KEY)
        .selectExpr(
            f"{packed_route} AS route",
            f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS part",
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(route, {max_items_tracked}) sketch"),
            expr("count(*) trips"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    # Group by a constant: a global aggregate would also combine partitions with no sketch and fail.
    summary = sketches.groupBy(lit("all")).agg(
        expr(top_k_sql).alias("busiest"), F.sum("trips").alias("all_trips")
    )
    return (
        summary.select(inline("busiest"), "all_trips")
        .filter(col("count") >= 0.75 * min_share * col("all_trips"))
        .selectExpr(
            "INT(shiftright(item, 32)) AS PULocationID",
            "INT(shiftright(shiftleft(item, 32), 32)) AS DOLocationID",
            "count AS estimated_trips",
            "all_trips",
        )
    )


def sample_trips(
    trips: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Deterministically sample about one in `downsample_factor` trips by hashing their values.

    Spark can push this filter below deduplication, so only the sample is shuffled.
    """
    threshold = _HASH_RANGE // downsample_factor - _HASH_RANGE // 2 - 1
    return trips.filter(xxhash64(lit(seed), *SILVER_COLUMNS) <= threshold)


def estimate_monthly_summary(
    trips: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the monthly trip count and mean amount from a sample, excluding null amounts."""
    sample = sample_trips(
        trips.filter("total_amount IS NOT NULL"), downsample_factor, seed
    )
    return sample.groupBy(*PICKUP_MONTH).agg(
        count("*").alias("sample_size"),
        (count("*") * downsample_factor).alias("estimated_trips"),
        avg("total_amount").alias("estimated_mean"),
    )
