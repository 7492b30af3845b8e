"""Exact running totals and percentiles that never sort a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, spark_partition_id, struct

from farelake.sources.scratch import materialize


def assign_range_buckets(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Range-partition rows by group and value into evenly sized buckets, numbered by `band`.

    With one row per group and value, skew in either cannot produce an oversized bucket. Range
    boundaries are sampled, so the result is materialized to keep them the same for every consumer.
    """
    partitioned = histogram.repartitionByRange(*group_cols, value_col)
    return materialize(partitioned.withColumn("band", spark_partition_id()))


def with_running_totals(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add a running total `w_so_far`, in value order, and group total `w_total` for each weight w.

    `histogram` must have one row per group and value. A group's buckets are summed in parallel;
    only their subtotals are combined in a single task.
    """
    bucketed = assign_range_buckets(histogram, group_cols, value_col).withColumn(
        "cell", struct(*group_cols, "band")
    )
    group_window = Window.partitionBy(*[f"cell.{name}" for name in group_cols])
    preceding_window = group_window.orderBy("cell.band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = bucketed.groupBy("cell").agg(*[F.sum(w).alias(w) for w in weight_cols])
    offsets = subtotals.select(
        "cell",
        *[
            coalesce(F.sum(w).over(preceding_window), lit(0)).alias(f"{w}_below")
            for w in weight_cols
        ],
        *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weight_cols],
    )
    bucket_window = (
        Window.partitionBy("cell")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, "cell").select(
        *histogram.columns,
        *[
            (col(f"{w}_below") + F.sum(w).over(bucket_window)).alias(f"{w}_so_far")
            for w in weight_cols
        ],
        *[f"{w}_total" for w in weight_cols],
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the non-null `value_count` and exact `percentiles` ({name: percent}) per group.

    Uses the nearest-rank method: the smallest value whose cumulative share reaches the percentage.
    Spark's `percentile` would hold all of a group's distinct values in one task's memory.
    """
    histogram = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(expr("count(*) n"))
    )
    return (
        with_running_totals(histogram, group_cols, value_col, ["n"])
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("value_count"),
            *[
                expr(
                    f"min({value_col}) FILTER (WHERE 100 * n_so_far >= {percent} * n_total) {name}"
                )
                for name, percent in percentiles.items()
            ],
        )
    )
