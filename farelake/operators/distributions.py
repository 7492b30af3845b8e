"""Exact distribution statistics for amounts and distances, computed from histograms."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from farelake.functions.clock import month_index, split_month_index
from farelake.functions.counts import total
from farelake.operators.frames import explode_rows, unpivot_numeric
from farelake.operators.ordered import exact_percentiles, with_running_totals
from farelake.schema import MEASURES, PICKUP_MONTH
from farelake.sources.scratch import materialize

# In standard deviations. The sum of squares loses too much precision with a pivot farther from
# the mean.
_MAX_PIVOT_DISTANCE = 10


def amount_percentiles(
    trips: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the total amount per pickup month and zone."""
    percents_by_name = {f"p{percent}": percent for percent in percents}
    percentiles = exact_percentiles(
        trips, [*PICKUP_MONTH, "PULocationID"], "total_amount", percents_by_name
    )
    return percentiles.withColumnRenamed("value_count", "trips")


def monthly_shift(trips: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Measure each column's distribution drift from the previous calendar month.

    `max_share_gap` is the two-sample Kolmogorov-Smirnov statistic: the maximum difference between
    the two months' empirical CDFs.
    """
    group_cols = ["column_name", "month_no"]
    trips_with_month = trips.withColumn("month_no", month_index(*PICKUP_MONTH))
    histogram = (
        unpivot_numeric(trips_with_month, ["month_no"], columns)
        .groupBy(*group_cols, "value")
        .count()
    )
    current_and_previous = explode_rows(
        [
            {"month_no": "month_no", "current": "count", "previous": "0L"},
            {"month_no": "month_no + 1", "current": "0L", "previous": "count"},
        ]
    )
    paired_counts = (
        histogram.select("column_name", "value", current_and_previous)
        .groupBy(*group_cols, "value")
        .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous"))
    )
    cdf_diff = "abs(current_so_far / current_total - previous_so_far / previous_total)"
    metrics = {
        "value_count": F.sum("current"),
        "previous_count": F.sum("previous"),
        "max_share_gap": F.max(expr(cdf_diff)),
    }
    return (
        with_running_totals(paired_counts, group_cols, "value", ["current", "previous"])
        .filter("current_total > 0 AND previous_total > 0")
        .groupBy(*group_cols)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .select("column_name", *split_month_index("month_no", PICKUP_MONTH), *metrics)
    )


@dataclass(frozen=True)
class _Clipping:
    """Sigma-clipping state for one month: the distance bounds and the number of rounds applied.

    Deviations are summed around `pivot`, a typical distance, to avoid catastrophic cancellation.
    """

    pivot: float
    low: float = -math.inf
    high: float = math.inf
    cuts: int = 0

    def next_step(self, stats: Row, num_stddevs: float) -> "_Clipping":
        """Return the next state: a recentered pivot, tighter bounds, or `self` if converged."""
        mean = stats.mean_distance
        stddev = stats.stddev_distance or 0.0
        if abs(mean - self.pivot) > _MAX_PIVOT_DISTANCE * stddev:
            return replace(self, pivot=mean)
        low = mean - num_stddevs * stddev
        high = mean + num_stddevs * stddev
        if stddev and (stats.min_distance < low or stats.max_distance > high):
            return _Clipping(
                self.pivot, max(self.low, low), min(self.high, high), self.cuts + 1
            )
        return self


def clipped_distance_stats(trips: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Compute monthly distance statistics after sigma clipping.

    Distances more than `num_stddevs` standard deviations from the monthly mean are removed
    iteratively until convergence. The trips are scanned once; each iteration reads only their
    histogram and collects one row per month.
    """
    histogram = materialize(
        trips.filter("trip_distance IS NOT NULL")
        .groupBy(
            month_index(*PICKUP_MONTH).alias("month_no"), expr("trip_distance AS miles")
        )
        .agg(count("*").alias("n"))
    )
    modes = histogram.groupBy("month_no").agg(
        expr("max_by(miles, struct(n, -abs(miles)))")
    )
    states = {month: _Clipping(pivot) for month, pivot in modes.collect()}
    while True:
        summary = _clipped_summary(histogram, states)
        next_states = {
            stats.month_no: states[stats.month_no].next_step(stats, num_stddevs)
            for stats in summary.filter("kept > 0").collect()
        }
        if next_states.items() <= states.items():
            monthly_stats = summary.select(
                *split_month_index("month_no", PICKUP_MONTH), "*"
            )
            return monthly_stats.drop("month_no", "min_distance")
        states |= next_states


def _clipped_summary(
    histogram: DataFrame, states: Mapping[int, _Clipping]
) -> DataFrame:
    def build_lookup_sql(attribute: str) -> str:
        entries = ", ".join(
            f"{month}, '{getattr(state, attribute)}'" for month, state in states.items()
        )
        return f"CAST(map({entries}) AS MAP<INT, DOUBLE>)[month_no] AS {attribute}"

    clipped = histogram.selectExpr(
        "*", *map(build_lookup_sql, ("pivot", "low", "high", "cuts"))
    ).withColumn(
        "kept_miles", expr("IF(cuts = 0 OR miles BETWEEN low AND high, miles, NULL)")
    )
    sums = clipped.groupBy("month_no", "pivot", "cuts").agg(
        total("n", where="kept_miles IS NOT NULL").alias("kept"),
        total("n", where="kept_miles IS NULL").alias("removed"),
        expr("sum(n * (kept_miles - pivot)) AS offsets"),
        expr("sum(n * pow(kept_miles - pivot, 2)) AS squares"),
        F.min("kept_miles").alias("min_distance"),
        F.max("kept_miles").alias("max_distance"),
    )
    variance = "try_divide(greatest(squares - try_divide(offsets * offsets, kept), 0), kept - 1)"
    return sums.selectExpr(
        "month_no",
        "INT(cuts) AS rounds",
        "kept",
        "removed",
        "pivot + try_divide(offsets, kept) AS mean_distance",
        f"sqrt({variance}) AS stddev_distance",
        "min_distance",
        "max_distance",
    )
