"""Data profiling: row counts, summary statistics, null rates and the most frequent values."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    grouping,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from farelake.functions.clock import month_label
from farelake.functions.counts import percent, total
from farelake.functions.quoting import string_literal_sql
from farelake.operators.frames import explode_rows
from farelake.schema import (
    FILE_PERIOD,
    MEASURES,
    PICKUP_MONTH,
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
)

_NUMERIC_TYPES = ("int", "bigint", "double")


def volume(bronze: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row with the bronze and silver row counts and the count and percentage removed."""
    row_counts = bronze.selectExpr("count(*) AS loaded").unionByName(
        trips.selectExpr("count(*) AS kept"), allowMissingColumns=True
    )
    return row_counts.selectExpr(
        "sum(loaded) AS bronze_rows",
        "sum(kept) AS silver_rows",
        "sum(loaded) - sum(kept) AS removed_rows",
    ).withColumn("removed_pct", percent("removed_rows", "bronze_rows"))


def monthly_trips(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the trip count and any additional aggregates per pickup month."""
    return trips.groupBy(*PICKUP_MONTH).agg(F.count("*").alias("trips"), *extra_aggs)


def compare_monthly_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two versions of a monthly summary, suffixing each metric with `_before` and `_after`.

    A month missing from one version gets a `trips` count of 0 on that side.
    """
    metric_cols = [name for name in before.columns if name not in PICKUP_MONTH]
    before_df = before.withColumnsRenamed(
        {name: f"{name}_before" for name in metric_cols}
    )
    after_df = after.withColumnsRenamed({name: f"{name}_after" for name in metric_cols})
    paired_cols = [
        f"{name}_{suffix}" for name in metric_cols for suffix in ("before", "after")
    ]
    joined = before_df.join(after_df, list(PICKUP_MONTH), "full").select(
        *PICKUP_MONTH, *paired_cols
    )
    return joined.fillna({"trips_before": 0, "trips_after": 0})


def statistics(trips: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column.

    Unlike `DataFrame.describe`, this returns numbers rather than strings.
    """
    stats_expr = explode_rows(
        {
            "column_name": string_literal_sql(name),
            "count": f"count({name})",
            "mean": f"avg({name})",
            "stddev": f"stddev_samp({name})",
            "min": f"DOUBLE(min({name}))",
            "max": f"DOUBLE(max({name}))",
        }
        for name in columns
    )
    return trips.agg(stats_expr)


def null_percentages(
    trips: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the percentage of nulls in each column, or null if there are no trips."""
    null_pct_expr = explode_rows(
        {
            "column_name": string_literal_sql(name),
            "null_pct": f"avg(IF({name} IS NULL, 100D, 0D))",
        }
        for name in columns
    )
    return trips.agg(null_pct_expr)


def most_frequent_values(
    trips: DataFrame, column: str = "payment_type", top_n: int = 10
) -> DataFrame:
    """Return the `top_n` values by trip count, breaking ties by ascending value with nulls last."""
    counts = trips.groupBy(column).agg(F.count("*").alias("trips"))
    return counts.orderBy(desc("trips"), asc_nulls_last(column)).limit(top_n)


def consumption_profile(
    bronze: DataFrame, trips: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build a long-format profile with section, item, metric and value columns.

    Covers volume, monthly trips, statistics, null percentages and the top payment types. The trips
    are scanned once to compute partial aggregates per month and payment type, and every section is
    rolled up from those.
    """
    partial_aggs = trips.groupBy(*PICKUP_MONTH, "payment_type").agg(
        *map(expr, _partial_aggregates_sql())
    )
    partial_aggs = partial_aggs.unionByName(
        bronze.selectExpr("count(*) AS loaded"), allowMissingColumns=True
    )
    rollup = partial_aggs.groupingSets(
        [[], PICKUP_MONTH, ["payment_type"]], *PICKUP_MONTH, "payment_type"
    )
    by_month = grouping("pickup_month") == 0
    by_payment = grouping("payment_type") == 0
    overall_metrics = [
        _metric_struct(*map(lit, labels), expr(sql))
        for labels, sql in _overall_metrics_sql()
    ]
    groups = rollup.agg(
        when(by_month, "months").when(by_payment, "payment").alias("section"),
        F.sum("trips").alias("group_trips"),
        array(*overall_metrics).alias("overall"),
    )
    rank_window = Window.partitionBy("section").orderBy(
        desc("group_trips"), asc_nulls_last("payment_type")
    )
    selected_groups = groups.withColumn("place", row_number().over(rank_window)).filter(
        f"section IS NULL OR group_trips > 0 AND (section = 'months' OR place <= {top_n})"
    )
    item = coalesce(
        month_label(*PICKUP_MONTH), expr("STRING(payment_type)"), lit("null")
    )
    group_metrics = array(
        _metric_struct(col("section"), item, lit("trips"), col("group_trips"))
    )
    return selected_groups.select(
        inline(when(isnull("section"), col("overall")).otherwise(group_metrics))
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute null, negative and distinct counts, min and max per file period and numeric column.

    All trip columns share one scan and one histogram, which each task pre-aggregates before the
    shuffle. Integers are grouped as integers because large values would collide as doubles.
    """
    numeric_cols = {
        name: dtype for name, dtype in TRIP_COLUMNS.items() if dtype in _NUMERIC_TYPES
    }
    unpivot_expr = explode_rows(
        {
            "column_no": str(index),
            "as_integer": "BIGINT(NULL)" if dtype == "double" else f"BIGINT({name})",
            "value": f"DOUBLE({name})",
        }
        for index, (name, dtype) in enumerate(numeric_cols.items())
    )
    histogram = (
        bronze.select(*FILE_PERIOD, unpivot_expr)
        .groupBy(*FILE_PERIOD, "column_no", "as_integer", "value")
        .agg(F.count("*").alias("n"))
    )
    column_name = lit(list(numeric_cols))[col("column_no")]
    return histogram.groupBy(*FILE_PERIOD, column_name.alias("column_name")).agg(
        total("n").alias("row_count"),
        total("n", where="value IS NULL").alias("null_rows"),
        total("n", where="value < 0").alias("negative_rows"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _partial_aggregates_sql() -> Iterator[str]:
    yield "count(*) AS trips"
    yield from (
        f"count({name}) AS {name}_n"
        for name in dict.fromkeys(MEASURES + REQUIRED_COLUMNS)
    )
    for name in MEASURES:
        yield from (
            f"{func}({name}) AS {name}_{func}"
            for func in ("avg", "var_pop", "min", "max")
        )


def _overall_metrics_sql() -> Iterator[tuple[tuple[str, str, str], str]]:
    """Yield each overall metric's (section, item, metric) and SQL over `_partial_aggregates_sql`."""
    bronze_count = "sum(loaded)"
    silver_count = "coalesce(sum(trips), 0L)"
    removed_count = f"({bronze_count} - {silver_count})"
    volume_metrics = {
        "bronze_rows": bronze_count,
        "silver_rows": silver_count,
        "removed_rows": removed_count,
    }
    volume_metrics["removed_pct"] = (
        f"coalesce(try_divide(100D * {removed_count}, {bronze_count}), 0D)"
    )
    yield from (
        (("volume", "all", metric), sql) for metric, sql in volume_metrics.items()
    )
    for name in MEASURES:
        count = f"coalesce(sum({name}_n), 0L)"
        minimum = f"min({name}_min)"
        maximum = f"max({name}_max)"
        mean = f"try_divide(sum({name}_n * {name}_avg), {count})"
        between_sum_sq = (
            f"sum({name}_n * pow({name}_avg, 2)) - {count} * pow({mean}, 2)"
        )
        total_sum_sq = f"sum({name}_n * {name}_var_pop) + IF({minimum} < {maximum}, abs({between_sum_sq}), 0D)"
        stddev = f"sqrt(try_divide({total_sum_sq}, {count} - 1))"
        stats = {
            "count": count,
            "mean": mean,
            "stddev": stddev,
            "min": minimum,
            "max": maximum,
        }
        yield from (
            (("statistics", name, metric), sql) for metric, sql in stats.items()
        )
    for name in REQUIRED_COLUMNS:
        yield ("nulls", name, "null_pct"), f"100D * sum(trips - {name}_n) / sum(trips)"


def _metric_struct(
    section: Column, item: Column, metric: Column, value: Column
) -> Column:
    labels = section.alias("section"), item.alias("item"), metric.alias("metric")
    return struct(*labels, value.cast("double").alias("value"))
