"""Test order statistics and sigma clipping against pure Python reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from farelake.operators.distributions import clipped_distance_stats, monthly_shift
from farelake.operators.ordered import exact_percentiles, assign_range_buckets
from farelake.queries.distributions import (
    MONTHLY_DISTRIBUTION_SHIFT_SQL,
    distance_outlier_clipping,
    monthly_distribution_shift,
)
from farelake.queries.sql_parts import CLEAN_TRIPS
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.lakes import sorted_column_values
from tests.rows import make_df_from_tuples

DISTANCE_SCHEMA = "pickup_year int, pickup_month int, trip_distance double"


def compute_expected_clipped_stats(rows: list[tuple]) -> list[tuple]:
    by_month = defaultdict(list)
    for year, month, distance in rows:
        if distance is not None:
            by_month[year, month].append(distance)
    summaries = []
    for month, values in by_month.items():
        retained, iterations = values, 0
        while len(retained) > 1:
            mean, threshold = statistics.fmean(retained), 4 * statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= threshold]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        stddev = statistics.stdev(retained) if len(retained) > 1 else None
        counts = (iterations, len(retained), len(values) - len(retained))
        summaries.append(
            (*month, *counts, statistics.fmean(retained), stddev, max(retained))
        )
    return summaries


@pytest.fixture
def many_bands(settings):
    """Disable AQE partition coalescing so small tables still span multiple range buckets."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.usefixtures("many_bands")
def test_range_buckets_are_balanced_for_skewed_group_of_similar_values(spark):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, id, NULL) AS g", "25 + id / 1E9 AS x"
    )
    sizes = sorted_column_values(
        assign_range_buckets(df, ["g"], "x").groupBy("band").count(), "count"
    )
    assert sum(sizes) == 9000 and max(sizes) < 1.5 * 9000 / 8


@pytest.mark.usefixtures("many_bands")
def test_distribution_shift_is_exact_across_range_buckets(spark, awkward_folder):
    shift_df = monthly_distribution_shift(spark, awkward_folder)
    assert_matches_sql(shift_df, awkward_folder, MONTHLY_DISTRIBUTION_SHIFT_SQL)


@pytest.mark.usefixtures("many_bands")
def test_percentiles_are_exact_across_signs_and_magnitudes(spark):
    rng = random.Random(4)
    wide_range_values = [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
    ]
    groups = {
        1: [*wide_range_values, 0.0, -0.0, math.inf, -math.inf],
        2: [25 + rng.random() / 1e6 for _ in range(100)],
        3: [5.0] * 99 + [6.0],
        None: [7.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = {f"p{percentile}": percentile for percentile in (1, 25, 50, 99, 100)}
    result_df = exact_percentiles(
        make_df_from_tuples(spark, "g int, x double", *rows), ["g"], "x", percentiles
    )
    for group, count, *actual in result_df.collect():
        sorted_values = sorted(groups.pop(group))
        assert count == len(sorted_values)
        assert actual == [
            sorted_values[(count * p + 99) // 100 - 1] for p in percentiles.values()
        ]
    assert not groups


def test_monthly_shift_compares_only_consecutive_months(spark):
    months = {
        (2022, 12): [1, 2],
        (2023, 1): [1, 1, 2, 2],
        (2023, 2): [3],
        (2023, 4): [3],
    }
    rows = [
        (*month, float(value)) for month, values in months.items() for value in values
    ]
    assert_same_rows(
        monthly_shift(
            make_df_from_tuples(spark, DISTANCE_SCHEMA, *rows), ["trip_distance"]
        ).collect(),
        [("trip_distance", 2023, 1, 4, 2, 0.0), ("trip_distance", 2023, 2, 1, 4, 1.0)],
    )


def test_sigma_clipping_matches_reference_implementation(spark, folder):
    rows = fetch_sql_rows(
        folder, f"SELECT pickup_year, pickup_month, trip_distance FROM {CLEAN_TRIPS}"
    )
    assert_same_rows(
        distance_outlier_clipping(spark, folder).collect(),
        compute_expected_clipped_stats(rows),
    )


@pytest.mark.parametrize(
    "months",
    [
        {},
        {
            1: [1.0, 2.0, 3.0] * 20 + [50.0, 3e3, -2e5, 1e12],
            2: [0.1] * 50,
            3: [7.0, None],
            4: [None],
            5: [1e9 + step / 4 for step in range(40)] + [0.0],
            6: [1.0 + step / 100 for step in range(60)] + [9e9, 9e9],
        },
    ],
)
def test_sigma_clipping_handles_edge_cases(spark, months):
    rows = [
        (2023, month, value) for month, values in months.items() for value in values
    ]
    clipped_df = clipped_distance_stats(
        make_df_from_tuples(spark, DISTANCE_SCHEMA, *rows)
    )
    assert_same_rows(clipped_df.collect(), compute_expected_clipped_stats(rows))
