"""Test that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

from farelake import clean_trips
from farelake.operators.estimates import (
    frequent_routes,
    estimate_monthly_summary,
    sample_trips,
)
from farelake.queries import distributions
from farelake.queries.inputs import read_bronze, read_trips
from farelake.queries.sql_parts import CLEAN_TRIPS
from tests.comparison import assert_same_rows, fetch_sql_rows

TRIPS_WITH_ROUTE_SQL = (
    f"(FROM {CLEAN_TRIPS} WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)"
)


def assert_frequent_routes_match(
    estimates: list, exact_counts: dict[tuple, int]
) -> None:
    total_trips = sum(exact_counts.values())
    routes = {route[:2] for route in estimates}
    expected_routes = {
        route for route, count in exact_counts.items() if count >= 0.002 * total_trips
    }
    assert expected_routes and routes >= expected_routes
    for route in estimates:
        assert route.all_trips == total_trips
        assert exact_counts[route[:2]] >= 0.001 * total_trips
        assert (
            abs(route.estimated_trips - exact_counts[route[:2]])
            <= 0.001 * total_trips + 1
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    quantiles_df = distributions.approx_profile_quantiles(spark, folder)
    estimates = quantiles_df.orderBy("percentile").collect()
    for name in ("total_amount", "trip_distance"):
        sql = f"SELECT pickup_month, list({name} ORDER BY {name}) FROM {CLEAN_TRIPS}"
        for month, values in fetch_sql_rows(
            folder, f"{sql} WHERE {name} IS NOT NULL GROUP BY 1"
        ):
            actual = [
                e for e in estimates if (e.pickup_month, e.column_name) == (month, name)
            ]
            assert [e.percentile for e in actual] == [1, 25, 50, 75, 99]
            assert [e.estimate for e in actual] == sorted(e.estimate for e in actual)
            for e in actual:
                rank = len(values) * e.percentile / 100
                tolerance = 0.001 * len(values) + 1
                assert e.value_count == len(values) and e.estimate in values
                assert bisect_left(values, e.estimate) <= rank + tolerance
                assert bisect_right(values, e.estimate) >= rank - tolerance


def test_distinct_route_estimates_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        folder,
        f"""SELECT coalesce(month, 'all'), count(DISTINCT route), count(DISTINCT (route, hour))
            FROM (SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month,
                         date_trunc('hour', tpep_pickup_datetime) AS hour,
                         [PULocationID, DOLocationID] AS route FROM {TRIPS_WITH_ROUTE_SQL})
            GROUP BY ROLLUP (month)""",
    )
    estimates = distributions.approx_distinct_routes(spark, folder).collect()
    for (period, *counts), actual in zip(sorted(exact), sorted(estimates), strict=True):
        assert actual.pickup_period == period
        for count, estimate in zip(counts, actual[1:]):
            assert abs(estimate - count) <= max(0.05 * count, 2)


def test_route_estimates_handle_empty_input(spark, empty_folder):
    assert distributions.approx_distinct_routes(spark, empty_folder).collect() == [
        ("all", 0, 0)
    ]
    assert distributions.approx_frequent_routes(spark, empty_folder).collect() == []


def test_finds_all_frequent_routes(spark, folder):
    sql = f"SELECT PULocationID, DOLocationID, count(*) FROM {TRIPS_WITH_ROUTE_SQL} GROUP BY ALL"
    counts = fetch_sql_rows(folder, sql)
    estimates = distributions.approx_frequent_routes(spark, folder).collect()
    assert_frequent_routes_match(estimates, {route[:2]: route[2] for route in counts})


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    zone_expr = (
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE INT(id) END"
    )
    trips_df = spark.range(200_000).selectExpr(
        f"{zone_expr} AS PULocationID", f"{zone_expr} AS DOLocationID"
    )
    exact_counts = {
        (zone, zone): n
        for zone, n in trips_df.groupBy("PULocationID").count().collect()
    }
    assert_frequent_routes_match(frequent_routes(trips_df).collect(), exact_counts)


def test_ten_percent_sample_is_unbiased_and_deterministic(spark, ordinary_folder):
    estimates = distributions.sampled_monthly_average(spark, ordinary_folder).collect()
    exact = fetch_sql_rows(
        ordinary_folder,
        f"""SELECT pickup_month, count(total_amount), avg(total_amount), stddev_pop(total_amount)
            FROM {CLEAN_TRIPS} GROUP BY ALL""",
    )
    for (_, count, mean, stddev), actual in zip(
        sorted(exact), sorted(estimates), strict=True
    ):
        assert abs(actual.sample_size - count / 10) <= 1.8 * math.sqrt(count) + 1
        assert actual.estimated_trips == 10 * actual.sample_size
        assert (
            abs(actual.estimated_mean - mean)
            <= 6 * stddev / math.sqrt(actual.sample_size) + 0.01
        )
    repartitioned_df = read_trips(spark, ordinary_folder).repartition(3)
    assert_same_rows(estimate_monthly_summary(repartitioned_df).collect(), estimates)


def test_monthly_estimates_match_sample_despite_duplicate_input(spark, awkward_folder):
    sampled_trips = (
        sample_trips(read_trips(spark, awkward_folder))
        .dropna(subset="total_amount")
        .collect()
    )
    amounts = defaultdict(list)
    for trip in sampled_trips:
        amounts[trip.pickup_year, trip.pickup_month].append(trip.total_amount)
    expected = [(*month, len(x), 10 * len(x), fmean(x)) for month, x in amounts.items()]
    bronze_df = read_bronze(spark, awkward_folder)
    assert expected
    assert_same_rows(
        estimate_monthly_summary(clean_trips(bronze_df.union(bronze_df))).collect(),
        expected,
    )
