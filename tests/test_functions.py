import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException

from farelake.functions import clock, money
from farelake.functions.counts import percent, total
from farelake.functions.quoting import string_literal_sql
from farelake.operators.audits import find_overcharged_trips, route_quartiles
from farelake.operators.lineage import reconcile_layers
from tests.lakes import sorted_column_values
from tests.rows import at, make_bronze_df, row, make_df_from_tuples, make_trips_df


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_cents_rounds_decimal_ties_away_from_zero(spark):
    expected = {1.005: 101, -1.005: -101, 2.675: 268, 1.0049: 100, 0.0: 0, 19.99: 1999}
    expected |= {None: 0, math.inf: 0, 1e17: 1e19, -1e300: -1e302}
    amounts_df = make_df_from_tuples(
        spark, "x double", *[(amount,) for amount in expected]
    )
    assert dict(amounts_df.select("x", money.cents("x")).collect()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_charge_is_flagged_and_raises_on_sum_overflow(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    rows = [
        row(total_amount=amount)
        for amount in (10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 1e6, 1e17)
    ]
    trips_df = make_trips_df(spark, *rows)
    assert sorted_column_values(
        find_overcharged_trips(trips_df, route_quartiles(trips_df))
    ) == [1e6, 1e17]
    with pytest.raises(PySparkException, match="1.0E19 cents do not fit"):
        reconcile_layers(make_bronze_df(spark, *rows)).collect()


@pytest.mark.parametrize("decimals", [2, 3])
def test_rounded_sums_and_means_match_decimal_arithmetic(spark, decimals):
    rng = random.Random(decimals)
    groups = {
        group: [
            Decimal(rng.randint(-9000, 90000)).scaleb(-decimals)
            for _ in range(1 + group % 4)
        ]
        for group in range(400)
    }
    rows = [
        (group, float(amount))
        for group, amounts in groups.items()
        for amount in amounts
    ]
    grouped = (
        make_df_from_tuples(spark, "g int, x double", *rows).repartition(5).groupBy("g")
    )
    for group, sum_, mean in grouped.agg(
        money.rounded_sum("x"), money.rounded_mean("x")
    ).collect():
        assert sum_ == float(round_to_cents(sum(groups[group])))
        assert mean == float(round_to_cents(sum(groups[group]) / len(groups[group])))


def test_mean_is_null_for_all_null_group_and_does_not_overflow(spark):
    df = make_df_from_tuples(
        spark, "g int, x int", (1, None), (2, 2**31 - 1), (2, 2**31 - 2)
    )
    assert dict(df.groupBy("g").agg(money.rounded_mean("x")).collect()) == {
        1: None,
        2: 2**31 - 1.5,
    }


def test_total_and_percent_are_zero_for_empty_input(spark):
    empty_df = make_df_from_tuples(spark, "x int")
    assert empty_df.agg(total("x"), percent("count(x)", "count(*)")).first() == (0, 0.0)


def test_time_functions_treat_dst_gap_as_regular_hour(spark):
    times = (at("03-12 01:30"), at("03-12 02:45:10"), at("03-12 03:30:00.25"))
    result_df = make_df_from_tuples(
        spark, "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz", times
    ).select(
        clock.hour_start("b"),
        clock.seconds_between("a", "c"),
        clock.seconds_between("c", "a"),
        clock.slot("c", clock.HOUR) - clock.slot("a", clock.HOUR),
        clock.timestamp(times[1]),
        clock.iso_weekday("b"),
    )
    assert result_df.first() == (at("03-12 02:00"), 7200.25, -7200.25, 2, times[1], 7)


def test_month_index_round_trips(spark):
    months_df = make_df_from_tuples(spark, "y int, m int", (2022, 12), (2023, 1))
    indexed_df = months_df.select(clock.month_index("y", "m").alias("no"))
    assert (
        indexed_df.select(*clock.split_month_index("no", ("y", "m"))).collect()
        == months_df.collect()
    )


@pytest.mark.parametrize("text", ["it's", "back\\slash", "two\nlines", "", None])
def test_sql_string_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(string_literal_sql(text)).first() == (text,)
