"""Multi-fleet operators that share the consumption table's schema and quality rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from farelake.functions.counts import percent, count_where
from farelake.functions.money import rounded_mean
from farelake.functions.quoting import string_literal_sql
from farelake.operators.cleaning import filter_valid_rows, with_pickup_parts
from farelake.operators.conform import conform, require_columns, with_canonical_times
from farelake.operators.frames import union_all
from farelake.operators.monitoring import removal_funnel
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.periods import Period
from farelake.schema import FLEET_TIME_COLUMNS, PICKUP_MONTH, TRIP_COLUMNS


def to_canonical_schema(raw_df: DataFrame, fleet: str) -> DataFrame:
    """Conform a fleet's rows to the canonical schema. Only the two timestamps are required."""
    require_columns(raw_df, FLEET_TIME_COLUMNS[fleet])
    return conform(with_canonical_times(raw_df, fleet), TRIP_COLUMNS)


def clean_fleet_trips(
    fleet_dfs: Mapping[str, DataFrame], rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Union the valid trips of the given fleets, deduplicated within each fleet.

    `fleet_dfs` maps each fleet to its bronze rows, or to its raw rows after `to_canonical_schema`.
    """
    valid_dfs = [
        filter_valid_rows(df, rules).select(lit(fleet).alias("fleet"), "*")
        for fleet, df in fleet_dfs.items()
    ]
    return with_pickup_parts(union_all(valid_dfs).distinct())


def fleet_funnels(
    fleet_dfs: Mapping[str, DataFrame], rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each fleet's `removal_funnel` to show whether the shared rules suit it."""
    return union_all(
        removal_funnel(df, rules).select(lit(fleet).alias("fleet"), "*")
        for fleet, df in fleet_dfs.items()
    )


def pooled_hourly_passengers(trips: DataFrame, period: Period) -> DataFrame:
    """Compute trip counts and mean passengers by hour of day for one month, across all fleets.

    Not every fleet reports passenger counts, so `counted_trips` gives the mean's sample size.
    """
    return (
        trips.filter(
            (col("pickup_year") == period.year) & (col("pickup_month") == period.month)
        )
        .groupBy(col("pickup_hour").alias("hora_do_dia"))
        .agg(
            count("*").alias("qtd_corridas"),
            count("passenger_count").alias("counted_trips"),
            rounded_mean("passenger_count").alias("media_passenger_count"),
        )
        .orderBy("hora_do_dia")
    )


def zone_shares(trips: DataFrame) -> DataFrame:
    """Count each fleet's trips per month and pickup zone, and compute the yellow fleet's share."""
    return trips.groupBy(*PICKUP_MONTH, "PULocationID").agg(
        *[
            count_where(f"fleet = {string_literal_sql(f)}").alias(f"{f}_count")
            for f in FLEET_TIME_COLUMNS
        ],
        percent("count_if(fleet = 'yellow')", "count(*)").alias("yellow_share_pct"),
    )
