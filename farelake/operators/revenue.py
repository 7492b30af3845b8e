"""Revenue reports. Trips are aggregated before joining the zone table to keep the joins small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, expr, lit, row_number

from farelake.functions.money import (
    cents_to_bigint_sql,
    cents_sql,
    merged_mean,
    partial_sums,
    rounded_sum,
)
from farelake.operators.cleaning import pickup_day
from farelake.schema import PICKUP_MONTH, ROUTE_KEY


def daily_amounts(trips: DataFrame) -> DataFrame:
    """Compute the trip count and exact partial sums of `total_amount` per pickup day."""
    aggs = count("*").alias("trips"), *partial_sums("total_amount")
    return trips.groupBy(*pickup_day()).agg(*aggs)


def monthly_averages(days: DataFrame) -> DataFrame:
    """Roll up `daily_amounts` to the trip count and mean amount (2 decimals) per pickup month."""
    aggs = F.sum("trips").alias("trips"), merged_mean().alias("mean_total")
    return days.groupBy(*PICKUP_MONTH).agg(*aggs)


def refund_effect(trips: DataFrame) -> DataFrame:
    """Compute refund totals and the mean amount with and without refunds per pickup month."""
    split_amounts = trips.withColumns(
        {
            "refund": expr("IF(total_amount < 0, total_amount, NULL)"),
            "charge": expr("IF(total_amount >= 0, total_amount, NULL)"),
        }
    )
    return split_amounts.groupBy(*PICKUP_MONTH).agg(
        count("*").alias("trips"),
        count("refund").alias("refunds"),
        coalesce(rounded_sum("refund"), lit(0.0)).alias("refund_sum"),
        avg("total_amount").alias("mean_total"),
        avg("charge").alias("mean_without_refunds"),
    )


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trip counts and revenue.

    Level 0 is the grand total, 1 groups by month, 2 adds district and 3 adds payment type.
    """
    revenue = F.sum(expr(cents_to_bigint_sql(cents_sql("total_amount"))))
    zone_totals = trips.groupBy(*PICKUP_MONTH, "PULocationID", "payment_type").agg(
        count("*").alias("trips"), revenue.alias("revenue_cents")
    )
    districts = zones.selectExpr("locationid AS PULocationID", "district")
    with_district = zone_totals.join(districts, "PULocationID", "left").fillna(
        {"district": "Unknown"}
    )
    keys = [*PICKUP_MONTH, "district", "payment_type"]
    level = "3 - grouping(pickup_month) - grouping(district) - grouping(payment_type)"
    return (
        with_district.groupingSets([[], keys[:2], keys[:3], keys], *keys)
        .agg(
            expr(level).alias("level"),
            F.sum("trips").alias("trips"),
            F.sum("revenue_cents").alias("revenue_cents"),
        )
        .select("level", *keys, "trips", "revenue_cents")
    )


def busiest_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` routes by trip count, with zone names.

    Ties are broken by ascending zone IDs.
    """
    rank_window = Window.partitionBy(*PICKUP_MONTH).orderBy(desc("trips"), *ROUTE_KEY)
    routes = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*PICKUP_MONTH, *ROUTE_KEY)
        .agg(count("*").alias("trips"), avg("total_amount").alias("mean_total"))
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
    )
    name_cols = ("pickup_zone", "dropoff_zone")
    for id_col, name_col in zip(ROUTE_KEY, name_cols):
        zone_names = zones.selectExpr(
            f"locationid AS {id_col}", f"zone_name AS {name_col}"
        )
        routes = routes.join(zone_names, id_col, "left")
    return routes.select(
        *PICKUP_MONTH, "route_rank", *ROUTE_KEY, *name_cols, "trips", "mean_total"
    )
