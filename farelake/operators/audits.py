"""Data quality audits that flag remaining issues in clean trips for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lead, row_number

from farelake.functions.clock import MINUTE, seconds_between, slot
from farelake.functions.counts import count_where
from farelake.functions.money import cents_to_bigint_sql, cents
from farelake.operators.joins import LookupTable, join_null_safe
from farelake.operators.ordered import exact_percentiles
from farelake.schema import PICKUP, ROUTE_KEY, SILVER_COLUMNS, TRIP_KEY
from farelake.sources.scratch import materialize

_REFUND_JOIN_KEY = ("VendorID", *ROUTE_KEY, "total_amount", "trip_distance")


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return each refund with its number of matching charges (same trip key, opposite amount).

    The refund set is small and used twice, so it is materialized. Charges are counted per key
    before being joined to the refunds, which avoids a many-to-many join.
    """
    join_key = [*TRIP_KEY, "total_amount"]
    refunds = materialize(trips.filter("total_amount < 0").select(*SILVER_COLUMNS))
    negated_charges = trips.filter("total_amount > 0").selectExpr(
        *TRIP_KEY, "-total_amount AS total_amount"
    )
    charge_counts = (
        join_null_safe(
            negated_charges, refunds.select(*join_key).distinct(), join_key, "semi"
        )
        .groupBy(*join_key)
        .agg(count("*").alias("originals"))
    )
    matches = join_null_safe(refunds, charge_counts, join_key, "left").fillna(
        {"originals": 0}
    )
    return matches.withColumn("matched", col("originals") > 0)


def near_duplicates(trips: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find groups of trips with the same vendor, zones, amount and distance, and close pickup times.

    Matching trips in the same time bucket of `max_gap_seconds` always belong to one group, so they
    are pre-aggregated. The window that links adjacent buckets then processes at most one row per
    bucket, regardless of how many trips share the same values.
    """
    buckets = trips.groupBy(
        *_REFUND_JOIN_KEY, slot(PICKUP, max_gap_seconds).alias("slot")
    ).agg(
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        count("*").alias("trips"),
    )
    key_window = Window.partitionBy(*_REFUND_JOIN_KEY).orderBy("slot")
    max_gap = expr(f"INTERVAL {max_gap_seconds} SECONDS")
    link_flags = {
        "follows": col("first_pickup") - lag("last_pickup").over(key_window) <= max_gap,
        "precedes": lead("first_pickup").over(key_window) - col("last_pickup")
        <= max_gap,
    }
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumns(link_flags)
        .filter("trips > 1 OR follows OR precedes")
        .withColumn("group_no", count_where("follows IS NOT TRUE").over(running_window))
        .groupBy(*_REFUND_JOIN_KEY, "group_no")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .drop("group_no")
    )


def route_quartiles(trips: DataFrame, min_route_trips: int = 5) -> DataFrame:
    """Compute the count and exact amount quartiles of charged trips for routes with enough of them."""
    return (
        exact_percentiles(
            _filter_charged_trips(trips),
            ROUTE_KEY,
            "cents",
            {"q1_cents": 25, "q3_cents": 75},
        )
        .withColumnRenamed("value_count", "route_trips")
        .filter(col("route_trips") >= min_route_trips)
    )


def find_overcharged_trips(
    trips: DataFrame, quartiles: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips charged more than `iqr_multiplier` IQRs above their route's upper quartile.

    `quartiles` comes from `route_quartiles` and may be based on other trips, e.g. earlier months.
    """
    return (
        LookupTable(materialize(quartiles), ROUTE_KEY)
        .join(_filter_charged_trips(trips))
        .filter(f"cents - q3_cents > {iqr_multiplier} * (q3_cents - q1_cents)")
        .withColumns(
            {name: expr(cents_to_bigint_sql(name)) for name in ("q1_cents", "q3_cents")}
        )
        .select(*SILVER_COLUMNS, "route_trips", "q1_cents", "q3_cents")
    )


def find_longest_pickup_gaps(trips: DataFrame, top: int = 5) -> DataFrame:
    """Return each vendor's `top` longest gaps between consecutive pickups, earliest first on ties.

    Vendor cardinality is low, so pickups are bucketed by minute to avoid a full sort per vendor.
    Each bucket keeps only its longest gaps, plus its first and last pickup for gaps across buckets.
    """
    pickups = (
        trips.filter("VendorID IS NOT NULL")
        .select("VendorID", PICKUP)
        .distinct()
        .withColumn("minute", slot(PICKUP, MINUTE))
    )
    minute_window = Window.partitionBy("VendorID", "minute")
    gaps = pickups.select(
        "VendorID",
        "minute",
        lag(PICKUP).over(minute_window.orderBy(PICKUP)).alias("gap_start"),
        col(PICKUP).alias("gap_end"),
        F.max(PICKUP).over(minute_window).alias("last_pickup"),
    )
    duration = col("gap_end") - col("gap_start")
    rank = row_number().over(
        minute_window.orderBy(duration.desc_nulls_first(), "gap_start")
    )
    candidate_gaps = gaps.withColumn("place", rank).filter(col("place") <= top + 1)
    cross_minute_window = Window.partitionBy("VendorID", "place").orderBy("minute")
    gap_start = coalesce("gap_start", lag("last_pickup").over(cross_minute_window))
    vendor_window = Window.partitionBy("VendorID").orderBy(duration.desc(), "gap_start")
    return (
        candidate_gaps.withColumn("gap_start", gap_start)
        .filter("gap_start IS NOT NULL")
        .withColumn("gap_rank", row_number().over(vendor_window))
        .filter(col("gap_rank") <= top)
        .select("VendorID", "gap_rank", "gap_start", "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def _filter_charged_trips(trips: DataFrame) -> DataFrame:
    charged_df = trips.filter("total_amount > 0").dropna(subset=ROUTE_KEY)
    return charged_df.withColumn("cents", cents("total_amount"))
