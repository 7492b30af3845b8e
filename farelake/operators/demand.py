"""Demand reports by pickup time and zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    nvl2,
    sequence,
    when,
)

from farelake.functions.clock import (
    MINUTE,
    explode_dates,
    hour_start,
    iso_weekday,
    seconds_between,
    slot,
    within,
)
from farelake.functions.counts import total
from farelake.operators.cleaning import pickup_day
from farelake.operators.frames import explode_rows, single_row_df
from farelake.periods import DEFAULT_WINDOW, TimeRange
from farelake.schema import DROPOFF, PICKUP


def hourly_zone_totals(trips: DataFrame) -> DataFrame:
    """Aggregate trip and passenger counts by clock hour and pickup zone."""
    hour = hour_start(PICKUP).alias("hour_start")
    return trips.groupBy(*pickup_day(), hour, "PULocationID").agg(
        count("*").alias("trips"),
        count("passenger_count").alias("counted_trips"),
        total("passenger_count").alias("passengers"),
    )


def weekly_pattern(trips: DataFrame, window: TimeRange = DEFAULT_WINDOW) -> DataFrame:
    """Aggregate trips, passengers and duration by weekday and hour, including hours with no trips."""
    calendar = (
        single_row_df(trips.sparkSession)
        .select(explode_dates(window).alias("day"))
        .groupBy(iso_weekday("day").alias("weekday"))
        .agg(count("*").alias("days"))
        .withColumn("pickup_hour", expr("explode(sequence(0, 23))"))
    )
    hourly_stats = (
        trips.filter(within(PICKUP, window))
        .groupBy(iso_weekday(PICKUP).alias("weekday"), "pickup_hour")
        .agg(
            count("*").alias("trips"),
            avg("passenger_count").alias("mean_passengers"),
            (avg(seconds_between(PICKUP, DROPOFF)) / 60).alias("mean_minutes"),
        )
    )
    keys = ["weekday", "pickup_hour"]
    return (
        calendar.join(hourly_stats, keys, "left")
        .fillna({"trips": 0})
        .selectExpr(
            *keys,
            "trips",
            "trips / days trips_per_day",
            "mean_passengers",
            "mean_minutes",
        )
    )


def daily_zone_trips(trips: DataFrame, window: TimeRange = DEFAULT_WINDOW) -> DataFrame:
    """Count daily trips for each pickup zone active in the window, filling missing days with 0."""
    daily_counts = (
        trips.filter(col("PULocationID").isNotNull() & within(PICKUP, window))
        .groupBy("PULocationID", col(PICKUP).cast("date").alias("served_day"))
        .agg(count("*").alias("trips"))
    )
    # Each row fills the date gap after it; a zone's first row also fills the gap before it.
    zone_window = Window.partitionBy("PULocationID").orderBy("served_day")
    start = nvl2(
        lag("served_day").over(zone_window), "served_day", lit(window.first_day)
    )
    end = coalesce(
        date_sub(lead("served_day").over(zone_window), 1), lit(window.last_day)
    )
    return (
        daily_counts.withColumn("days", sequence(start, end))
        .withColumn("pickup_date", explode("days"))
        .selectExpr(
            "PULocationID",
            "pickup_date",
            "IF(pickup_date = served_day, trips, 0) trips",
        )
    )


def zone_trend(trips: DataFrame, window: TimeRange = DEFAULT_WINDOW) -> DataFrame:
    """Return `daily_zone_trips` with a seven-day rolling mean and the week-over-week change."""
    zone_window = Window.partitionBy("PULocationID").orderBy("pickup_date")
    week_window = zone_window.rowsBetween(-6, 0)
    return daily_zone_trips(trips, window).withColumns(
        {
            "mean_7_days": when(
                count("*").over(week_window) == 7, avg("trips").over(week_window)
            ),
            "change_from_last_week": col("trips") - lag("trips", 7).over(zone_window),
        }
    )


def daily_peak_concurrency(
    trips: DataFrame, window: TimeRange = DEFAULT_WINDOW
) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Concurrency is a running sum of pickups minus dropoffs. It is computed within each minute in
    parallel, so the running sum across the day needs only one row per minute.
    """
    minute_window = Window.partitionBy("minute").orderBy("instant")
    running_delta = F.sum("change").over(
        minute_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    minute_stats = (
        _concurrency_deltas(trips, window)
        .withColumn("minute", slot("instant", MINUTE))
        .withColumn("rise", running_delta)
        .groupBy("minute")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            expr("min_by(instant, struct(-rise, instant)) AS instant"),
        )
        .withColumn("service_date", col("instant").cast("date"))
    )
    day_window = Window.partitionBy("service_date").orderBy("minute")
    running_total = F.sum("change").over(
        day_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        minute_stats.withColumn("level", running_total - col("change") + col("rise"))
        .groupBy("service_date")
        .agg(
            F.max("level").alias("peak_trips"),
            expr("min_by(instant, struct(-level, instant)) AS peak_at"),
        )
    )


def _concurrency_deltas(trips: DataFrame, window: TimeRange) -> DataFrame:
    """Return the net change in concurrent trips at each pickup, dropoff and midnight.

    The count resets each day, so a trip that spans midnight is counted as starting again then.
    """
    first_day = greatest(col(PICKUP).cast("date"), lit(window.first_day))
    last_day = least(col(DROPOFF).cast("date"), lit(window.last_day))
    trip_days = (
        trips.filter("total_amount IS NULL OR total_amount >= 0")
        .filter(first_day <= last_day)
        .withColumn("day_no", explode(sequence(lit(0), datediff(last_day, first_day))))
        .withColumn("day", date_add(first_day, "day_no"))
    )
    midnight = "CAST(day AS TIMESTAMP_NTZ)"
    endpoints = explode_rows(
        [
            {"instant": f"greatest({PICKUP}, {midnight})", "change": "1"},
            {"instant": f"IF(DATE({DROPOFF}) = day, {DROPOFF}, NULL)", "change": "-1"},
        ]
    )
    events = trip_days.select(endpoints).filter("instant IS NOT NULL")
    days = single_row_df(trips.sparkSession).select(explode_dates(window).alias("day"))
    midnights = days.selectExpr(f"{midnight} AS instant", "0 AS change")
    return (
        events.unionByName(midnights)
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
    )
