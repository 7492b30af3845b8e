"""Business reports on the cleaned trips: revenue, passengers, routes and demand."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import demand, revenue
from farelake.plans.reports import hourly_report, monthly_report
from farelake.queries.inputs import MAY, build_lake, read_trips, read_zones
from farelake.queries.sql_parts import (
    AMOUNT_CENTS,
    CLEAN_TRIPS,
    CALENDAR_DAYS,
    rounded_mean,
)


def monthly_average_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and return the trip count and mean amount per pickup month."""
    return monthly_report(build_lake(spark, data_dir))


MONTHLY_AVERAGE_TOTAL_SQL = f"""
SELECT pickup_year AS ano, pickup_month AS mes, count(*) AS qtd_corridas,
       {rounded_mean("total_amount")} AS media_total_amount
FROM {CLEAN_TRIPS} GROUP BY ALL ORDER BY ALL
"""


def may_hourly_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table and return May's trip count and mean passenger count per hour."""
    return hourly_report(build_lake(spark, data_dir), MAY)


MAY_HOURLY_PASSENGERS_SQL = f"""
SELECT pickup_hour AS hora_do_dia, count(*) AS qtd_corridas,
       {rounded_mean("passenger_count")} AS media_passenger_count
FROM {CLEAN_TRIPS} WHERE pickup_month = 5 GROUP BY ALL ORDER BY ALL
"""


def refund_effect_on_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly refund totals and the mean amount with and without refunds."""
    return revenue.refund_effect(read_trips(spark, data_dir))


REFUND_EFFECT_ON_AVERAGE_SQL = f"""
SELECT pickup_year, pickup_month, count(*) AS trips, count(*) FILTER (total_amount < 0) AS refunds,
       round(sum(IF(total_amount < 0, total_amount, 0)::DECIMAL(28, 8)), 2)::DOUBLE AS refund_sum,
       avg(total_amount) AS mean_total,
       avg(total_amount) FILTER (total_amount >= 0) AS mean_without_refunds
FROM {CLEAN_TRIPS} GROUP BY ALL
"""


def revenue_by_district_and_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip counts and revenue by month, pickup district and payment type."""
    return revenue.revenue_rollup(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


REVENUE_BY_DISTRICT_AND_PAYMENT_SQL = f"""
SELECT (3 - grouping(pickup_month) - grouping(district) - grouping(payment_type))::INTEGER AS level,
       pickup_year, pickup_month, district, payment_type,
       count(*) AS trips, sum({AMOUNT_CENTS})::BIGINT AS revenue_cents
FROM (SELECT t.*, coalesce(district, 'Unknown') AS district
      FROM {CLEAN_TRIPS} t LEFT JOIN taxi_zones ON locationid = PULocationID)
GROUP BY ROLLUP ((pickup_year, pickup_month), district, payment_type) HAVING trips > 0
"""


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes by trip count, with zone names and mean amount."""
    return revenue.busiest_routes(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


TOP_ROUTES_PER_MONTH_SQL = f"""
WITH routes AS (
    SELECT pickup_year, pickup_month, PULocationID, DOLocationID, count(*) AS trips,
           avg(total_amount) AS mean_total
    FROM {CLEAN_TRIPS} WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL)
SELECT pickup_year, pickup_month,
       (row_number() OVER (PARTITION BY pickup_year, pickup_month
                           ORDER BY trips DESC, PULocationID, DOLocationID))::INTEGER AS route_rank,
       PULocationID, DOLocationID, origin.zone_name AS pickup_zone,
       destination.zone_name AS dropoff_zone, trips, mean_total
FROM routes
LEFT JOIN taxi_zones origin ON origin.locationid = PULocationID
LEFT JOIN taxi_zones destination ON destination.locationid = DOLocationID
QUALIFY route_rank <= 10
"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, passenger and duration metrics for all 168 hours of the week."""
    return demand.weekly_pattern(read_trips(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH calendar AS (
    SELECT isodow(day)::INTEGER AS weekday, count(*) AS days, unnest(range(24))::INTEGER pickup_hour
    FROM {CALENDAR_DAYS} GROUP BY 1),
trips AS (SELECT *, isodow(tpep_pickup_datetime) AS weekday FROM {CLEAN_TRIPS})
SELECT calendar.weekday, pickup_hour, count(pickup_year) AS trips,
       count(pickup_year) / days AS trips_per_day, avg(passenger_count) AS mean_passengers,
       avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6E7 AS mean_minutes
FROM calendar LEFT JOIN trips USING (weekday, pickup_hour)
GROUP BY calendar.weekday, pickup_hour, days
"""


def daily_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily trips per zone with 7-day rolling mean and week-over-week change."""
    return demand.zone_trend(read_trips(spark, data_dir))


DAILY_ZONE_TREND_SQL = f"""
WITH served AS (
    SELECT PULocationID, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n
    FROM {CLEAN_TRIPS} WHERE PULocationID IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT PULocationID, DATE '2023-01-01' + unnest(range(151))::INTEGER AS pickup_date
    FROM (SELECT DISTINCT PULocationID FROM served)),
daily AS (
    SELECT PULocationID, pickup_date, coalesce(n, 0) AS trips
    FROM calendar LEFT JOIN served USING (PULocationID, pickup_date))
SELECT *, IF(pickup_date >= DATE '2023-01-07', avg(trips) OVER (zone ROWS 6 PRECEDING), NULL)
              AS mean_7_days,
       trips - lag(trips, 7) OVER zone AS change_from_last_week
FROM daily WINDOW zone AS (PARTITION BY PULocationID ORDER BY pickup_date)
"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent trips, a lower bound on the number of active cabs."""
    return demand.daily_peak_concurrency(read_trips(spark, data_dir))


PEAK_CONCURRENT_TRIPS_SQL = f"""
WITH events AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS instant, unnest([1, -1]) AS step
    FROM {CLEAN_TRIPS} WHERE coalesce(total_amount, 0) >= 0
    UNION ALL SELECT day::TIMESTAMP, 0 FROM {CALENDAR_DAYS}),
levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM events GROUP BY instant)
SELECT instant::DATE AS service_date, under_way AS peak_trips, instant AS peak_at
FROM levels WHERE instant < TIMESTAMP '2023-06-01'
QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY under_way DESC, instant) = 1
"""
