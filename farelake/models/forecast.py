"""Daily trip forecasts per pickup zone, used as a baseline for validating new loads."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, try_divide

from farelake.operators.demand import daily_zone_trips
from farelake.periods import DEFAULT_WINDOW, TimeRange
from farelake.sources.scratch import materialize

# Days below this fraction of their weekday's median are excluded as outages or holidays.
_USUAL_SHARE = 0.8
# A zone's weekly pattern outweighs the citywide prior once it has this many trips on a weekday.
_PRIOR_TRIPS = 10
_MIN_TREND_DAYS = 28


def forecast_zone_trips(
    trips: DataFrame, first_day: date, window: TimeRange = DEFAULT_WINDOW
) -> DataFrame:
    """Return forecast and actual trips per zone and day, from `first_day` to the end of the window.

    Training uses only days before `first_day`. The forecast is the product of the day's expected
    citywide trips, the zone's share of trips and the zone's day-of-week factor.
    """
    daily = materialize(daily_zone_trips(trips, window)).withColumn(
        "day_no", datediff("pickup_date", lit(window.first_day))
    )
    train_days = (first_day - window.first_day).days
    city_counts = np.zeros(train_days)
    city_totals = daily.filter(f"day_no < {train_days}").groupBy("day_no").sum("trips")
    for day_no, count in city_totals.collect():
        city_counts[day_no] = count
    is_inlier, expected = fit_city_baseline(
        city_counts, (window.last_day - window.first_day).days + 1
    )

    with_baseline = daily.selectExpr(
        "*", f"{_by_day(expected)} AS city_trips", f"{_by_day(is_inlier)} AS is_usual"
    )
    zone_window = Window.partitionBy("PULocationID")
    zone_weekday_window = Window.partitionBy("PULocationID", F.weekday("pickup_date"))
    zone_sum = expr("sum(trips * is_usual)")
    city_sum = expr("sum(city_trips * is_usual)")
    share = coalesce(
        try_divide(zone_sum.over(zone_window), city_sum.over(zone_window)), lit(0.0)
    )
    weekday_factor = (zone_sum.over(zone_weekday_window) + _PRIOR_TRIPS) / (
        share * city_sum.over(zone_weekday_window) + _PRIOR_TRIPS
    )
    return (
        with_baseline.withColumn(
            "forecast_trips", col("city_trips") * share * weekday_factor
        )
        .withColumn(
            "is_known",
            expr(f"bool_or(day_no < {train_days} AND trips > 0)").over(zone_window),
        )
        .filter(f"is_known AND day_no >= {train_days}")
        .selectExpr(
            "PULocationID", "pickup_date", "trips AS actual_trips", "forecast_trips"
        )
    )


def fit_city_baseline(
    counts: np.ndarray, num_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of observed inlier days and the expected daily trips, both of length `num_days`.

    The baseline is a per-weekday level times a linear trend, both fitted to the inlier days.
    """
    day_no = np.arange(num_days)
    is_observed = day_no < len(counts)
    counts = np.pad(counts, (0, num_days - len(counts)))
    is_inlier = np.zeros(num_days, bool)
    level = np.full(num_days, counts.sum() / max(is_observed.sum(), 1))
    for weekday in np.unique(day_no[is_observed] % 7):
        on_weekday = day_no % 7 == weekday
        median = np.median(counts[on_weekday & is_observed])
        # Allow for Poisson noise: small counts naturally vary by about their square root.
        is_inlier |= (
            on_weekday
            & is_observed
            & (counts >= _USUAL_SHARE * median - 2 * np.sqrt(median))
        )
        level[on_weekday] = counts[on_weekday & is_inlier].mean()
    fit_mask = is_inlier & (level > 0)
    if fit_mask.sum() < _MIN_TREND_DAYS:
        return is_inlier, level
    trend = np.polynomial.Polynomial.fit(
        day_no[fit_mask], counts[fit_mask] / level[fit_mask], deg=1
    )
    return is_inlier, level * np.maximum(trend(day_no), 0)


def _by_day(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value):.17e}' for value in values)})[day_no]"
