"""Fare prediction, used to validate charged amounts."""

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from farelake.functions.clock import month_index, seconds_between
from farelake.models.regression import Regression
from farelake.periods import Period
from farelake.schema import DROPOFF, PICKUP, PICKUP_MONTH, ROUTE_KEY, SILVER_COLUMNS


@dataclass(frozen=True)
class SpeedThresholds:
    """Bounds for validating distance and duration against each other. Neither has an absolute cap.

    A speed above `fastest_mph` indicates an odometer fault, and a speed below `slowest_mph`
    indicates a meter left running. Both checks allow `slack_minutes` for stops and for clocks
    that were started late.
    """

    slowest_mph: float = 2
    fastest_mph: float = 80
    slack_minutes: float = 60

    def believed(self, miles: Column, minutes: Column) -> dict[str, Column]:
        """Return `miles` and `minutes` with null or implausible values replaced by 0."""
        max_miles = self.fastest_mph * (minutes + self.slack_minutes) / 60
        miles = when(miles.between(0, max_miles), miles).otherwise(0.0)
        max_minutes = 60 * miles / self.slowest_mph + self.slack_minutes
        return {
            "miles": miles,
            "minutes": when(minutes <= max_minutes, minutes).otherwise(0.0),
        }


FARE_MODEL = Regression(
    label="total_amount",
    features=(
        "miles",
        "greatest(miles - 15, 0)",  # long trips often have a flat fare
        "minutes",
        "IF(miles = 0, 1, 0)",
        "IF(miles = 0, minutes, 0)",  # duration is a proxy for missing distance
        "IF(minutes = 0, 1, 0)",
        "IF(payment_type = 1, 1, 0)",  # the total only includes tips paid by card
        "IF(payment_type = 1, miles, 0)",
        "IF(pickup_hour BETWEEN 6 AND 15, 0, 1)",
        "IF(is_older, 1, 0)",  # tariffs change; the previous month reflects current rates
        "IF(is_older, miles, 0)",
    ),
    group=ROUTE_KEY,
    prior_rows=5,
    outlier_limit=5.0,
    reweightings=1,
)


def predict_totals(
    trips: DataFrame, month: Period, thresholds: SpeedThresholds = SpeedThresholds()
) -> DataFrame:
    """Return the month's charged trips with `predicted_total`, training on earlier months only."""
    readings = thresholds.believed(
        col("trip_distance"), seconds_between(PICKUP, DROPOFF) / 60
    )
    is_older = month_index(*PICKUP_MONTH) < month.number - 1
    charged_df = trips.filter("total_amount > 0").withColumns(
        readings | {"is_older": is_older}
    )
    train_df = charged_df.filter(month_index(*PICKUP_MONTH) < month.number)
    model = FARE_MODEL.fit(train_df.filter(col("total_amount") < inf))
    scored_df = model.predict(
        charged_df.filter(month_index(*PICKUP_MONTH) == month.number), "estimate"
    )
    return scored_df.selectExpr(
        *SILVER_COLUMNS, "greatest(estimate, 0D) AS predicted_total"
    )
