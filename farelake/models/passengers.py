"""Imputation of missing passenger counts."""

from pyspark.sql import DataFrame

from farelake.functions.clock import month_index
from farelake.models.regression import Regression
from farelake.periods import Period
from farelake.schema import PICKUP, PICKUP_MONTH, SILVER_COLUMNS

FEWEST, MOST = 1, 9

PASSENGER_COUNT_MODEL = Regression(
    label="passenger_count",
    features=(
        f"IF(weekday({PICKUP}) >= 5, 1, 0)",
        "IF(pickup_hour BETWEEN 6 AND 19, 0, 1)",
        "sin(pickup_hour * pi() / 12)",
        "cos(pickup_hour * pi() / 12)",
        "IF(trip_distance > 0 AND trip_distance < DOUBLE('Infinity'), log1p(trip_distance), 0)",
    ),
    group=["PULocationID"],
    prior_rows=20,
)


def impute_passenger_counts(trips: DataFrame, month: Period) -> DataFrame:
    """Predict passenger counts for the month's trips and impute nulls in `filled_passengers`.

    The model is trained only on plausible counts from earlier months.
    """
    train_df = trips.filter(month_index(*PICKUP_MONTH) < month.number)
    model = PASSENGER_COUNT_MODEL.fit(
        train_df.filter(f"passenger_count BETWEEN {FEWEST} AND {MOST}")
    )
    scored_df = model.predict(
        trips.filter(month_index(*PICKUP_MONTH) == month.number), "estimate"
    )
    predicted = f"least(greatest(estimate, {FEWEST}D), {MOST}D)"
    return scored_df.selectExpr(
        *SILVER_COLUMNS,
        f"{predicted} AS predicted_passengers",
        f"coalesce(DOUBLE(passenger_count), {predicted}) AS filled_passengers",
    )
