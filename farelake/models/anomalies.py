"""Per-route anomaly scoring, to detect data quality issues that the declared rules do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest

from farelake.functions.clock import seconds_between
from farelake.operators.frames import unpivot_numeric
from farelake.operators.joins import LookupTable
from farelake.operators.ordered import exact_percentiles
from farelake.schema import DROPOFF, PICKUP, ROUTE_KEY, SILVER_COLUMNS
from farelake.sources.scratch import materialize

# These features are roughly normal on a log scale. The constants avoid ln(0) and represent the
# fixed part of a trip's duration and price, which does not depend on its distance.
FEATURES = {
    "distance": "ln(abs(trip_distance) + 0.1)",
    "duration": "ln(minutes + 0.5)",
    "amount": "ln(abs(total_amount) + 1)",
    "speed": "ln(abs(trip_distance) + 0.1) - ln(minutes + 0.5)",
    "price_per_mile": "ln(abs(total_amount) + 1) - ln(abs(trip_distance) + 2)",
}

_NORMAL_IQR = 1.349
_MIN_CITY_SPREAD = 0.1
# The next two are in citywide standard deviations. Training excludes values beyond the threshold.
_TRAINING_OUTLIER_THRESHOLD = 4
_MIN_ROUTE_SPREAD = 0.25
# A route's own variance outweighs the citywide prior once it has this many trips.
_PRIOR_TRIPS = 10


def score_trips(trips: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return each trip with its `anomaly_score`, top feature (`main_trait`) and `is_anomaly` flag.

    The score is the largest absolute z-score of any feature against its route baseline. Baselines
    exclude outliers and are shrunk toward the citywide baseline for routes with few trips.
    Refunds are scored by their absolute amount, and null features are ignored.
    """
    features_df = trips.withColumn(
        "minutes", seconds_between(PICKUP, DROPOFF) / 60
    ).selectExpr(
        *SILVER_COLUMNS, *[f"{formula} AS {name}" for name, formula in FEATURES.items()]
    )
    standardized = _standardize_features(features_df)
    with_baselines = LookupTable(
        materialize(_compute_route_baselines(standardized)), ROUTE_KEY
    ).join(standardized)
    z_scores = [
        f"abs({name} - {name}_mean) / {name}_spread AS {name}" for name in FEATURES
    ]
    top_feature_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in FEATURES)
    return (
        with_baselines.selectExpr(*SILVER_COLUMNS, *z_scores)
        .withColumn("anomaly_score", greatest(*FEATURES))
        .selectExpr(
            *SILVER_COLUMNS,
            "anomaly_score",
            f"CASE anomaly_score {top_feature_cases} END AS main_trait",
            f"anomaly_score > {threshold} AS is_anomaly",
        )
    )


def _standardize_features(features_df: DataFrame) -> DataFrame:
    """Convert each feature to a robust z-score using the citywide median and IQR."""
    rounded = unpivot_numeric(features_df, [], list(FEATURES)).selectExpr(
        "column_name", "rint(value * 100) / 100 AS value"
    )
    percentiles = {"q1": 25, "median": 50, "q3": 75}
    scaled = {}
    for stats in exact_percentiles(
        rounded, ["column_name"], "value", percentiles
    ).collect():
        stddev = max((stats.q3 - stats.q1) / _NORMAL_IQR, _MIN_CITY_SPREAD)
        scaled[stats.column_name] = (col(stats.column_name) - stats.median) / stddev
    return features_df.withColumns(scaled)


def _compute_route_baselines(standardized: DataFrame) -> DataFrame:
    """Compute each feature's mean and stddev per route, shrunk toward the citywide 0 and 1."""
    aggregates = []
    for name in FEATURES:
        is_inlier = f"abs({name}) <= {_TRAINING_OUTLIER_THRESHOLD}"
        count = f"count_if({is_inlier})"
        total = f"sum(IF({is_inlier}, {name}, 0))"
        mean = f"{total} / ({count} + 1)"
        sum_squares = f"sum(IF({is_inlier}, {name} * {name}, 0)) - {total} * {mean}"
        stddev = f"sqrt(({sum_squares} + {_PRIOR_TRIPS}) / ({count} + {_PRIOR_TRIPS}))"
        aggregates.append(expr(f"{mean} AS {name}_mean"))
        aggregates.append(
            expr(f"greatest({stddev}, {_MIN_ROUTE_SPREAD}D) AS {name}_spread")
        )
    return standardized.groupBy(*ROUTE_KEY).agg(*aggregates)
