"""Models built on the cleaned trips. Multi-pass models materialize them to avoid recomputation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.models.anomalies import score_trips
from farelake.models.clusters import cluster_zones
from farelake.models.fares import predict_totals
from farelake.models.forecast import forecast_zone_trips
from farelake.models.passengers import impute_passenger_counts
from farelake.queries.inputs import MAY, read_trips
from farelake.sources.scratch import materialize


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day demand profile."""
    return cluster_zones(read_trips(spark, data_dir))


def total_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict total amounts for May's charged trips with a model trained on earlier months."""
    return predict_totals(materialize(read_trips(spark, data_dir)), MAY)


def missing_passenger_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passenger counts for May's trips and use them to impute missing values."""
    return impute_passenger_counts(materialize(read_trips(spark, data_dir)), MAY)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts per zone for the last two weeks of May."""
    return forecast_zone_trips(read_trips(spark, data_dir), first_day=date(2023, 5, 18))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip with its route-relative anomaly score and the feature driving it."""
    return score_trips(materialize(read_trips(spark, data_dir)))
