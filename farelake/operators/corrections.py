"""Trip-level corrections, matched on vendor, timestamps and zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.cleaning import filter_valid_rows, with_pickup_parts
from farelake.operators.joins import join_null_safe, split_by_possible_match
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.schema import INGESTED_AT, SILVER_COLUMNS, TRIP_KEY


def extract_corrections(
    bronze: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct valid trips in `bronze`, each with its latest ingestion time."""
    trips = filter_valid_rows(bronze, rules, keep=[INGESTED_AT]).groupBy(
        *SILVER_COLUMNS
    )
    return with_pickup_parts(trips.agg(F.max(INGESTED_AT).alias(INGESTED_AT)))


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the most recently ingested corrections for each trip key.

    A key may have several rows, such as a fare and its refund. An aggregate and a join are used
    because Spark can split skewed partitions in a join but not in a window.
    """
    latest_times = corrections.groupBy(*TRIP_KEY).agg(
        F.max(INGESTED_AT).alias(INGESTED_AT)
    )
    return join_null_safe(
        corrections, latest_times, [*TRIP_KEY, INGESTED_AT], "semi"
    ).drop(INGESTED_AT)


def upsert_trips(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` from `get_latest_corrections`, replacing all rows with a matching trip key.

    Only trips that might match a correction are shuffled for the join.
    """
    candidates, unaffected = split_by_possible_match(trips, updates, TRIP_KEY)
    unmatched = join_null_safe(
        candidates, _distinct_trip_keys(updates), TRIP_KEY, "anti"
    )
    # Spark plans a union's first branch differently, so only later ones reuse an earlier shuffle.
    return updates.select(*trips.columns).unionByName(unaffected).unionByName(unmatched)


def find_changed_trips(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the trips that `upsert_trips` would delete or insert."""
    candidates, _ = split_by_possible_match(trips, updates, TRIP_KEY)
    combined = join_null_safe(
        candidates, _distinct_trip_keys(updates), TRIP_KEY, "semi"
    ).unionByName(updates)
    return combined.groupBy(*trips.columns).count().filter("count = 1").drop("count")


def _distinct_trip_keys(trips: DataFrame) -> DataFrame:
    return trips.select(*TRIP_KEY).distinct()
