"""Analyze the impact of reissued files on rows, trips and reports without applying them."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit, try_divide

from farelake.functions.clock import on_days, timestamp_sql
from farelake.functions.counts import count_where, total
from farelake.functions.money import cents_to_bigint_sql, cents
from farelake.operators.changes import plan_reissues
from farelake.operators.cleaning import filter_valid_rows, with_pickup_parts
from farelake.operators.differences import count_rows_per_day
from farelake.operators.frames import explode_rows, union_all
from farelake.operators.joins import LookupTable
from farelake.operators.rules import DEFAULT_RULES, QualityRules
from farelake.schema import (
    INGESTED_AT,
    PICKUP,
    PICKUP_MONTH,
    SILVER_COLUMNS,
    SOURCE_FILE,
    TRIP_COLUMNS,
)
from farelake.sources.scratch import materialize

_CUTOFFS_PER_PASS = 63


def reissue_changes(bronze: DataFrame, reissues: DataFrame) -> DataFrame:
    """Summarize the differences between each file's latest reissue and its latest load.

    The versions are compared as multisets of trip records, so a corrected row counts as one removed
    row and one added row.
    """
    combined = _union_with_reissue_flag(bronze, reissues)
    latest_timestamps = combined.groupBy(SOURCE_FILE).agg(
        expr(f"max({INGESTED_AT}) FILTER (WHERE NOT reissued) AS loaded_at"),
        expr(f"max({INGESTED_AT}) FILTER (WHERE reissued) AS reissued_at"),
    )
    record_counts = (
        LookupTable(
            materialize(latest_timestamps.filter("reissued_at IS NOT NULL")),
            [SOURCE_FILE],
        )
        .join(combined)
        .filter(f"{INGESTED_AT} = IF(reissued, reissued_at, loaded_at)")
        .groupBy(SOURCE_FILE, *TRIP_COLUMNS)
        .agg(
            count_where("NOT reissued").alias("old"),
            count_where("reissued").alias("new"),
        )
        .withColumn("cents", cents("total_amount"))
    )
    return record_counts.groupBy(col(SOURCE_FILE).alias("source_file")).agg(
        total("old").alias("old_rows"),
        total("new").alias("new_rows"),
        total("least(old, new)").alias("unchanged_rows"),
        total("greatest(old - new, 0)").alias("removed_rows"),
        total("greatest(new - old, 0)").alias("added_rows"),
        total(cents_to_bigint_sql("(new - old) * cents")).alias("change_cents"),
    )


def trip_changes(
    bronze: DataFrame, reissues: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the trips that applying the reissues would add ('insert') or remove ('delete').

    A trip that also appears in another file is unchanged. Only affected pickup days are compared.
    """
    plan = plan_reissues(reissues)
    affected_days = count_rows_per_day(
        filter_valid_rows(plan.affected_rows(bronze), rules)
    )
    rows = plan.withdrawn.join(_union_with_reissue_flag(bronze, plan.new_rows), "left")
    return (
        filter_valid_rows(
            rows.filter(on_days(PICKUP, affected_days)),
            rules,
            keep=["reissued", "issued_at"],
        )
        .groupBy(*SILVER_COLUMNS)
        .agg(
            expr("bool_or(NOT reissued) AS held_before"),
            expr("bool_or(reissued OR issued_at IS NULL) AS held_after"),
        )
        .filter("held_before != held_after")
        .selectExpr("IF(held_after, 'insert', 'delete') AS change", *SILVER_COLUMNS)
    )


def monthly_history(
    bronze: DataFrame,
    reissues: DataFrame,
    cutoffs: Sequence[date],
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the trip count and mean amount per pickup month as of the start of each cutoff day.

    To avoid cleaning the table once per cutoff, each row carries a bitmask of the cutoffs at which
    it was active. Deduplication ORs the bitmasks, so 63 cutoffs share one shuffle.
    """
    return union_all(
        _compute_history_batch(
            bronze, reissues, cutoffs[start : start + _CUTOFFS_PER_PASS], rules
        )
        for start in range(0, len(cutoffs), _CUTOFFS_PER_PASS)
    )


def _compute_history_batch(
    bronze: DataFrame, reissues: DataFrame, cutoffs: Sequence[date], rules: QualityRules
) -> DataFrame:
    active_rows = _with_cutoff_bits(bronze, reissues, cutoffs).filter("in_force != 0")
    trips = (
        filter_valid_rows(active_rows, rules, keep=["in_force"])
        .groupBy(*SILVER_COLUMNS)
        .agg(bit_or("in_force").alias("in_force"))
    )
    partial_aggs = (
        with_pickup_parts(trips)
        .groupBy(*PICKUP_MONTH, "in_force")
        .agg(
            count("*").alias("trips"),
            count("total_amount").alias("amounts"),
            F.sum("total_amount").alias("amount_sum"),
        )
    )
    cutoff_bits = explode_rows(
        {"as_of": f"DATE '{day}'", "bit": str(bit)} for bit, day in enumerate(cutoffs)
    )
    return (
        partial_aggs.select("*", cutoff_bits)
        .filter("bit_get(in_force, bit) = 1")
        .groupBy("as_of", *PICKUP_MONTH)
        .agg(
            F.sum("trips").alias("trips"),
            try_divide(F.sum("amount_sum"), F.sum("amounts")).alias("mean_total"),
        )
    )


def _with_cutoff_bits(
    bronze: DataFrame, reissues: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Add an `in_force` bitmask, with bit i set if the row's file version was active at cutoff i."""
    latest_reissue_aggs, bit_exprs = [], []
    for bit, day in enumerate(cutoffs):
        before_cutoff = (
            f"{INGESTED_AT} < {timestamp_sql(datetime.combine(day, time.min))}"
        )
        latest_reissue_aggs.append(
            expr(f"max({INGESTED_AT}) FILTER (WHERE {before_cutoff}) AS issue_{bit}")
        )
        is_active = f"IF(reissued, {INGESTED_AT} = issue_{bit}, {before_cutoff} AND issue_{bit} IS NULL)"
        bit_exprs.append(f"IF({is_active}, {1 << bit}L, 0L)")
    latest_reissues = reissues.groupBy(SOURCE_FILE).agg(*latest_reissue_aggs)
    rows = LookupTable(latest_reissues, [SOURCE_FILE]).join(
        _union_with_reissue_flag(bronze, reissues), "left"
    )
    return rows.withColumn("in_force", expr(" | ".join(bit_exprs)))


def _union_with_reissue_flag(bronze: DataFrame, reissues: DataFrame) -> DataFrame:
    return bronze.withColumn("reissued", lit(False)).unionByName(
        reissues.withColumn("reissued", lit(True)), allowMissingColumns=True
    )
