"""Builds with data quality outputs: quarantined rows, expectation results and run metrics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from farelake.functions.counts import percent, count_where, total
from farelake.lake import Lake
from farelake.operators.cleaning import rejected_rows, count_trip_copies
from farelake.operators.expectations import check_expectations, describe_failures
from farelake.operators.frames import single_row_df
from farelake.operators.rules import QualityRules, Rule
from farelake.periods import Period
from farelake.plans.silver import BuildReport, build_silver
from farelake.schema import FILE_PERIOD, PICKUP, SILVER_COLUMNS, SOURCE_FILE
from farelake.sources.table import Table

log = logging.getLogger(__name__)

# Recommended checks in addition to the timestamp rules.
CONTENT_EXPECTATIONS = (
    Rule("passenger_count_present", "passenger_count IS NULL", "warn"),
    Rule("total_not_negative", "total_amount < 0", "warn"),
    Rule("source_file_present", f"{SOURCE_FILE} IS NULL OR {SOURCE_FILE} = ''", "fail"),
)

RUN_METRICS_COLUMNS = {
    "year": "int",
    "month": "int",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "removed_pct": "double",
    "negative_totals": "bigint",
    "null_passengers": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
}


def quarantine(lake: Lake) -> Table:
    return lake.side_table("quarantine", FILE_PERIOD)


def expectation_results_table(lake: Lake) -> Table:
    return lake.side_table("expectations")


def run_trips_table(lake: Lake) -> Table:
    return lake.side_table("by_run", FILE_PERIOD)


def run_metrics(lake: Lake) -> Table:
    return lake.side_table("run_metrics", FILE_PERIOD)


def build_with_quarantine(lake: Lake) -> BuildReport:
    """Build silver and overwrite the `quarantine` table with the rejected rows."""
    lake.bronze.recover()
    # Rejected rows are sparse, so rebalance to avoid writing one small file per scan task.
    rejected_df = rejected_rows(lake.bronze.read(), lake.rules).hint(
        "rebalance", *FILE_PERIOD
    )
    quarantine(lake).overwrite(rejected_df)
    return build_silver(lake)


def validate_and_build(lake: Lake, expectations: Sequence[Rule] = ()) -> bool:
    """Validate bronze against the lake's rules and `expectations`; return whether silver was built.

    All check results are written to `expectation_results_table`. Silver is built only if every
    "fail" expectation passes, and excludes rows that violate a "drop" expectation.
    """
    rules = lake.rules.plus(*expectations)
    results_table = expectation_results_table(lake)
    lake.bronze.recover()
    results_table.overwrite(check_expectations(lake.bronze.read(), rules.all))
    if failures := describe_failures(results_table.read()):
        log.error("Not published: %s", failures)
        return False
    build_silver(replace(lake, rules=QualityRules(rules.window).plus(*rules.dropping)))
    return True


def run_with_metrics(lake: Lake, period: Period) -> None:
    """Clean one file period in isolation, write it to `run_trips_table` and update `run_metrics`.

    Metrics are observed during the write, so they need no extra pass over the data.
    """
    is_valid = "reason IS NULL"
    observation = Observation()
    trip_counts_df = count_trip_copies(
        lake.bronze.read([period]), lake.rules, within=FILE_PERIOD
    ).observe(
        observation,
        total("copies").alias("rows_in"),
        count_where(is_valid).alias("rows_out"),
        percent(f"sum(copies) - count_if({is_valid})", "sum(copies)").alias(
            "removed_pct"
        ),
        count_where(f"{is_valid} AND total_amount < 0").alias("negative_totals"),
        count_where(f"{is_valid} AND passenger_count IS NULL").alias("null_passengers"),
        expr(f"STRING(min(IF({is_valid}, {PICKUP}, NULL))) AS first_pickup"),
        expr(f"STRING(max(IF({is_valid}, {PICKUP}, NULL))) AS last_pickup"),
    )
    trips_df = trip_counts_df.filter(is_valid).select(*SILVER_COLUMNS, *FILE_PERIOD)
    run_trips_table(lake).replace_partitions(trips_df, [period])
    metrics_df = _build_metrics_row(lake, period._asdict() | observation.get)
    run_metrics(lake).replace_partitions(metrics_df, [period])


def read_run_metrics(lake: Lake) -> DataFrame:
    """Read `run_metrics`, or return an empty DataFrame before the first run."""
    table = run_metrics(lake)
    return (
        table.read().select(*RUN_METRICS_COLUMNS)
        if table.exists()
        else _build_metrics_row(lake, {}).limit(0)
    )


def _build_metrics_row(lake: Lake, metrics: Mapping[str, object]) -> DataFrame:
    columns = [
        lit(metrics.get(name)).cast(dtype).alias(name)
        for name, dtype in RUN_METRICS_COLUMNS.items()
    ]
    return single_row_df(lake.spark).select(*columns)
