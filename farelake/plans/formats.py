"""Copy the consumption table to other storage formats and verify the copies against it."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from farelake.functions.counts import count_where
from farelake.functions.hashes import checksum
from farelake.functions.money import rounded_sum
from farelake.functions.quoting import string_literal_sql
from farelake.lake import Lake
from farelake.operators.frames import collect_periods, union_all
from farelake.schema import DROPOFF, PICKUP, PICKUP_MONTH
from farelake.sources.parallel import run_concurrently
from farelake.sources.scratch import materialize
from farelake.sources.table import FILE_FORMATS, Table, build_partition_filter

_ORIGINAL_LABEL = "original"


def write_format_copies(
    lake: Lake, trips: DataFrame, formats: Sequence[str] = FILE_FORMATS
) -> dict[str, Table]:
    """Write the trips to one table per format. Schemas are stored in the catalog, not inferred.

    `trips` should be materialized, since it is read once per copy and by `verify_format_copies`.
    """
    tables = [
        replace(lake.side_table(f, PICKUP_MONTH), storage_format=f) for f in formats
    ]
    run_concurrently(lake.spark, lambda table: table.overwrite(trips), tables)
    return dict(zip(formats, tables))


def verify_format_copies(trips: DataFrame, copies: Mapping[str, Table]) -> DataFrame:
    """Read the copies back and return metrics and mismatch counts per format and pickup month.

    Each dataset is aggregated to a count and a checksum per month, which avoids shuffling its rows.
    Only the months where a copy differs from the original are then compared row by row.
    """
    datasets = {_ORIGINAL_LABEL: trips} | {
        name: table.read() for name, table in copies.items()
    }
    rows = union_all(
        df.withColumn("storage_format", lit(name)) for name, df in datasets.items()
    )
    metrics = materialize(_aggregate_monthly_metrics(rows, trips.columns))
    mismatched_months = (
        metrics.groupBy(*PICKUP_MONTH, "trips", "checksum")
        .count()
        .filter(col("count") < len(datasets))
    )
    rows_to_compare = rows.filter(
        build_partition_filter(
            PICKUP_MONTH, collect_periods(mismatched_months, PICKUP_MONTH)
        )
    )
    return (
        metrics.filter(col("storage_format") != _ORIGINAL_LABEL)
        .join(
            _count_mismatched_rows(rows_to_compare, list(copies)),
            ["storage_format", *PICKUP_MONTH],
            "full",
        )
        .drop("checksum")
        .fillna(0, ["trips", "null_passengers", "differing_rows"])
    )


def _aggregate_monthly_metrics(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy("storage_format", *PICKUP_MONTH).agg(
        count("*").alias("trips"),
        rounded_sum("total_amount").alias("total_amount_sum"),
        count_where("passenger_count IS NULL").alias("null_passengers"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(DROPOFF).alias("last_dropoff"),
        checksum(columns).alias("checksum"),
    )


def _count_mismatched_rows(rows: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Count the rows found only in the copy or only in the original, per format and month."""
    count_diffs = [
        count_where(f"storage_format = {string_literal_sql(name)}")
        - count_where(f"storage_format = {string_literal_sql(_ORIGINAL_LABEL)}")
        for name in formats
    ]
    return (
        rows.groupBy(*rows.drop("storage_format").columns)
        .agg(*[diff.alias(name) for name, diff in zip(formats, count_diffs)])
        .unpivot(list(PICKUP_MONTH), list(formats), "storage_format", "surplus")
        .groupBy("storage_format", *PICKUP_MONTH)
        .agg(F.sum(F.abs("surplus")).alias("differing_rows"))
    )
