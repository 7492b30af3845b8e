"""Logs of corrections, reissues and republished periods, used to resolve the latest version.

Corrected and reissued rows identify their source file and period, and are versioned by ingestion
timestamp. A correction applies until its file is reissued or its period republished. A reissue
applies until its file is reissued again or its period republished. Precedence depends only on the
timestamps, so changes may arrive out of order. On a tie, the more specific change takes precedence.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit

from farelake.functions.clock import timestamp
from farelake.lake import Lake
from farelake.operators.changes import get_latest_loads
from farelake.operators.cleaning import rebalance_partitions, with_pickup_parts
from farelake.operators.conform import conform
from farelake.operators.corrections import (
    extract_corrections,
    get_latest_corrections,
    upsert_trips,
)
from farelake.operators.frames import single_row_df, collect_periods
from farelake.operators.joins import LookupTable, join_null_safe
from farelake.periods import Period
from farelake.schema import (
    BRONZE_COLUMNS,
    FILE_PERIOD,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    PICKUP_MONTH,
    SOURCE_FILE,
)
from farelake.sources.scratch import materialize
from farelake.sources.table import Table


def corrections_log_table(lake: Lake) -> Table:
    """Return the deduplicated log of all valid corrected bronze rows merged so far."""
    return lake.side_table("corrections", PICKUP_MONTH)


def reissue_log_table(lake: Lake) -> Table:
    """Return the log of file reissue times. A null source file marks a period republication."""
    return lake.side_table("issues", FILE_PERIOD)


def log_corrections(
    lake: Lake, corrections: DataFrame, months: Collection[Period]
) -> None:
    """Append the corrections for the given pickup months, skipping any already logged."""
    table = corrections_log_table(lake)
    new_entries = (
        conform(corrections, BRONZE_COLUMNS).filter(lake.rules.passes()).distinct()
    )
    table.recover()
    if table.exists():
        existing_entries = table.read(months).select(*BRONZE_COLUMNS)
        new_entries = join_null_safe(
            new_entries, existing_entries, list(BRONZE_COLUMNS), "anti"
        )
    table.append(rebalance_partitions(with_pickup_parts(new_entries)))


def log_reissues(lake: Lake, reissues: DataFrame) -> None:
    reissue_log_table(lake).append(
        reissues.select(*LINEAGE_COLUMNS).distinct().hint("rebalance")
    )


def build_republication_entry(
    lake: Lake, period: Period, republished_at: datetime
) -> DataFrame:
    """Build the `reissue_log_table` entry for a republished period."""
    values = [*map(lit, period), lit(None).cast("string"), timestamp(republished_at)]
    return single_row_df(lake.spark).select(*values).toDF(*LINEAGE_COLUMNS)


def filter_since_republication(lake: Lake, rows: DataFrame) -> DataFrame:
    """Drop bronze rows ingested before the latest republication of their period, if any."""
    if (reissues := _read_log(reissue_log_table(lake))) is None:
        return rows
    republications = reissues.filter(isnull(SOURCE_FILE)).groupBy(*FILE_PERIOD)
    latest_republications = broadcast(
        republications.agg(F.max(INGESTED_AT).alias("replaced_at"))
    )
    return _drop_superseded_rows(
        rows.join(latest_republications, list(FILE_PERIOD), "left")
    )


def get_active_corrections(
    lake: Lake, months: Collection[Period] | None = None
) -> DataFrame | None:
    """Return the active corrections for the given pickup months (default: all).

    Returns None if the log has no entries for those months.
    """
    if (corrections := _read_log(corrections_log_table(lake), months)) is None:
        return None
    if (reissues := _read_log(reissue_log_table(lake))) is not None:
        latest_reissues = get_latest_loads(reissues.dropna()).withColumnRenamed(
            INGESTED_AT, "replaced_at"
        )
        corrections = _drop_superseded_rows(
            LookupTable(latest_reissues, [SOURCE_FILE]).join(corrections, "left")
        )
        corrections = filter_since_republication(lake, corrections)
    return get_latest_corrections(extract_corrections(corrections, lake.rules))


def apply_active_corrections(
    lake: Lake, trips: DataFrame, months: Collection[Period] | None = None
) -> DataFrame:
    """Upsert active corrections into the cleaned trips of the given pickup months (default: all)."""
    corrections = get_active_corrections(lake, months)
    return (
        trips if corrections is None else upsert_trips(trips, materialize(corrections))
    )


def get_corrections_for_reissues(lake: Lake, reissues: DataFrame) -> DataFrame | None:
    """Return logged corrections for the files and periods in the given `reissue_log_table` rows."""
    if (corrections := _read_log(corrections_log_table(lake))) is None:
        return None
    files = LookupTable(reissues.select(SOURCE_FILE).distinct(), [SOURCE_FILE])
    periods = broadcast(
        reissues.filter(isnull(SOURCE_FILE)).select(*FILE_PERIOD).distinct()
    )
    return files.join(corrections, "semi").unionByName(
        corrections.join(periods, list(FILE_PERIOD), "semi")
    )


def read_entries_since(table: Table, since: datetime) -> DataFrame | None:
    """Return either log's entries ingested at or after `since`, or None if the log is empty."""
    rows = _read_log(table)
    return None if rows is None else rows.filter(col(INGESTED_AT) >= timestamp(since))


def delete_entries_since(table: Table, since: datetime) -> None:
    """Delete either log's entries ingested at or after `since`."""
    if (recent_entries := read_entries_since(table, since)) is not None:
        is_earlier = col(INGESTED_AT) < timestamp(since)
        months = collect_periods(recent_entries, table.partition_by)
        table.rewrite_partitions(months, lambda rows: rows.filter(is_earlier))


def _read_log(
    table: Table, months: Collection[Period] | None = None
) -> DataFrame | None:
    if not table.exists():
        return None
    table.recover()
    partitions = [
        month for month in table.partitions() if months is None or month in months
    ]
    return table.read(partitions) if partitions else None


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(f"replaced_at IS NULL OR {INGESTED_AT} >= replaced_at").drop(
        "replaced_at"
    )
