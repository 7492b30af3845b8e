"""Propagate restatements of previously loaded data through bronze and silver.

Once bronze is rewritten, the pickup months affected by its old rows can no longer be determined.
These jobs therefore mark the months as stale first, then update bronze, then rebuild every stale
month. If a run is interrupted, the markers persist for the next run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from farelake.functions.clock import timestamp
from farelake.lake import Lake, Summary
from farelake.operators.changes import (
    BronzeChange,
    plan_reissues,
    plan_file_replacement,
    find_superseded_loads,
    plan_load_removal,
)
from farelake.operators.cleaning import pickup_months
from farelake.operators.conform import require_source_columns
from farelake.operators.frames import collect_periods
from farelake.periods import Period
from farelake.plans import history
from farelake.plans.bronze import (
    bronze_rows,
    ingestion_time,
    load_periods,
    get_bronze_columns,
)
from farelake.plans.load import reset_periods_since
from farelake.plans.silver import compute_corrected_trips, rebuild_months
from farelake.plans.summaries import store_summary
from farelake.schema import FILE_LOAD_KEY, FILE_PERIOD, INGESTED_AT, PICKUP_MONTH
from farelake.sources.table import Table


def refresh_republished(
    lake: Lake, period: Period, dated: datetime | None = None
) -> list[Period]:
    """Reload a period from its current landing files and return the rebuilt pickup months.

    This supersedes all of the period's corrections and reissues older than `dated`, which defaults
    to the current time.
    """
    lake.bronze.recover()
    scans = lake.landing.scan([period])
    require_source_columns(scans, lake.fleet)
    old_df = lake.bronze.read([period])
    new_df = bronze_rows(scans, lake.fleet, get_bronze_columns(lake))
    _mark_stale(lake, old_df.unionByName(new_df, allowMissingColumns=True))
    dated = dated or ingestion_time()
    later_reissues_df = history.read_entries_since(
        history.reissue_log_table(lake), dated
    )
    retained_df = (
        None
        if later_reissues_df is None
        else old_df.join(later_reissues_df, list(FILE_LOAD_KEY), "semi")
    )
    _log_reissues(lake, history.build_republication_entry(lake, period, dated))
    if retained_df is None or retained_df.isEmpty():
        load_periods(lake, [period])
    else:
        lake.bronze.rewrite_partitions(
            [period], lambda _: plan_file_replacement(retained_df).apply(new_df)
        )
    return rebuild_stale_months(lake)


def apply_reissues(lake: Lake, reissues: DataFrame) -> list[Period]:
    """Replace each reissued file's rows with its latest version; return the rebuilt pickup months.

    Reissues are logged, so one that arrives after a newer version of the same file is ignored. A
    reissue supersedes older corrections to its file.
    """
    lake.bronze.recover()
    _log_reissues(lake, reissues)
    current_df = history.filter_since_republication(lake, reissues)
    return _apply_change(
        lake, plan_reissues(current_df, history.reissue_log_table(lake).read())
    )


def drop_superseded_loads(lake: Lake) -> list[Period]:
    """Keep only the latest load of each file and return the rebuilt pickup months."""
    lake.bronze.recover()
    return _apply_change(
        lake, plan_load_removal(find_superseded_loads(lake.bronze.read()))
    )


def roll_back_loads(lake: Lake, since: datetime) -> list[Period]:
    """Delete rows ingested at or after `since` and return the rebuilt pickup months.

    Corrections, reissues and republications from that time onward are also deleted, so earlier ones
    apply again. Rows overwritten by the rolled-back loads are not restored automatically: backfill
    their periods or reapply an earlier version of the file.
    """
    reset_periods_since(lake, since)
    corrections_log = history.corrections_log_table(lake)
    reissue_log = history.reissue_log_table(lake)
    _mark_stale(lake, history.read_entries_since(corrections_log, since))
    if (
        reverted_reissues_df := history.read_entries_since(reissue_log, since)
    ) is not None:
        _mark_stale(
            lake, history.get_corrections_for_reissues(lake, reverted_reissues_df)
        )
    history.delete_entries_since(corrections_log, since)
    history.delete_entries_since(reissue_log, since)
    lake.bronze.recover()
    recent_df = lake.bronze.read().filter(col(INGESTED_AT) >= timestamp(since))
    return _apply_change(lake, plan_load_removal(recent_df))


def restate_summary(lake: Lake, summary: Summary, reissues: DataFrame) -> list[Period]:
    """Update a stored summary for all pending reissues and return the updated pickup months.

    Bronze and silver are not rewritten, so a report can be corrected before `apply_reissues` runs.
    """
    lake.bronze.recover()
    bronze_df = lake.bronze.read()
    change = plan_reissues(reissues)
    months = collect_periods(
        pickup_months(change.affected_rows(bronze_df), lake.rules), PICKUP_MONTH
    )
    store_summary(
        lake, summary, compute_corrected_trips(lake, change.apply(bronze_df)), months
    )
    return months


def rebuild_stale_months(lake: Lake) -> list[Period]:
    """Rebuild the months marked as stale, clear their markers and return the months."""
    stale_table = stale_months(lake)
    months = [Period(*month) for month in stale_table.partitions()]
    rebuild_months(lake, months)
    stale_table.drop_partitions(months)
    return months


def stale_months(lake: Lake) -> Table:
    """Return the table of pickup months for which silver may lag behind bronze."""
    return lake.side_table("stale_months", PICKUP_MONTH)


def _apply_change(lake: Lake, change: BronzeChange) -> list[Period]:
    """Apply a change to bronze, then rebuild and return the stale months.

    The full bronze scan that finds the affected periods reads only the lineage columns.
    """
    periods = collect_periods(change.affected_rows(lake.bronze.read()), FILE_PERIOD)
    _mark_stale(lake, change.affected_rows(lake.bronze.read(periods)))
    lake.bronze.rewrite_partitions(periods, change.apply)
    return rebuild_stale_months(lake)


def _log_reissues(lake: Lake, reissues: DataFrame) -> None:
    _mark_stale(lake, history.get_corrections_for_reissues(lake, reissues))
    history.log_reissues(lake, reissues)


def _mark_stale(lake: Lake, affected_rows: DataFrame | None) -> None:
    if affected_rows is not None:
        months_df = pickup_months(affected_rows, lake.rules)
        stale_months(lake).append(
            months_df.withColumn("marked_at", current_timestamp())
        )
