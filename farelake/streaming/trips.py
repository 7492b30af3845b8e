"""Streaming updates to the silver table and the summaries derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.lake import Lake
from farelake.plans.silver import add_trips, merge_corrections
from farelake.schema import SILVER_COLUMNS
from farelake.streaming.runner import start


def follow_bronze(
    lake: Lake, bronze: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Add each micro-batch's new trips to silver, dropping duplicates however late they arrive."""
    # Column pruning does not cross foreachBatch, and only extra rules can need the other columns.
    pruned_df = bronze if lake.rules.extra else bronze.select(*SILVER_COLUMNS)
    return start(pruned_df, lambda df, _: add_trips(lake, df), checkpoint, every)


def follow_corrections(
    lake: Lake, corrections: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of corrected bronze rows. Stale ones never overwrite newer ones."""
    return start(
        corrections, lambda df, _: merge_corrections(lake, df), checkpoint, every
    )
