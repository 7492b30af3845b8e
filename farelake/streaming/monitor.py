"""Monitor the data quality of bronze rows as they arrive.

The two streams are independent, and each needs its own checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from farelake.lake import Lake
from farelake.operators.cleaning import rejected_rows
from farelake.operators.monitoring import daily_outcomes
from farelake.sources.table import Table
from farelake.streaming.runner import start


def daily_metrics_table(lake: Lake) -> Table:
    return lake.side_table("daily_outcomes")


def batch_quarantine(lake: Lake) -> Table:
    return lake.side_table("batch_quarantine", ("batch_id",))


def count_outcomes(
    lake: Lake, bronze: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Keep `daily_metrics_table` up to date. The aggregation state has one row per load date."""
    totals_df = daily_outcomes(bronze, lake.rules)
    return start(
        totals_df, lambda df, _: _store_totals(lake, df), checkpoint, every, "complete"
    )


def quarantine_rejects(
    lake: Lake, bronze: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Write rejected rows to `batch_quarantine`, with their rejection reason.

    Rows are partitioned by batch ID, so a replayed batch overwrites its earlier output. The table
    must therefore be used with only one checkpoint.
    """
    rejected = rejected_rows(bronze, lake.rules)
    return start(
        rejected,
        lambda df, batch_id: _store_rejects(lake, df, batch_id),
        checkpoint,
        every,
    )


def _store_totals(lake: Lake, totals_df: DataFrame) -> None:
    daily_metrics_table(lake).overwrite(totals_df.hint("rebalance"))


def _store_rejects(lake: Lake, rejected: DataFrame, batch_id: int) -> None:
    batch_df = rejected.hint("rebalance").withColumn("batch_id", lit(batch_id))
    batch_quarantine(lake).replace_partitions(batch_df, [(batch_id,)])
