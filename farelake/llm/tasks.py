"""Limit the number of tasks and output files for an operator's small intermediate tables.

The session's shuffle partition count is sized for the full corpus. For a table with only a few
values per document, the overhead of that many tasks and files would exceed the processing cost.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame

from farelake.sources.scratch import materialize


@dataclass(frozen=True)
class Tasks:
    count: int

    @classmethod
    def for_rows(cls, df: DataFrame, rows_per_task: int = 200_000) -> "Tasks":
        """Derive the task count from a materialized table's size, with at least one per core."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(max(ceil(df.count() / rows_per_task), n_cores, 2))

    def run(self, df: DataFrame) -> DataFrame:
        return df.coalesce(self.count)

    def store(self, df: DataFrame) -> DataFrame:
        return materialize(self.run(df))

    def with_totals(
        self, df: DataFrame, key: str, *agg_exprs: Column, where: str = "TRUE"
    ) -> DataFrame:
        """Join per-key aggregates onto each row, keeping only the groups that satisfy `where`."""
        return self.join(df, df.groupBy(key).agg(*agg_exprs).filter(where), key)

    def join(
        self, df: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to its per-key aggregates in a way that lets Spark split skewed partitions.

        By default, the join runs in the same tasks as the aggregation, which prevents splitting.
        """
        return self.run(df.join(self.run(aggregates), key, how))
