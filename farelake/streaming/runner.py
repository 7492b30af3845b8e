"""Helpers for reading bronze as a stream and starting foreachBatch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from farelake.schema import BRONZE_SCHEMA

DEFAULT_FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that processes every file once, regardless of age.

    By default Spark ignores files more than a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_bronze_stream(
    spark: SparkSession, path: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream bronze rows from the parquet files under a path, such as the bronze table location."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(BRONZE_SCHEMA)
        .parquet(path)
    )


def start(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `handler` on each micro-batch.

    `every` is a trigger interval such as "10 minutes". Without one, the query processes all
    available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    return writer.outputMode(output_mode).trigger(**trigger).start()
