"""Load files into bronze as they land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farelake.lake import Lake
from farelake.plans.bronze import load_files
from farelake.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    create_file_stream_reader,
    start,
)

# The schema of Spark's binaryFile source. No file is opened unless `content` is selected.
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_landing_zone(
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each new file in the landing zone into bronze, exactly once.

    A stream has a fixed schema but file schemas vary, so the stream carries only file paths, at
    most `files_per_batch` at a time. Each micro-batch then reads its files with their own schemas.
    """
    # Globbing folders costs one listing per folder; globbing files would cost one per file.
    files_df = (
        create_file_stream_reader(lake.spark, files_per_batch)
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .load(f"{lake.landing.root.pattern}/year=*/month=*", "binaryFile", _FILE_SCHEMA)
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_files(lake, [path for (path,) in batch_df.collect()])

    return start(files_df.select("path"), load_batch, checkpoint, every)
