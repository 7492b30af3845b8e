"""Spark session setup for the CLI. Library functions use the session passed by the caller."""

import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Trip data is about four times larger in a shuffle than in Parquet files.
_FILE_BYTES_PER_PARTITION = 64 << 20
_MAX_PARTITIONS = 200_000

# A task can skip the pre-write sort if it can keep one writer open per month partition.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_PER_TASK = 6

_running_writes: Counter[SparkSession] = Counter()
_writes_lock = Lock()


def session_builder(app_name: str = "farelake") -> SparkSession.Builder:
    """Return a builder that leaves master, memory and partitions to spark-submit or the caller."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(_MAX_WRITERS_CONF, _MAX_WRITERS_PER_TASK)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def ensure_local_checkpoint_dir(spark: SparkSession) -> None:
    """Set a temporary checkpoint directory in local mode if none is configured.

    Intended for the CLI and predefined queries. Clusters must configure a shared directory.
    """
    sc = spark.sparkContext
    is_set = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not is_set and re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))


def configure_shuffle_partitions(spark: SparkSession, file_bytes: int) -> None:
    """Scale the initial shuffle partition count up to the input size, unless already configured.

    Adaptive query execution coalesces small partitions but never splits aggregation partitions.
    """
    num_partitions = min(file_bytes // _FILE_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    is_set = spark.conf.get(_INITIAL_PARTITIONS_CONF, None) is not None
    if not is_set and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, num_partitions)


@contextmanager
def writing_as_rows_arrive(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers so partitioned writes skip sorting, unless already configured.

    Spark has no per-write option for this, so the session config is temporarily overridden until
    the last concurrent write finishes.
    """
    with _writes_lock:
        use_override = (
            spark in _running_writes or spark.conf.get(_MAX_WRITERS_CONF, None) is None
        )
        if use_override:
            spark.conf.set(_MAX_WRITERS_CONF, _MAX_WRITERS_PER_TASK)
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if use_override:
            with _writes_lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_MAX_WRITERS_CONF)
