"""Helpers for inspecting Spark physical plans and execution metrics."""

import json
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle, from last to first."""
    return re.findall(r"(?<![a-z])Exchange (\w+)", physical_plan(df))


def scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each file scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [set(scan.requiredSchema().fieldNames()) for scan in scans]


def count_files_read(df: DataFrame) -> int:
    """Run a query with one scan and no shuffle, and return the number of files read."""
    query_df = df.select("*")
    query_df.collect()
    scan = query_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query without joins or adaptive execution, and count the rows in its last shuffle."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleRecordsWritten").value()


@dataclass
class JobMetrics:
    """Metrics for a set of jobs: rows read from and written to files, and shuffled per stage.

    `task_memory` is the peak execution memory (sorts, aggregates and joins) of any task, in bytes.
    """

    read: int = 0
    written: int = 0
    shuffled: Counter = field(default_factory=Counter)
    bytes_written: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Record an event log for the jobs in the block and populate the yielded metrics on exit."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    job_metrics = JobMetrics()
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield job_metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            job_metrics.read += task_metrics["Input Metrics"]["Records Read"]
            job_metrics.written += task_metrics["Output Metrics"]["Records Written"]
            job_metrics.bytes_written += task_metrics["Output Metrics"]["Bytes Written"]
            shuffled_rows = task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            job_metrics.shuffled[event["Stage ID"]] += shuffled_rows
            job_metrics.task_memory = max(
                job_metrics.task_memory, task_metrics["Peak Execution Memory"]
            )
