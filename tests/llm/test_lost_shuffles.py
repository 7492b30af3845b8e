"""Multi-shuffle operators must return the same rows when shuffle output is lost and recomputed."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from farelake.llm import queries
from tests.comparison import assert_same_rows
from tests.plans import measured

OPERATORS = [
    queries.line_dedup,
    queries.near_dedup,
    queries.nearest_embeddings,
    queries.passage_dedup,
    queries.source_mix,
]


@contextmanager
def losing_shuffles(spark, every_jobs: int = 3) -> Iterator[None]:
    """Repeatedly report the worker holding all shuffle files as lost to the DAG scheduler."""
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        next_failure_job_id = 0
        while not stop_event.wait(0.05):
            if (
                latest_job_id := max(tracker.getActiveJobsIds(), default=-1)
            ) >= next_failure_job_id:
                sc.dagScheduler().workerRemoved("worker", host, "Lost on purpose")
                next_failure_job_id = latest_job_id + every_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def test_shuffle_loss_triggers_recomputation_without_changing_results(
    spark, ordinary_folder, tmp_path
):
    with measured(spark, tmp_path) as baseline_metrics:
        expected = [
            operator(spark, ordinary_folder).collect() for operator in OPERATORS
        ]
    with measured(spark, tmp_path) as failure_metrics, losing_shuffles(spark):
        for operator, expected_rows in zip(OPERATORS, expected):
            assert_same_rows(operator(spark, ordinary_folder).collect(), expected_rows)
    assert failure_metrics.shuffled.total() > baseline_metrics.shuffled.total()
