from contextlib import ExitStack

import pytest

from farelake.session import configure_shuffle_partitions, writing_as_rows_arrive

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize(
    ("configured", "file_bytes", "expected"),
    [
        (None, 10**8, None),
        (None, 2**40, "16384"),
        (None, 10**14, "200000"),
        ("50", 2**40, "50"),
    ],
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, configured, file_bytes, expected
):
    session = spark.newSession()
    if configured:
        session.conf.set(INITIAL_PARTITIONS_KEY, configured)
    configure_shuffle_partitions(session, file_bytes)
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == expected


@pytest.mark.parametrize(
    ("configured", "while_writing"), [(None, "6"), ("0", "0"), ("9", "9")]
)
def test_overlapping_writes_restore_session_config(spark, configured, while_writing):
    session = spark.newSession()
    session.conf.unset(MAX_FILE_WRITERS_KEY)
    if configured:
        session.conf.set(MAX_FILE_WRITERS_KEY, configured)
    with ExitStack() as first_write:
        first_write.enter_context(writing_as_rows_arrive(session))
        with writing_as_rows_arrive(session):
            first_write.close()
            assert session.conf.get(MAX_FILE_WRITERS_KEY) == while_writing
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) == configured
