"""Tests for the Arrow batch size limit, which bounds the text a Python worker holds in memory."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from farelake.llm import bpe, queries
from farelake.llm.columns import annotate_texts
from tests.comparison import assert_same_rows

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXTS, TEXT_BYTES = 2000, 10_000


@pytest.fixture
def session(spark):
    """Return a fresh session in which no operator has run yet."""
    return spark.newSession()


def make_long_texts_df(session, num_texts=TEXTS, text_bytes=TEXT_BYTES):
    return session.range(num_texts, numPartitions=1).selectExpr(
        f"repeat('a ', {text_bytes // 2}) AS text"
    )


def test_annotate_texts_processes_partition_in_bounded_batches(session):
    def measure_sizes(texts):
        return np.full(len(texts), texts.get_total_buffer_size()), pc.binary_length(
            texts
        )

    sizes_df = annotate_texts(
        make_long_texts_df(session), "text", measure_sizes, "held long, own long"
    )
    max_batch_bytes, total_bytes = sizes_df.agg(F.max("held"), F.sum("own")).first()
    assert max_batch_bytes < 2 << 20
    assert total_bytes == TEXTS * TEXT_BYTES


def test_bpe_encode_processes_partition_in_bounded_batches(session):
    class SizeReportingTokenizer:
        def encode(self, texts):
            batch_bytes = texts.get_total_buffer_size()
            lengths = pc.binary_length(texts).to_pylist()
            return pa.array(
                [[batch_bytes, length] for length in lengths], pa.list_(pa.int32())
            )

    sizes_df = bpe.encode(make_long_texts_df(session), SizeReportingTokenizer())
    max_batch_bytes, total_bytes = sizes_df.selectExpr(
        "max(token_ids[0])", "sum(token_ids[1])"
    ).first()
    assert max_batch_bytes < 2 << 20
    assert total_bytes == TEXTS * TEXT_BYTES


def test_text_larger_than_batch_limit_is_fully_encoded(session):
    encoded_df = bpe.encode(
        make_long_texts_df(session, 2, 3_000_000), queries.load_tokenizer()
    )
    assert encoded_df.select(size("token_ids")).collect() == [(1_500_000,)] * 2


@pytest.mark.parametrize(
    "operator",
    [queries.token_round_trip, queries.passage_dedup, queries.nearest_embeddings],
)
def test_custom_batch_size_is_preserved_and_does_not_affect_results(
    spark, session, data_root, operator
):
    data_dir = str(data_root / "sf0.001")
    session.conf.set(MAX_BATCH_BYTES_CONF, "2000")
    assert_same_rows(
        operator(session, data_dir).collect(), operator(spark, data_dir).collect()
    )
    assert session.conf.get(MAX_BATCH_BYTES_CONF) == "2000"
