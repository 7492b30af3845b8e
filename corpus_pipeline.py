"""Pipeline that turns raw documents into a tokenised training mix using `farelake.llm` operators.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns. See
each stage's operator for how it handles nulls, long texts, duplicate rows and extra columns. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, sha2, when

from farelake.llm import bpe
from farelake.llm.columns import PassthroughColumns, column, sanitize_text, word_count
from farelake.llm.lines import drop_duplicate_lines
from farelake.llm.mixing import mix_sources, repeat_rows
from farelake.llm.near_duplicates import drop_near_duplicates
from farelake.llm.queries import (
    MIX_EPOCHS,
    MIX_MAX_COPIES,
    fit_toxicity,
    load_tokenizer,
    mix_weights,
    read_documents,
)
from farelake.llm.toxicity import score_toxicity
from farelake.session import ensure_local_checkpoint_dir
from farelake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep null and empty texts."""
    passthrough = PassthroughColumns(docs, [])
    scored_df = score_toxicity(
        docs.select("text", *passthrough.hidden), fit_toxicity(spark, sf_dir)
    )
    return scored_df.filter("predicted = 0").select(*passthrough.restored)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and update n_chars for the affected documents.

    All documents are kept, even if they become empty. Those with no lines removed are unchanged.
    """
    ensure_local_checkpoint_dir(spark)
    passthrough = PassthroughColumns(docs, ["text", "n_chars"])
    is_null_text = isnull("text").alias("absent")
    input_df = docs.select(
        "doc_id", "text", "n_chars", is_null_text, *passthrough.hidden
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    deduped_df = drop_duplicate_lines(input_df).select(
        when(~col("absent"), col("text")).alias("text"),
        n_chars.alias("n_chars"),
        *passthrough.restored,
    )
    return deduped_df.select(*map(column, docs.columns))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group. Null and blank texts are always kept."""
    ensure_local_checkpoint_dir(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents (zero to two copies each) to match the target source weights."""
    ensure_local_checkpoint_dir(spark)
    passthrough = PassthroughColumns(docs, [])
    size = word_count(sanitize_text("text")).alias("size")
    sized_df = docs.select("doc_id", "source", size, *passthrough.hidden)
    mixed_df = mix_sources(sized_df, mix_weights, MIX_EPOCHS, MIX_MAX_COPIES)
    return repeat_rows(mixed_df).select(*passthrough.restored)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token_ids, n_tokens and a SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(docs, load_tokenizer(), decoded=True)
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded_text", 256),
    }
    return encoded_df.withColumns(derived_columns).drop("decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
