from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from farelake.llm.queries import read_documents
from farelake.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)
from tests.rows import make_df_from_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SHARED_NOTICE = "A notice that two documents share"


def collect_stage_results(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return results


@pytest.fixture(scope="module")
def results(spark, ordinary_folder):
    """Return each stage's output for a synthetic corpus whose second document is the toxic example."""
    body = random_text("body", 200)
    texts = [
        f"{body}\n{SHARED_NOTICE}",
        "You idiot. You clown.",
        f"{SHARED_NOTICE}\nkept line",
        f"{body} more",
    ]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    rows += [(10 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], (None, "no id", "en", "books", 5)]
    return collect_stage_results(
        spark,
        with_colliding_columns(make_df_from_tuples(spark, SCHEMA, *rows)),
        ordinary_folder,
    )


def collect_texts_by_id(docs_df):
    return {row.doc_id: row.text for row in docs_df.collect()}


def test_each_stage_produces_expected_rows(results):
    assert collect_texts_by_id(results["toxicity"]).keys() == {
        0,
        2,
        3,
        None,
        *range(10, 10 + len(EDGE_CASE_TEXTS)),
    }
    assert collect_texts_by_id(results["line_dedup"]) == collect_texts_by_id(
        results["toxicity"]
    ) | {2: "kept line"}
    assert results["line_dedup"].filter(length("text") != col("n_chars")).isEmpty()
    deduped_counts = Counter(row.doc_id for row in results["near_dedup"].collect())
    assert deduped_counts == Counter(
        collect_texts_by_id(results["line_dedup"]).keys() - {3}
    )
    mixed_counts = Counter(row.doc_id for row in results["source_mix"].collect())
    assert (
        mixed_counts.keys() <= deduped_counts.keys()
        and max(mixed_counts.values()) == mixed_counts[None] == 2
    )
    assert Counter(row.doc_id for row in results["bpe"].collect()) == mixed_counts


def test_all_stages_except_last_preserve_schema(results):
    *intermediate_dfs, final_df = results.values()
    assert all(df.dtypes == intermediate_dfs[0].dtypes for df in intermediate_dfs)
    assert intermediate_dfs[0].columns[:5] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]
    assert_colliding_columns_preserved(final_df)


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).collect() == []


def test_pipeline_resamples_and_tokenizes_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = corpus_pipeline.run(spark, data_dir).collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert 0.5 < len(copy_counts) / read_documents(spark, data_dir).count() < 0.95
    assert set(copy_counts.values()) == {1, 2}
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
