from collections import Counter

from farelake.llm import queries
from farelake.llm.lines import drop_duplicate_lines
from tests.comparison import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    with_colliding_columns,
)

BOILERPLATE_LINE = "All rights reserved"


def test_line_dedup_matches_reference_sql(spark, ordinary_folder):
    result = queries.line_dedup(spark, ordinary_folder)
    assert_matches_sql(result, ordinary_folder, queries.LINE_DEDUP_SQL)


def test_matching_ignores_only_ascii_case_and_surrounding_whitespace(spark):
    variants = [
        "All  rights reserved",
        " " + BOILERPLATE_LINE,
        "École primaire",
        "éééééééé9",
    ]
    first_doc = [
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        "école primaire",
        "éééééééé9",
        "🚕🚕🚕🚕🚕🚕🚕🚕10",
    ]
    second_doc = [
        " \tALL RIGHTS RESERVED\r",
        *variants,
        first_doc[-1],
        "",
        BOILERPLATE_LINE,
    ]
    docs_df = with_colliding_columns(
        make_docs_df(spark, ["\n".join(first_doc), "\n".join(second_doc)]), "n_lines"
    )
    result = drop_duplicate_lines(docs_df)
    expected = [("\n".join(first_doc), 5, 0), ("\n".join([*variants, ""]), 8, 3)]
    assert collect_by_doc_id(result, "text", "n_lines", "n_dropped") == expected
    assert_colliding_columns_preserved(result)


def test_threshold_uses_document_frequency_and_keep_first_can_be_disabled(spark):
    texts = [f"{BOILERPLATE_LINE}\nin two documents\nin two documents"] * 2 + [
        BOILERPLATE_LINE
    ]
    result = drop_duplicate_lines(
        make_docs_df(spark, texts), min_documents=3, keep_first=False
    )
    assert collect_by_doc_id(result, "n_dropped") == [1, 1, 1]


def test_duplicate_ids_count_as_one_document_and_null_ids_sort_last(spark):
    ids = [1, 1, 2, 2, 2, None, None]
    texts = [
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        BOILERPLATE_LINE,
        "a line of its own",
        BOILERPLATE_LINE,
        "only without an id",
    ]
    result = (
        drop_duplicate_lines(make_docs_df(spark, texts, ids))
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(result) == Counter(
        zip(ids, [BOILERPLATE_LINE, BOILERPLATE_LINE, "", "", texts[4], "", texts[6]])
    )


def test_preserves_edge_case_texts(spark):
    result = drop_duplicate_lines(make_docs_df(spark, EDGE_CASE_TEXTS))
    expected = [(text or "", (text or "").count("\n") + 1) for text in EDGE_CASE_TEXTS]
    assert collect_by_doc_id(result, "text", "n_lines") == expected
    assert drop_duplicate_lines(make_docs_df(spark, [])).collect() == []


def test_preserves_line_order_in_long_text(spark):
    lines = [f"line number {i}" for i in range(100_000)]
    result = drop_duplicate_lines(
        make_docs_df(spark, ["\n".join(lines[::2]), "\n".join(lines)])
    )
    assert collect_by_doc_id(result, "text")[1] == "\n".join(lines[1::2])
