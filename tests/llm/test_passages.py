import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import queries
from farelake.llm.gaps import decode_gaps
from farelake.llm.passages import _PassageDedupKernels, remove_repeated_passages
from tests.comparison import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    with_colliding_columns,
    words_of,
)
from tests.plans import physical_plan


def brute_force_passage_dedup(texts, window):
    tokenized_docs = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized_docs, ngrams_by_doc):
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        yield " ".join(
            w for i, w in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 1 << 20), (7, 4000)])
def test_passage_dedup_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "é"], k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text("long", 50_000) + " " + random_text("long", 100),
    ]
    result = remove_repeated_passages(
        make_docs_df(spark, texts), window, block_bytes=block_bytes
    )
    assert collect_by_doc_id(result, "text", "n_words", "n_removed") == list(
        brute_force_passage_dedup(texts, window)
    )


def test_removes_all_occurrences_of_repeats_of_at_least_window_length(spark):
    passage = random_text("passage", 35)
    short_passage = random_text("shorter", 34)
    texts = [
        f"one {passage} two",
        passage.replace(" ", "\n\t"),
        f"3 {short_passage}",
        f"{short_passage} 4",
    ]
    result = remove_repeated_passages(
        with_colliding_columns(make_docs_df(spark, texts), "n_words")
    )
    assert collect_by_doc_id(result, "text") == ["one two", "", *texts[2:]]
    assert collect_by_doc_id(result, "removed_spans") == [[(1, 36)], [(0, 35)], [], []]
    assert_colliding_columns_preserved(result)


def test_removes_passages_from_identical_rows_across_blocks(spark):
    docs_df = make_docs_df(
        spark,
        [random_text("copy", 40)] * 300 + [random_text("alone", 40)],
        [None] * 301,
    )
    result = remove_repeated_passages(docs_df, block_bytes=10_000)
    assert Counter(row.n_removed for row in result.collect()) == {40: 300, 0: 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("counters", "least", "most"), [(240_000, 66, 200), (2, 9966, 9966)]
)
def test_sketch_prunes_unique_windows_and_has_no_false_negatives_when_saturated(
    counters, least, most
):
    kernels = _PassageDedupKernels(window=35, shards=1, shard_width=counters)
    texts = [random_text("same start", 10_000), random_text("same start", 100)]
    blocks = [
        pa.table({"block": [block_id], "text": [text]})
        for block_id, text in enumerate(texts)
    ]
    merged = kernels.merge(pa.concat_tables(map(kernels.sketch, blocks)))
    candidates = [
        kernels.suspect(blocks[0], merged[:1]),
        kernels.suspect(blocks[1], merged[1:]),
    ]
    assert least <= len(decode_gaps(candidates[0]["positions"])[0]) <= most
    confirmed_positions = decode_gaps(
        kernels.confirm(pa.concat_tables(candidates))["positions"]
    )[0]
    assert np.array_equal(confirmed_positions, [*range(66), *range(66)])


def test_texts_are_shuffled_once_for_all_three_passes(spark, ordinary_folder):
    result = queries.passage_dedup(spark, ordinary_folder)
    assert_matches_sql(result, ordinary_folder, queries.PASSAGE_DEDUP_SQL)
    final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
