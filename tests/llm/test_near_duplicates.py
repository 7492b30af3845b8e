import random
from collections import Counter
from itertools import combinations

import pytest

from farelake.llm import near_duplicates, queries
from farelake.llm.components import connected_components
from farelake.llm.minhash import MinHash
from farelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from farelake.llm.tasks import Tasks
from tests.comparison import assert_matches_sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    random_words,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    with_colliding_columns,
)
from tests.rows import make_df_from_tuples


def brute_force_near_dedup(texts):
    tokenized_docs = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w}
        for w in tokenized_docs
    ]
    labels = list(range(len(shingles)))
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate(words, num_edits, seed):
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"{seed}-{i}" if i in edit_positions else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def corpus() -> list[str | None]:
    """Build a corpus with a large sparse cluster, a chain, boilerplate, borderline pairs and edge cases."""
    base_words = random_words("base", 120)
    chain_words = random_words("line", 400)
    borderline_words = random_words("edge", 45)
    texts = [make_near_duplicate(base_words, 1 + seed % 5, seed) for seed in range(400)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        random_text("notice", 60) + " " + random_text(seed, 5 + seed % 20)
        for seed in range(60)
    ]
    texts += [
        " ".join(borderline_words[:44]),
        " ".join(borderline_words[:34]),
        " ".join(borderline_words[11:]),
    ]
    texts += [
        "Two Words",
        "two\nwords ",
        "École",
        "école",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [random_text("long", 30_000), random_text("long", 23_000)]
    random.Random(0).shuffle(texts)
    return texts


def test_near_dedup_matches_reference_sql(spark, ordinary_folder):
    result = queries.near_dedup(spark, ordinary_folder)
    assert_matches_sql(result, ordinary_folder, queries.NEAR_DEDUP_SQL)


def test_groups_spanning_multiple_blocks_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LONG_LIST", 20)
    result = find_near_duplicate_groups(
        with_colliding_columns(make_docs_df(spark, corpus)), block_values=12_000
    )
    assert collect_by_doc_id(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(corpus)


def test_second_pass_alone_matches_brute_force(spark, corpus, monkeypatch):
    first_pass = near_duplicates._neighbour_tiles
    monkeypatch.setattr(
        near_duplicates, "_neighbour_tiles", lambda *args: first_pass(*args).limit(0)
    )
    monkeypatch.setattr(
        near_duplicates, "broadcast_if_small", lambda df: df.hint("merge")
    )
    result = find_near_duplicate_groups(
        make_docs_df(spark, corpus), block_values=12_000
    )
    assert collect_by_doc_id(
        result, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(corpus)


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 100) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_a + " more"),
        (None, text_a),
        (2, text_a),
    ]
    rows += [(2, text_b), (None, text_c), (None, text_c), (3, None), (3, None), (4, "")]
    ids, texts = zip(*rows)
    deduped_df = drop_near_duplicates(
        with_colliding_columns(make_docs_df(spark, texts, ids))
    )
    actual = [
        (row.doc_id, row.text and row.text.removesuffix(" more"))
        for row in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(
        [(1, text_a), (2, text_b), (None, text_c), *rows[-3:]]
    )
    assert_colliding_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_min_matches_is_derived_from_miss_rate():
    assert MinHash(miss_rate=1e-9).min_matches < MinHash().min_matches < 0.75 * 128
    assert MinHash(threshold=1).min_matches == 128
    with pytest.raises(ValueError, match="more coordinates"):
        MinHash(coordinates=4)


def test_long_chain_forms_one_component_regardless_of_node_order(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(range(1, 60), range(59)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges_df = make_df_from_tuples(
        spark, "node bigint, root bigint", *[(max(edge), min(edge)) for edge in edges]
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 160)
    ]
    assert sorted(connected_components(edges_df, Tasks(2)).collect()) == expected
