import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from farelake.llm.winnowing import (
    CHARACTER_PATTERN,
    Winnowing,
    add_fingerprints,
    jaccard_similarity,
    shared_positions,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    with_colliding_columns,
    words_of,
)
from tests.plans import physical_plan, shuffle_partitionings


def brute_force_winnow(text, k, window):
    token_hashes = [
        xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words_of(text)
    ]
    if not token_hashes:
        return []
    token_hashes += [0] * (k - len(token_hashes))
    kgrams = [token_hashes[i : i + k] for i in range(len(token_hashes) - k + 1)]
    rolling_hashes = [
        reduce(lambda acc, token_hash: (acc << 1) ^ token_hash, kgram)
        for kgram in kgrams
    ]
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in rolling_hashes]
    positions = range(len(hashes))
    windows = [
        positions[i : i + window] for i in range(max(len(hashes) - window + 1, 1))
    ]
    selected_positions = {
        min(candidates, key=lambda pos: (hashes[pos], -pos)) for candidates in windows
    }
    return [(pos, hashes[pos]) for pos in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(1, 1), (1, 5), (3, 4), (4, 8), (7, 11)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    rng = random.Random(k)
    texts = [" ".join(rng.choices("aab", k=length)) for length in range(40)]
    texts += [*EDGE_CASE_TEXTS, "same " * 30, "same " * 30, random_text("long", 30_000)]
    result = add_fingerprints(make_docs_df(spark, texts), Winnowing(k, window))
    assert collect_by_doc_id(result, "fingerprint") == [
        brute_force_winnow(text, k, window) for text in texts
    ]


def test_locates_shared_passage_at_guarantee_threshold(spark):
    winnowing = Winnowing()
    passages = [random_text(("run", i), winnowing.guarantee) for i in range(100)]
    docs_df = make_docs_df(
        spark,
        [
            f"{random_text(passage, 20)} {passage} {random_text((passage,), 20)}"
            for passage in passages
        ],
    )
    reference_fingerprint = winnowing.fingerprint(lit(" | ".join(passages)))
    result = add_fingerprints(docs_df).withColumn(
        "at", shared_positions(col("fingerprint"), reference_fingerprint)
    )
    assert all(
        positions and set(positions) <= set(range(20, 20 + winnowing.window))
        for positions in collect_by_doc_id(result, "at")
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    original = random_text("original", 400)
    texts = [
        original,
        random_text("original", 300) + " " + random_text("new", 100),
        random_text("other", 400),
        None,
    ]
    fingerprinted_df = add_fingerprints(make_docs_df(spark, texts))
    fingerprint = col("fingerprint")
    original_fingerprint = Winnowing().fingerprint(lit(original))
    result = fingerprinted_df.withColumns(
        {
            "to_first": jaccard_similarity(fingerprint, original_fingerprint),
            "to_self": jaccard_similarity(fingerprint, fingerprint),
        }
    )
    assert collect_by_doc_id(result, "to_first") == [
        1,
        pytest.approx(0.6, abs=0.1),
        0,
        0,
    ]
    assert collect_by_doc_id(result, "to_self") == [1, 1, 1, 1]


def test_supports_character_level_tokens(spark):
    unspaced_text = "漢字かな交じり文には空白がありません🚕"
    result = add_fingerprints(
        make_docs_df(spark, [unspaced_text]), Winnowing(3, 4, CHARACTER_PATTERN)
    )
    assert collect_by_doc_id(result, "fingerprint") == [
        brute_force_winnow(" ".join(unspaced_text), 3, 4)
    ]


def test_avoids_shuffles_and_python_udfs_and_preserves_columns(spark):
    docs_df = spark.range(2).withColumn("text", col("id").cast("string"))
    result = add_fingerprints(with_colliding_columns(docs_df, "fingerprint"))
    assert shuffle_partitionings(result) == [] and "Python" not in physical_plan(result)
    assert_colliding_columns_preserved(result)
    assert add_fingerprints(make_docs_df(spark, [])).collect() == []
