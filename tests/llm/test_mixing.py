import random
from collections import Counter, defaultdict
from math import log

import pytest

from farelake.llm import mixing, queries
from farelake.llm.mixing import compute_capped_targets, mix_sources, repeat_rows
from tests.llm.texts import (
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    with_colliding_columns,
    words_of,
)
from tests.rows import make_df_from_tuples


def make_doc_sizes_df(spark, *rows):
    return make_df_from_tuples(
        spark, "doc_id bigint, source string, size bigint", *rows
    )


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 1000, None: 1000, "unnamed": 50, "empty": 0}
    weights = {"a": 5, "b": 2, "c": 3, None: 1, "empty": 9}
    expected = {"a": 20, "b": 200, "c": 585, None: 195, "unnamed": 0, "empty": 0}
    assert compute_capped_targets(sizes, weights, 1000, 2) == expected
    assert compute_capped_targets({"a": 10}, {"a": 1}, 1000, 2) == {"a": 20}
    with pytest.raises(ValueError, match="negative"):
        compute_capped_targets(sizes, {"a": -1}, 1000, 2)


def test_exponentially_tilted_rates_meet_targets_with_bounded_rounding_error(spark):
    rng = random.Random(0)
    sources = ["grows"] * 600 + ["shrinks"] * 600 + ["full"] * 20 + ["unnamed"] * 20
    rows = [
        (i, source, int(rng.lognormvariate(4, 1.2))) for i, source in enumerate(sources)
    ]
    rows += [(-i, None, 100) for i in range(1, 700)]
    docs_df = make_doc_sizes_df(spark, *rows)
    weights = {"grows": 8, "shrinks": 1, "full": 9, None: 3}
    mixed_df = mix_sources(with_colliding_columns(docs_df, "rate"), weights, epochs=0.8)
    groups = group_by_source(mixed_df.collect())
    assert sum(g[0].target for g in groups.values()) == pytest.approx(
        0.8 * sum(r[2] for r in rows)
    )
    for group in groups.values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target
        )
        assert abs(sum(row.copies * row.size for row in group) - group[0].target) <= 50
        assert all(abs(row.copies - row.rate) < 1 and row.copies <= 2 for row in group)
        tilts = [
            log(row.rate) / row.size for row in group if row.size and 0 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert {row.copies for row in groups["full"] if row.size} == {2}
    assert {row.copies for row in groups["unnamed"]} == {0}
    assert_colliding_columns_preserved(mixed_df)

    repartitioned_mix_df = mix_sources(docs_df.repartition(5), weights, epochs=0.8)
    assert collect_by_doc_id(repartitioned_mix_df, "copies") == collect_by_doc_id(
        mixed_df, "copies"
    )
    copy_counts = Counter(row.doc_id for row in repeat_rows(mixed_df).collect())
    assert copy_counts == {
        row.doc_id: row.copies for row in mixed_df.collect() if row.copies
    }


def test_handles_nulls_duplicates_and_extreme_sizes(spark):
    rows = [(1, "a", None), (2, "a", -4), (3, "a", 10**12), (4, "b", 0)]
    rows += [(None, "é", 7)] * 2 + [(5, None, 7)] * 2

    def get_equal_weights(sources):
        assert sources == ["a", "b", "é", None]
        return dict.fromkeys(sources, 1)

    mixed_df = mix_sources(make_doc_sizes_df(spark, *rows), get_equal_weights, epochs=2)
    expected = [(1, 1), (2, 1), (3, 2), (4, 1), (None, 2), (None, 2), (5, 2), (5, 2)]
    assert Counter(mixed_df.select("doc_id", "copies").collect()) == Counter(expected)


def test_empty_input_returns_no_rows_and_exceeding_max_sources_raises(
    spark, monkeypatch
):
    assert mix_sources(make_doc_sizes_df(spark), {}).collect() == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="sources at most"):
        mix_sources(make_doc_sizes_df(spark, (1, "a", 1), (2, "b", 1)), {})


def test_source_mix_query_upsamples_corpus_by_50_percent(spark, ordinary_folder):
    mixed_df = queries.source_mix(spark, ordinary_folder)
    texts = collect_by_doc_id(queries.read_texts(spark, ordinary_folder), "text")
    sizes = [len(words_of(text)) for text in texts]
    assert collect_by_doc_id(mixed_df, "size") == sizes
    groups = group_by_source(mixed_df.collect())
    assert sum(group[0].target for group in groups.values()) == pytest.approx(
        1.5 * sum(sizes)
    )
    target_weight_ratios = []
    for source, weight in queries.mix_weights(sorted(groups)).items():
        group, target = groups[source], groups[source][0].target
        assert group[0].source_size == sum(row.size for row in group)
        assert sum(row.taken for row in group) == pytest.approx(target, rel=0.01)
        assert all(row.taken <= 2 * row.size for row in group)
        target_weight_ratios += (
            [target / weight] if target < 2 * group[0].source_size else []
        )
    assert target_weight_ratios == pytest.approx(
        target_weight_ratios[:1] * len(target_weight_ratios)
    )
