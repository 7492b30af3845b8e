from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import language, queries
from farelake.llm.language import NGrams, identify_language, train_language_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    with_colliding_columns,
)
from tests.rows import make_df_from_tuples

# Synthetic (language, alphabet) pairs. Language "xb" is written in two scripts.
SCRIPTS = [
    ("xa", "aeiklmnt"),
    ("xb", "aeourstvz"),
    ("xb", "абвгдежз"),
    ("xc", "éèaoupqrs"),
]


def make_labelled_df(spark, *rows):
    return make_df_from_tuples(spark, "lang string, text string", *rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(n, 20 + n, alphabet))
        for lang, alphabet in SCRIPTS
        for n in range(60)
    ]
    rows += [(None, "no language"), ("xd", None), ("xd", "123"), rows[0], rows[0]]
    return train_language_model(
        with_colliding_columns(make_labelled_df(spark, *rows)), sample_per_language=80
    )


def test_learns_separate_centroids_per_script(spark, model):
    assert (
        set(model.languages) == {"xa", "xb", "xc"}
        and Counter(model.languages)["xb"] > 1
    )
    texts = [random_text("unseen", 200, alphabet).upper() for _, alphabet in SCRIPTS]
    result = identify_language(make_docs_df(spark, texts), model)
    assert collect_by_doc_id(result, "language") == [lang for lang, _ in SCRIPTS]
    assert all(0 < score <= 1 for score in collect_by_doc_id(result, "score"))
    nearest_centroids = (
        model.vectors(pa.array(texts)).cosines(model.centroids).argmax(axis=0)
    )
    assert len(set(nearest_centroids)) == len(SCRIPTS)


def test_rejects_text_far_from_all_centroids(spark, model):
    [row] = identify_language(
        make_docs_df(spark, [random_text("new", 80, "abcdfghjwxy")]), model
    ).collect()
    assert (row.language, row.rejected) == ("und", True)
    assert row.nearest_language in model.languages


def test_prediction_uses_full_text(spark, model):
    text = (
        random_text("start", 30, SCRIPTS[0][1])
        + " "
        + random_text("rest", 100_000, SCRIPTS[2][1])
    )
    assert collect_by_doc_id(
        identify_language(make_docs_df(spark, [text]), model), "language"
    ) == ["xb"]


def test_nearest_language_is_undetermined_only_for_texts_without_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", *EDGE_CASE_TEXTS]
    result = identify_language(
        with_colliding_columns(make_docs_df(spark, texts), "language"), model
    )
    predictions = collect_by_doc_id(result, "nearest_language", "score")
    for text, (nearest_lang, score) in zip(texts, predictions, strict=True):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            (nearest_lang in model.languages)
            if has_letter
            else (nearest_lang, score) == ("und", 0)
        )
    assert_colliding_columns_preserved(result)


def test_ngrams_do_not_cross_text_boundaries():
    ngrams, texts = NGrams(), ["ab, ab", "", "7", "c"]
    batch_counts = ngrams.count(pa.array(texts))
    per_text_counts = [ngrams.count(pa.array([text])) for text in texts]
    assert np.array_equal(
        batch_counts.features,
        np.concatenate([counts.features for counts in per_text_counts]),
    )
    expected_counts = Counter(
        " ab ab "[start : start + n] for n in (1, 2, 3) for start in range(8 - n)
    )
    assert sorted(per_text_counts[0].values) == sorted(expected_counts.values())


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    empty_model = train_language_model(make_labelled_df(spark))
    assert collect_by_doc_id(
        identify_language(make_docs_df(spark, ["text"]), empty_model), "language"
    ) == ["und"]
    assert identify_language(make_docs_df(spark, []), empty_model).collect() == []


def test_rejects_model_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="Too many languages"):
        train_language_model(make_labelled_df(spark, ("xa", "text")))


def test_held_out_accuracy_exceeds_threshold(spark, ordinary_folder):
    docs_df = queries.read_documents(spark, ordinary_folder)
    result = queries.language_predictions(spark, ordinary_folder).join(
        docs_df, "doc_id"
    )
    held_out_rows = result.filter("held_out").collect()
    assert 0.2 < len(held_out_rows) / docs_df.count() < 0.3
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.98
