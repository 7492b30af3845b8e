import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelake.llm import queries, toxicity
from farelake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    random_words,
    collect_by_doc_id,
    make_docs_df,
    with_colliding_columns,
)
from tests.plans import physical_plan
from tests.rows import make_df_from_tuples

# Nonsense words that stand in for real insults.
TOXIC_WORDS = ["zworkle", "quaxxy", "jövyk"]
NON_TOXIC_WORDS = random_words("harmless", 300)


def make_text(seed: int, num_insults: int, sentences: int = 12) -> str:
    rng = random.Random(seed)
    tokenized_sentences = [rng.choices(NON_TOXIC_WORDS, k=8) for _ in range(sentences)]
    for sentence in rng.sample(tokenized_sentences, num_insults):
        sentence[rng.randrange(8)] = rng.choice(TOXIC_WORDS)
    return " ".join(
        " ".join(sentence).capitalize() + "." for sentence in tokenized_sentences
    )


def make_labels_df(spark, *rows):
    return make_df_from_tuples(spark, "doc_id bigint, toxic int", *rows)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    labels = [int(i % 5 == 0) for i in range(300)]
    texts = [make_text(i, 2 * label) for i, label in enumerate(labels)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (2, 0),
        (300, 0),
        (301, 0),
        (9999, 1),
    ]
    docs_df = make_docs_df(spark, texts + EDGE_CASE_TEXTS)
    labels_df = make_labels_df(spark, *enumerate(labels), *edge_case_labels)
    return train_toxicity(
        with_colliding_columns(docs_df, "toxic"),
        with_colliding_columns(labels_df, "text"),
    )


def test_classifies_unseen_texts_regardless_of_length(spark, model):
    texts = [make_text(1000 + i, i % 2) for i in range(100)]
    texts += [make_text(0, num_insults, sentences=20_000) for num_insults in (0, 1)]
    assert (
        collect_by_doc_id(
            score_toxicity(make_docs_df(spark, texts), model), "predicted"
        )
        == [0, 1] * 51
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = "Ça va 🚕 bien. You (Zworkle)! Fine again\n  so/JÖVYK \nThe end."
    single_batch_df = (
        make_docs_df(spark, ["é", text]).coalesce(1).sortWithinPartitions("doc_id")
    )
    [_, toxic_spans] = collect_by_doc_id(
        score_toxicity(single_batch_df, model), "offending"
    )
    assert [text[span.start : span.end] for span in toxic_spans] == [
        "You (Zworkle)!",
        "so/JÖVYK",
    ]


def test_learns_stems_and_ignores_spuriously_correlated_words(spark):
    # Each inflection occurs only once, and non-toxic words share the insult's six-letter prefix.
    suffixes = sorted(set(random_words("endings", 60)))
    toxic_texts = [
        f"{make_text(seed, 0)} Grumblz{suffix}." for seed, suffix in enumerate(suffixes)
    ]
    toxic_texts[:5] = [f"{text} Kiwi kayak yoga." for text in toxic_texts[:5]]
    non_toxic_texts = [f"{make_text(seed, 0)} Grumble." for seed in range(100, 340)]
    labels_df = make_labels_df(
        spark, *enumerate([1] * len(toxic_texts) + [0] * len(non_toxic_texts))
    )
    model = train_toxicity(
        make_docs_df(spark, toxic_texts + non_toxic_texts), labels_df
    )
    unseen_df = make_docs_df(
        spark, ["Grumblzyx.", "Grumble.", "Kiwi kayak yoga. " * 20]
    )
    assert collect_by_doc_id(score_toxicity(unseen_df, model), "predicted") == [1, 0, 0]


def test_sentence_scores_combine_by_noisy_or(spark):
    low_weight_model = ToxicityModel(("quax*",), (15.0,))
    texts = ["quaxxy. " * count for count in (1, 2, 3)]
    result = score_toxicity(make_docs_df(spark, texts), low_weight_model)
    [sentence_score, *_] = scores = collect_by_doc_id(result, "score")
    assert scores == pytest.approx(
        [1 - (1 - sentence_score) ** count for count in (1, 2, 3)]
    )
    assert collect_by_doc_id(result, "predicted") == [0, 0, 1]
    assert [len(spans) for spans in collect_by_doc_id(result, "offending")] == [0, 0, 3]


def test_edge_case_texts_are_non_toxic_and_filter_evaluates_udf_once(spark, model):
    result = score_toxicity(
        with_colliding_columns(make_docs_df(spark, EDGE_CASE_TEXTS * 2), "score"), model
    )
    scores = collect_by_doc_id(result, "score")
    assert scores[:3] == [0, 0, 0] and max(scores) < 0.01
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert physical_plan(result.filter("predicted = 0")).count("ArrowEvalPython") == 1
    assert_colliding_columns_preserved(result)


def test_model_trained_on_empty_data_predicts_non_toxic(spark):
    empty_df = make_docs_df(spark, [])
    empty_model = train_toxicity(empty_df, make_labels_df(spark))
    assert collect_by_doc_id(
        score_toxicity(make_docs_df(spark, TOXIC_WORDS), empty_model), "predicted"
    ) == [0, 0, 0]
    assert score_toxicity(empty_df, empty_model).collect() == []


def test_training_sample_is_capped_and_weights_sum_to_distinct_text_count(spark):
    docs_df = make_docs_df(spark, [f"text {i % 50}" for i in range(100)])
    labels_df = docs_df.select("doc_id", (col("doc_id") < 5).alias("toxic"))
    sample_df = toxicity._sample_training_texts(
        docs_df,
        labels_df,
        TrainingConfig(sample_per_label=9),
        "doc_id",
        "text",
        "toxic",
    )
    totals = sample_df.groupBy("toxic").agg(F.count("*"), F.sum("weight")).collect()
    assert sorted(totals) == [(False, 9, 45), (True, 5, 5)]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02
