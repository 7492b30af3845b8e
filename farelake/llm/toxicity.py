"""Toxicity detection by multiple-instance learning: a document is toxic if any sentence is toxic.

A sentence's score is a logistic function of its words and their stems. A document's score is the
noisy-or of its sentence scores. Training uses only document labels: each toxic document needs a
high-scoring sentence, while all sentences in clean documents must score low. This lets the model
locate the offending sentences at inference time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    xxhash64,
)

from farelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    iter_text_slices,
    unpack_binary,
)
from farelake.llm.columns import annotate_texts, column, map_batches, sanitize_text
from farelake.llm.tasks import Tasks
from farelake.llm.words import Words, split_words
from farelake.operators.frames import union_all

THRESHOLD = 0.5

_SENTENCE_SCHEMA = "struct<start: int, end: int, score: double>"
_RESULT_SCHEMA = f"score double, predicted int, offending array<{_SENTENCE_SCHEMA}>"
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*$"""
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_STEM_LENGTHS = range(3, 9)
_MAX_FEATURE_LENGTH = 32

# Logit of a sentence with no features. A million such sentences still score far below THRESHOLD.
_BIAS = -16.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `train_toxicity`.

    The model is fitted on at most `sample_per_label` texts per class, sampled by hash. Candidates
    are the `max_features` features most strongly associated with the toxic class. Each must occur
    in at least `min_texts` toxic texts, be `min_lift` times as frequent there as in clean texts,
    and reach a likelihood ratio statistic of `min_evidence` (default: the 1% significance level).

    A large vocabulary produces spurious associations, so a candidate is selected only if its
    statistic exceeds `sure_evidence`, or exceeds `further_evidence` on the toxic texts not already
    explained by a stronger feature.

    Each step masks a `dropout` fraction of the feature occurrences in toxic texts, so that a word
    is learned even if it always co-occurs with others. For regularization, each feature is
    penalised as if it appeared alone in `penalty` additional clean sentences.
    """

    sample_per_label: int = 20_000
    max_features: int = 5_000
    min_texts: int = 2
    min_lift: float = 5.0
    min_evidence: float = 6.63
    sure_evidence: float = 45.0
    further_evidence: float = 15.14
    steps: int = 300
    learning_rate: float = 0.3
    dropout: float = 0.25
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem features (stems end in `*`) and their weights in the sentence logit."""

    features: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        extracted = _extract_sentence_features(texts, self.features)
        weights = np.array(self.weights)[extracted.features]
        hazards = _compute_hazards(
            extracted.sentences, weights, len(extracted.first_words) - 1
        )
        scores = -np.expm1(-row_sums(hazards, extracted.offsets))

        # If no sentence of a toxic document reaches the threshold, report its highest-scoring one.
        text_idx = offsets_to_row_indices(extracted.offsets)
        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, text_idx, hazards)
        cutoffs = np.where(
            scores >= THRESHOLD, np.minimum(max_hazards, -log(1 - THRESHOLD)), np.inf
        )
        offending = np.flatnonzero(hazards >= cutoffs[text_idx])
        starts, ends = _code_point_spans(texts, extracted, offending)
        spans = pa.StructArray.from_arrays(
            [starts, ends, -np.expm1(-hazards[offending])], ["start", "end", "score"]
        )
        spans_per_text = to_list_array(
            spans, np.searchsorted(offending, extracted.offsets)
        )
        return scores, (scores >= THRESHOLD).astype(np.int32), spans_per_text


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents whose id has a label of 0 or 1 in `labels`.

    Ids serve only as the join key; all features come from the text. Sampling shuffles only ids and
    hashes, and candidate feature positions are collected to the driver instead of the texts.

    Null ids and labels are ignored, and null text is treated as empty. Identical texts are
    deduplicated and count as toxic if any copy is labelled toxic. If either class has no examples,
    as with empty inputs, the model classifies every text as clean.
    """
    sample = _sample_training_texts(docs, labels, config, id_col, text_col, label_col)
    n_toxic, n_clean = _count_by_label(sample)
    features = (
        _find_candidate_features(sample, n_toxic, n_clean, config)
        if n_toxic and n_clean
        else ()
    )
    if not features:
        return ToxicityModel()

    def featurize(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        extracted = _extract_sentence_features(texts, features)
        offsets = np.searchsorted(extracted.sentences, extracted.offsets)
        sentence_idx = (
            extracted.sentences - extracted.offsets[offsets_to_row_indices(offsets)]
        )
        text_word_pairs = np.sort(
            (offsets_to_row_indices(extracted.words.offsets) << 32)
            | extracted.words.codes
        )
        distinct_word_counts = row_sums(
            run_start_mask(text_word_pairs), extracted.words.offsets, np.int64
        )
        return (
            to_list_array(sentence_idx, offsets),
            to_list_array(extracted.features, offsets),
            distinct_word_counts,
        )

    schema = "sentences array<int>, features array<int>, size long"
    bags = _Bags.of(
        annotate_texts(sample, "text", featurize, schema).drop("text").toArrow()
    )
    is_selected = _select_features(bags, len(features), config)
    if not is_selected.any():
        return ToxicityModel()
    weights = (
        _fit_weights(bags.with_only(is_selected), len(features), config) * is_selected
    )
    active_idx = np.flatnonzero(weights > 0)
    return ToxicityModel(
        tuple(features[i] for i in active_idx), tuple(weights[active_idx].tolist())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Score every sentence of each text, without truncation or a shuffle.

    Adds `score` (0 to 1), `predicted` (1 if score >= 0.5) and `offending`, which lists each
    offending sentence's start, end (0-based code points, end exclusive) and score. Sentences end at
    line breaks and after words that end in a full stop, question mark or exclamation mark.

    Null or blank text scores 0, and length alone does not make a text toxic. Only the text column
    is read, so duplicate rows get identical results. Empty input returns no rows.
    """
    return annotate_texts(docs, text_col, model.score, _RESULT_SCHEMA)


def _sample_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample distinct texts stratified by label, with the inverse sampling rate as `weight`."""
    text = sanitize_text(text_col)
    texts = docs.select(
        column(id_col).alias("id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    doc_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(label) = 1 AS toxic"))
    )
    labelled = texts.drop("text").join(doc_labels, "id").groupBy("text_hash")
    tasks = Tasks.for_rows(labels)
    max_per_label = config.sample_per_label
    labelled = tasks.store(labelled.agg(F.max("toxic").alias("toxic")))
    sampled_hashes = union_all(
        labelled.filter(col("toxic") == is_toxic)
        .orderBy("text_hash")
        .limit(max_per_label)
        .withColumn("weight", lit(max(count / max_per_label, 1.0)))
        for is_toxic, count in zip((True, False), _count_by_label(labelled))
    )
    sampled_texts = texts.drop("id").join(broadcast(sampled_hashes), "text_hash")
    return tasks.store(sampled_texts.dropDuplicates(["text_hash"]))


def _count_by_label(texts: DataFrame) -> tuple[int, int]:
    return texts.agg(count_if("toxic"), count_if(~col("toxic"))).first()


def _find_candidate_features(
    sample: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> tuple[str, ...]:
    """Return the features that are significantly overrepresented in toxic texts."""
    partial_counts = map_batches(
        _count_document_frequencies,
        "feature string, toxic long, texts long",
        sample.select("text", "toxic"),
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    toxic_share = n_toxic / (n_toxic + n_clean)
    toxic_count = col("toxic")
    total_count = col("texts")
    g_statistic = 2 * sum(
        coalesce(observed * F.log(observed / (total_count * expected_share)), lit(0.0))
        for observed, expected_share in (
            (toxic_count, toxic_share),
            (total_count - toxic_count, 1 - toxic_share),
        )
    )
    has_min_lift = (
        toxic_count / n_toxic >= config.min_lift * (total_count - toxic_count) / n_clean
    )
    overrepresented = counts.filter(has_min_lift & (toxic_count >= config.min_texts))
    significant = overrepresented.filter(g_statistic >= config.min_evidence)
    top_features = significant.orderBy(g_statistic.desc(), "feature").limit(
        config.max_features
    )
    return tuple(row.feature for row in top_features.collect())


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and total document frequency for each slice of texts."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], 2 << 20):
            words = split_words(batch["text"][text_slice])
            feature_names, word_codes = _extract_word_features(words.distinct)
            features = feature_names.dictionary_encode()
            text_idx, feature_codes = _distinct_span_feature_pairs(
                words, words.offsets, word_codes, features.indices.to_numpy()
            )
            is_toxic = batch["toxic"][text_slice].to_numpy(zero_copy_only=False)[
                text_idx
            ]
            n_features = len(features.dictionary)
            counts = [
                np.bincount(codes, minlength=n_features)
                for codes in (feature_codes[is_toxic], feature_codes)
            ]
            yield pa.record_batch(
                [features.dictionary, *counts], ["feature", "toxic", "texts"]
            )


class _Bags(NamedTuple):
    """The sampled texts as multiple-instance bags, with their candidate feature occurrences."""

    is_toxic: np.ndarray
    importance: np.ndarray
    sizes: np.ndarray  # distinct word count per text
    texts: np.ndarray
    sentences: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table) -> "_Bags":
        sample = sample.sort_by("text_hash")
        return cls(
            *(sample[name].to_numpy() for name in ("toxic", "weight", "size")),
            offsets_to_row_indices(
                lengths_to_offsets(pc.list_value_length(sample["features"]).to_numpy())
            ),
            *(
                pc.list_flatten(sample[name]).to_numpy()
                for name in ("sentences", "features")
            ),
        )

    def with_only(self, feature_mask: np.ndarray) -> "_Bags":
        mask = feature_mask[self.features]
        return self._replace(
            texts=self.texts[mask],
            sentences=self.sentences[mask],
            features=self.features[mask],
        )


def _select_features(
    bags: _Bags, n_features: int, config: TrainingConfig
) -> np.ndarray:
    """Select the high-confidence features, then greedily add the best for unexplained toxic texts.

    Under the null hypothesis, a feature occurs in texts in proportion to their sizes. Term
    frequencies within a text are log-scaled.
    """
    pairs, term_freqs = np.unique(
        (bags.texts << 32) | bags.features, return_counts=True
    )
    (text_idx, feature_codes), scaled_freqs = np.divmod(pairs, 1 << 32), 1 + np.log(
        term_freqs
    )
    clean_counts = np.bincount(
        feature_codes, scaled_freqs * ~bags.is_toxic[text_idx], n_features
    )
    is_mostly_toxic = (
        np.bincount(feature_codes, bags.is_toxic[text_idx] - 0.5, n_features) > 0
    )
    clean_size = bags.sizes[~bags.is_toxic].sum() + 1
    is_selected = np.zeros(n_features, bool)
    is_unexplained = bags.is_toxic.copy()
    while unexplained_size := bags.sizes[is_unexplained].sum():
        toxic_counts = np.bincount(
            feature_codes, scaled_freqs * is_unexplained[text_idx], n_features
        )
        g_statistic = (
            _likelihood_ratio(
                toxic_counts,
                clean_counts,
                unexplained_size / (unexplained_size + clean_size),
            )
            * ~is_selected
        )
        if g_statistic.max() <= config.further_evidence:
            break
        newly_selected = g_statistic > config.sure_evidence
        newly_selected[g_statistic.argmax()] = True
        is_selected |= newly_selected
        is_unexplained[text_idx[(newly_selected & is_mostly_toxic)[feature_codes]]] = (
            False
        )
    return is_selected


def _likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Return the likelihood ratio (G) statistic where toxic counts exceed expectation, else 0."""
    observed = np.array([toxic_counts, clean_counts])
    expected = np.outer([toxic_share, 1 - toxic_share], toxic_counts + clean_counts)
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=0) * (toxic_counts > expected[0])


def _fit_weights(bags: _Bags, n_features: int, config: TrainingConfig) -> np.ndarray:
    """Fit non-negative weights by minimising the penalised noisy-or log loss with Adam."""
    is_toxic, sample_weights, _, text_idx, sentence_idx, feature_codes = bags
    is_sentence_start = run_start_mask(text_idx) | run_start_mask(sentence_idx)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    sentence_to_text = text_idx[is_sentence_start]
    dropout_eligible = is_toxic[text_idx]

    rng = np.random.default_rng(0)
    weights = np.full(n_features, -_BIAS / 2)
    first_moment, second_moment = np.zeros((2, n_features))
    for step in range(1, config.steps + 1):
        keep_mask = ~dropout_eligible | (
            rng.random(len(feature_codes)) >= config.dropout
        )
        hazards = _compute_hazards(
            sentence_idx, weights[feature_codes] * keep_mask, len(sentence_to_text)
        )
        # A toxic text may have no known toxic word. The floor avoids upweighting its benign words.
        text_hazards = np.bincount(sentence_to_text, hazards, len(is_toxic)) + 0.01
        hazard_grad = sample_weights * np.where(
            is_toxic, np.exp(-text_hazards) / np.expm1(-text_hazards), 1
        )
        logit_grad = hazard_grad[sentence_to_text] * -np.expm1(-hazards)
        gradient = np.bincount(
            feature_codes, logit_grad[sentence_idx] * keep_mask, n_features
        )
        gradient += config.penalty * -np.expm1(-np.logaddexp(0, _BIAS + weights))
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        step_size = (
            config.learning_rate * (1 - step / config.steps) / np.sqrt(1 - 0.9**step)
        )
        weights = np.maximum(
            weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-12), 0
        )
    return weights


def _compute_hazards(
    sentence_idx: np.ndarray, weights: np.ndarray, n_sentences: int
) -> np.ndarray:
    """Compute each sentence's hazard, -log(1 - score), which turns the noisy-or into a sum."""
    return np.logaddexp(0, _BIAS + np.bincount(sentence_idx, weights, n_sentences))


class _ExtractedFeatures(NamedTuple):
    words: Words
    first_words: (
        np.ndarray
    )  # index of each sentence's first word, followed by the word count
    offsets: (
        np.ndarray
    )  # index of each text's first sentence, followed by the sentence count
    sentences: (
        np.ndarray
    )  # parallel to `features`: the distinct (sentence, feature) pairs
    features: np.ndarray


def _extract_sentence_features(
    texts: pa.Array, vocabulary: tuple[str, ...]
) -> _ExtractedFeatures:
    """Split texts into sentences and extract the features listed in `vocabulary`."""
    words = split_words(texts)
    is_sentence_end = pc.match_substring_regex(
        words.distinct, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)
    is_sentence_start = np.append(True, is_sentence_end[words.codes])
    is_sentence_start[words.offsets] = True
    is_sentence_start[
        np.searchsorted(
            words.starts, np.flatnonzero(unpack_binary(texts)[0] == ord("\n"))
        )
    ] = True
    first_words = np.flatnonzero(is_sentence_start)

    feature_names, word_codes = _extract_word_features(words.distinct)
    feature_codes = (
        pc.index_in(feature_names, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    pairs = _distinct_span_feature_pairs(
        words,
        first_words,
        word_codes[feature_codes >= 0],
        feature_codes[feature_codes >= 0],
    )
    return _ExtractedFeatures(
        words, first_words, np.searchsorted(first_words, words.offsets), *pairs
    )


def _extract_word_features(distinct_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase alphabetic tokens and their stems, with the source word index of each."""
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(distinct_words), _NON_LETTER_PATTERN
    )
    tokens = pc.list_flatten(token_lists)
    word_codes = pc.list_parent_indices(token_lists).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    feature_specs = [
        (1, _MAX_FEATURE_LENGTH, ""),
        *((length, length, "*") for length in _STEM_LENGTHS),
    ]
    feature_names = [
        pc.utf8_replace_slice(
            tokens.filter(lengths >= min_length),
            max_length,
            np.iinfo(np.int32).max,
            suffix,
        )
        for min_length, max_length, suffix in feature_specs
    ]
    return pa.concat_arrays(feature_names), np.concatenate(
        [word_codes[lengths >= spec[0]] for spec in feature_specs]
    )


def _distinct_span_feature_pairs(
    words: Words,
    span_offsets: np.ndarray,
    word_codes: np.ndarray,
    feature_codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (span index, feature code) pairs for the given word spans."""
    features_per_word = np.bincount(word_codes, minlength=len(words.distinct))
    counts = features_per_word[words.codes]
    word_features = feature_codes[np.argsort(word_codes, kind="stable")]
    word_features = word_features[
        concat_ranges(lengths_to_offsets(features_per_word)[words.codes], counts)
    ]
    pairs = np.sort(
        (np.repeat(offsets_to_row_indices(span_offsets), counts) << 32) | word_features
    )
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _code_point_spans(
    texts: pa.Array, extracted: _ExtractedFeatures, sentence_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = unpack_binary(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 2)
    starts = extracted.words.starts[extracted.first_words[sentence_idx]]
    ends = extracted.words.ends[extracted.first_words[sentence_idx + 1] - 1]
    text_starts = text_offsets[np.searchsorted(text_offsets, starts, side="right") - 1]
    byte_offsets = np.array([starts, ends, text_starts])
    starts, ends, text_starts = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return starts - text_starts, ends - text_starts
