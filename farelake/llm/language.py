"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Each language's texts
are clustered with spherical k-means, so different scripts, genres and short texts need not share a
centroid. A text is rejected if it is further from the nearest centroid than that language's
training texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    isnotnull,
    row_number,
    xxhash64,
)

from farelake.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    run_start_mask,
    iter_text_slices,
    unpack_binary,
)
from farelake.llm.columns import (
    annotate_texts,
    column,
    map_batches,
    map_groups,
    sanitize_text,
)

UNDETERMINED = "und"

# Centroids are collected to the driver and serialized with the tasks.
MAX_MODEL_BYTES = 256 << 20

_RESULT_SCHEMA = (
    "language string, nearest_language string, score double, rejected boolean"
)
_SLICE_BYTES = 1 << 19
_NUM_CODE_POINTS = 0x110000
_WORD_SEPARATOR = ord(" ")


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row offsets, feature indices and values."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per vector."""
        products = (centroid[self.features] * self.values for centroid in centroids)
        return np.array(
            [row_sums(terms, self.offsets, np.float32) for terms in products]
        )

    def centroid(self, member_mask: np.ndarray, width: int) -> np.ndarray:
        entry_mask = np.repeat(member_mask, np.diff(self.offsets))
        total = np.bincount(self.features[entry_mask], self.values[entry_mask], width)
        return (total / np.linalg.norm(total)).astype(np.float32)


@dataclass(frozen=True)
class NGrams:
    """Hashes lowercase n-grams of 1 to `longest` letters and word separators to `bits` bits."""

    longest: int = 3
    bits: int = 16

    @property
    def width(self) -> int:
        return 1 << self.bits

    def count(self, texts: pa.Array) -> SparseVectors:
        """Count feature occurrences in each text. A text without letters has no features."""
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        code_points = np.frombuffer(
            unpack_binary(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        text_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        char_classes = self._kinds[code_points]
        has_letter = row_sums(char_classes == 2, text_offsets, np.int64) > 0
        keep_mask = (char_classes > 0) | run_start_mask(char_classes)
        keep_mask[text_offsets[:-1]] = True
        keep_mask &= np.repeat(has_letter, np.diff(text_offsets))
        symbols = np.where(char_classes > 0, code_points, np.uint32(_WORD_SEPARATOR))[
            keep_mask
        ]
        lengths = row_sums(keep_mask, text_offsets, np.int64)

        key_type = np.uint32 if len(texts) << self.bits < 1 << 32 else np.uint64
        rows = np.repeat(np.arange(len(texts), dtype=key_type) << self.bits, lengths)
        hashes = np.zeros(len(symbols), np.uint32)
        keys = []
        for shift in range(self.longest):
            size = max(len(symbols) - shift, 0)
            prev_hashes = hashes[:size]
            hashes = (prev_hashes ^ (prev_hashes >> 15) ^ symbols[shift:]) * np.uint32(
                0x9E3779B1
            )
            keys.append(
                (rows[:size] | (hashes >> (32 - self.bits)))[
                    rows[:size] == rows[shift:]
                ]
            )
        keys = np.sort(np.concatenate(keys))
        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1, dtype=key_type) << self.bits
        )
        return SparseVectors(offsets, (keys & (self.width - 1)).astype(np.intp), counts)

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Character class by code point: 2 for letters, 1 for combining marks, otherwise 0."""
        all_chars = np.arange(_NUM_CODE_POINTS, dtype="<u4").tobytes()
        all_chars = all_chars.decode("utf-32-le", "surrogatepass")
        char_classes = np.zeros(_NUM_CODE_POINTS, np.uint8)
        for match in regex.finditer(r"(\p{M}+)|(\p{L}+)", all_chars):
            char_classes[match.start() : match.end()] = match.lastindex
        return char_classes


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Centroids, each with its language and the minimum cosine similarity needed to accept it."""

    ngrams: NGrams
    idf: np.ndarray
    languages: tuple[str, ...] = ()
    centroids: np.ndarray = field(default_factory=lambda: np.empty((0, 0), np.float32))
    min_scores: tuple[float, ...] = ()

    def vectors(self, texts: pa.Array) -> SparseVectors:
        offsets, features, counts = self.ngrams.count(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        norms = np.sqrt(row_sums(values * values, offsets)).astype(np.float32)
        return SparseVectors(
            offsets, features, values / np.repeat(norms, np.diff(offsets))
        )

    def identify(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
        vectors = self.vectors(texts)
        unknown_index = len(self.languages)
        cosines = np.vstack([*vectors.cosines(self.centroids), np.zeros(len(texts))])
        nearest = np.where(
            np.diff(vectors.offsets) > 0, cosines.argmax(axis=0), unknown_index
        )
        scores = cosines.max(axis=0).clip(0, 1)
        rejected = scores < np.array([*self.min_scores, np.inf])[nearest]
        labels = pa.array([*self.languages, UNDETERMINED])
        predicted = np.where(rejected, unknown_index, nearest)
        return labels.take(predicted), labels.take(nearest), scores, rejected


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    *,
    sample_per_language: int = 1000,
    reject_share: float = 0.005,
    ngrams: NGrams = NGrams(),
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageModel:
    """Train a language identification model on all rows that have both text and a language label.

    Document frequencies and per-language score thresholds are computed over all of these rows. Each
    threshold rejects `reject_share` of that language's correctly classified texts. Centroids are
    fitted on at most `sample_per_language` distinct, untruncated texts, sampled by hash, in one
    task per language. Raises ValueError if the centroids could exceed `MAX_MODEL_BYTES`.

    Rows with no language or no letters are ignored, and other columns are not read. If no rows
    remain, the model classifies every text as undetermined.
    """
    labelled_df = docs.select(
        column(language_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    ).filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    max_languages = MAX_MODEL_BYTES // (4 * centroids_per_language * ngrams.width)
    sample_df = _sample_by_lowest_hash(labelled_df, sample_per_language, max_languages)
    base_model = LanguageModel(ngrams, _compute_idf(labelled_df, ngrams))

    def fit_centroids(texts: pa.Table) -> pa.Table:
        centroids = _k_means(
            base_model, texts.sort_by("text_hash")["text"], centroids_per_language
        )
        serialized = pa.array(
            [centroid.tobytes() for centroid in centroids], pa.binary()
        )
        return pa.table(
            {
                "label": pa.repeat(texts["label"][0], len(serialized)),
                "centroid": serialized,
            }
        )

    centroids_df = map_groups(
        fit_centroids, "label string, centroid binary", sample_df.groupBy("label")
    )
    centroid_rows = sorted(centroids_df.collect())
    languages = tuple(row.label for row in centroid_rows)
    centroids = np.array(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    model = replace(
        base_model,
        languages=languages,
        centroids=centroids,
        min_scores=(0,) * len(centroid_rows),
    )
    thresholds = _compute_score_thresholds(labelled_df, model, reject_share)
    return replace(
        model, min_scores=tuple(thresholds.get(language, 0) for language in languages)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Identify each document's language from its full text, without a shuffle.

    Adds nearest_language, score (cosine similarity to the nearest centroid, 0 to 1), rejected
    (whether the score is below the threshold), and language (`und` if rejected). Ties go to the
    language whose name sorts first.

    Text that is null or has no letters is rejected with a score of 0 and `und` in both language
    columns. No other column is read, so duplicate rows get identical results. Empty input returns
    no rows.
    """
    return annotate_texts(docs, text_col, model.identify, _RESULT_SCHEMA, _SLICE_BYTES)


def _sample_by_lowest_hash(
    labelled_df: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Return the `size` distinct texts with the lowest hashes for each language.

    Hashes are uniform, so an approximate distinct count gives a cutoff that keeps about twice the
    sample size. Only those candidates are shuffled and ranked, however many texts a language has.
    """
    hashed_df = labelled_df.withColumn("text_hash", xxhash64("text"))
    counts = hashed_df.groupBy("label").agg(
        approx_count_distinct("text_hash").alias("texts")
    )
    counts = counts.limit(max_languages + 1).toArrow()
    if len(counts) > max_languages:
        raise ValueError("Too many languages for this number of centroids and bits")
    joined_df = hashed_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(counts)), "label"
    )
    candidates_df = joined_df.filter(
        (col("text_hash") / 2.0**64 + 0.5) * col("texts") <= 2 * size + 100
    )
    hash_rank = row_number().over(Window.partitionBy("label").orderBy("text_hash"))
    ranked_df = candidates_df.dropDuplicates(["label", "text_hash"]).withColumn(
        "place", hash_rank
    )
    return ranked_df.filter(col("place") <= size)


def _compute_idf(labelled_df: DataFrame, ngrams: NGrams) -> np.ndarray:
    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count a partition's document frequencies. An extra last feature counts all documents."""
        counts = np.zeros(ngrams.width + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for span in iter_text_slices(batch["text"], _SLICE_BYTES):
                features = ngrams.count(batch["text"][span]).features
                counts += np.bincount(features, minlength=len(counts))
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts_df = map_batches(
        count_doc_freqs, "feature long, texts long", labelled_df.select("text")
    )
    features, doc_freqs = (
        partial_counts_df.groupBy("feature").sum("texts").toArrow().columns
    )
    counts = np.zeros(ngrams.width + 1)
    counts[features.to_numpy()] = doc_freqs.to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _k_means(model: LanguageModel, texts: pa.ChunkedArray, k: int) -> list[np.ndarray]:
    """Run spherical k-means, initialized from quantiles of similarity to the language centroid."""
    texts = texts.combine_chunks()
    offsets, features, values = zip(
        *(model.vectors(texts[span]) for span in iter_text_slices(texts, _SLICE_BYTES))
    )
    lengths = np.concatenate([np.diff(slice_offsets) for slice_offsets in offsets])
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    vectors = SparseVectors(
        lengths_to_offsets(lengths), np.concatenate(features), np.concatenate(values)
    )

    def compute_centroids(clusters: np.ndarray) -> list[np.ndarray]:
        width = model.ngrams.width
        return [
            vectors.centroid(clusters == cluster, width)
            for cluster in np.unique(clusters)
        ]

    [similarities] = vectors.cosines(compute_centroids(np.zeros(len(lengths))))
    clusters = np.argsort(np.argsort(similarities, kind="stable")) * k // len(lengths)
    for _ in range(10):
        previous, clusters = clusters, vectors.cosines(
            compute_centroids(clusters)
        ).argmax(axis=0)
        if (clusters == previous).all():
            break
    return compute_centroids(clusters)


def _compute_score_thresholds(
    labelled_df: DataFrame, model: LanguageModel, quantile: float
) -> dict[str, float]:
    """Return each language's score `quantile` over correct predictions, using bins of 0.001."""
    correct_df = identify_language(labelled_df, model).filter(
        "nearest_language = label"
    )
    histogram_df = correct_df.groupBy(
        "label", expr("floor(score * 1000) / 1000D AS low")
    ).count()
    label_window = Window.partitionBy("label")
    cdf = F.sum("count").over(label_window.orderBy("low")) / F.sum("count").over(
        label_window
    )
    above_quantile_df = histogram_df.withColumn("reached", cdf).filter(
        col("reached") > quantile
    )
    return dict(above_quantile_df.groupBy("label").min("low").collect())
