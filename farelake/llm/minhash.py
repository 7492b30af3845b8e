"""Shingle sets, MinHash signatures, and an inverted-index similarity join within one tile."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_start_mask,
    mix64,
    slice_by_size,
    unpack_binary,
)
from farelake.llm.words import sequence_hashes, split_words

# Shingles per batch, sized to stay in the CPU cache while all coordinates are computed.
_CACHED_SHINGLES = 1 << 15

# Number of long posting lists to probe before pruning candidates that can no longer match.
_LISTS_PER_SKIP = 24


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle is the 64-bit hash of `shingle_words` consecutive ASCII-lowercased words, or of all
    words in a shorter text. Candidate pairs come from signatures of length `coordinates`. The
    false negative probability is at most `miss_rate` for a pair exactly at the threshold, and far
    lower for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
            or self.shingle_words < 1
        ):
            raise ValueError(
                "threshold and miss_rate must be shares, and shingle_words positive"
            )
        if self.min_matches < 1:
            raise ValueError("This threshold and miss rate need more coordinates")

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingles, offsets = self._sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        sizes = np.diff(offsets)
        signatures = self._signatures(shingles, lengths_to_offsets(sizes[sizes > 0]))
        signature_lists = to_list_array(
            signatures.ravel(), lengths_to_offsets((sizes > 0) * self.coordinates)
        )
        return sizes, pa.array(digests, pa.binary()), signature_lists

    def shingles(self, texts: pa.Array) -> tuple[pa.Array]:
        return (pack_binary(*self._sets(texts)),)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Run a similarity join on a tile and map merged components to their minimum component ID.

        Input rows have `shingles`, their current `component` and a `block`. If the tile has two
        blocks, only cross-block pairs are compared.
        """
        tile = tile.sort_by("block")
        components, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        if len(components) > 1:
            blocks = tile["block"].to_numpy()
            shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
            n_indexed = np.count_nonzero(blocks == blocks[0])
            index = _InvertedIndex(self._signatures(shingles, offsets), n_indexed)
            clusters = _TileComponents(shingles, offsets, labels, self.threshold)
            for probe in range(n_indexed % len(tile), len(tile)):
                clusters.link(
                    probe, index.matches(probe, self.min_matches, clusters.labels)
                )
            labels = clusters.labels
        nodes, first_rows = np.unique(tile["component"].to_numpy(), return_index=True)
        roots = components[labels[first_rows]]
        return pa.table({"node": nodes[roots < nodes], "root": roots[roots < nodes]})

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - lengths + 1, 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        [shingles] = sequence_hashes(words, shingle_starts, np.repeat(lengths, counts))
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute signatures for non-empty sets. Each token hashes a coordinate and its value."""
        coordinate_ids = np.arange(1, self.coordinates + 1, dtype=np.uint64)
        multipliers = mix64(coordinate_ids) | np.uint64(1)
        min_hashes = np.empty((self.coordinates, len(offsets) - 1), np.uint64)
        for batch in slice_by_size(np.diff(offsets), _CACHED_SHINGLES):
            values = shingles[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            step = max(_CACHED_SHINGLES // len(values), 1)
            for i in range(0, self.coordinates, step):
                permuted = multipliers[i : i + step, None] * values
                min_hashes[i : i + step, batch] = np.minimum.reduceat(
                    permuted, starts, axis=1
                )
        return np.ascontiguousarray(min_hashes.T + coordinate_ids).view(np.int64)


class _InvertedIndex:
    """Maps each token to an ascending posting list over a tile's first `n_indexed` signatures."""

    def __init__(self, signatures: np.ndarray, n_indexed: int):
        self.signatures = signatures
        order = np.argsort(signatures, axis=None, kind="stable")
        self.postings = order // signatures.shape[1]
        is_list_start = run_start_mask(signatures.ravel()[order])
        starts = np.flatnonzero(is_list_start)[np.cumsum(is_list_start) - 1]
        indexed_cumsum = lengths_to_offsets(self.postings < n_indexed)
        self.starts, self.lengths = np.empty((2, *signatures.shape), np.int64)
        self.starts.ravel()[order] = starts
        self.lengths.ravel()[order] = indexed_cumsum[:-1] - indexed_cumsum[starts]

    def matches(self, probe: int, min_matches: int, labels: np.ndarray) -> np.ndarray:
        """Return earlier rows in other components that have at least `min_matches` collisions.

        Results are sorted by descending collision count. Prefix filtering merges only the probe's
        shortest posting lists, since every match appears in one of them. Long lists are never
        scanned: their tokens are checked only for candidates that can still reach `min_matches`.
        """
        lengths = self.lengths[probe]
        if np.count_nonzero(lengths) < min_matches:
            return np.empty(0, np.int64)
        prefix, suffix = np.split(np.argsort(lengths), [len(lengths) - min_matches + 1])
        counts = np.bincount(
            self.postings[concat_ranges(self.starts[probe, prefix], lengths[prefix])]
        )
        candidates = np.flatnonzero(
            (counts > 0) & (labels[: len(counts)] != labels[probe])
        )
        counts = counts[candidates]
        while len(candidates) and len(suffix):
            coords = suffix[:_LISTS_PER_SKIP]
            suffix = suffix[_LISTS_PER_SKIP:]
            is_match = (
                self.signatures[candidates[:, None], coords]
                == self.signatures[probe, coords]
            )
            counts += is_match.sum(axis=1)
            can_match = counts + len(suffix) >= min_matches
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates[np.argsort(-counts)]


class _TileComponents:
    """A tile's full shingle sets, each labelled with the smallest component linked to it so far."""

    def __init__(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        threshold: float,
    ):
        encoded = pa.array(shingles).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.in_probe = np.zeros(len(encoded.dictionary), bool)
        self.offsets = offsets
        self.sizes = np.diff(offsets)
        self.labels = labels
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)

    def link(self, probe: int, candidates: np.ndarray) -> None:
        """Verify and merge candidates in growing batches, skipping components already merged."""
        batch_size = 2
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            linked_labels = self.labels[
                np.append(batch[self._are_similar(probe, batch)], probe)
            ]
            if len(linked_labels) > 1:
                label_map = np.arange(len(self.labels))
                label_map[linked_labels] = linked_labels.min()
                self.labels = label_map[self.labels]
                candidates = candidates[self.labels[candidates] != self.labels[probe]]
            batch_size *= 16

    def _are_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self.codes[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        self.in_probe[probe_codes] = True
        hits = self.in_probe[self.codes[concat_ranges(self.offsets[candidates], sizes)]]
        self.in_probe[probe_codes] = False
        intersection = row_sums(hits, lengths_to_offsets(sizes), np.int64)
        union = len(probe_codes) + sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
