"""Whitespace tokenization and word-sequence hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from farelake.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    mix64,
    find_true_runs,
    unpack_binary,
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """A batch's flattened words, dictionary-encoded so each distinct word is processed once."""

    offsets: np.ndarray  # index of each text's first word, followed by the word count
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray
    codes: np.ndarray  # index of each word in `distinct`
    distinct: pa.Array


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace (bytes 9 to 13 and 32)."""
    data, text_offsets = unpack_binary(texts)
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    starts, ends, offsets = find_true_runs(is_word_byte, text_offsets)
    words = (
        pack_binary(data[is_word_byte], lengths_to_offsets(ends - starts))
        .view(pa.string())
        .dictionary_encode()
    )
    return Words(offsets, starts, ends, words.indices.to_numpy(), words.dictionary)


def sequence_hashes(
    words: Words, starts: np.ndarray, lengths: np.ndarray | int, lanes: int = 1
) -> list[np.ndarray]:
    """Compute one or two independent 64-bit hashes for each span of `lengths` words at `starts`.

    Each is a polynomial hash over the word hashes, computed as the difference of two prefix sums
    so that its cost is independent of the span length.
    """
    distinct_words = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, distinct_words), "S16", len(distinct_words)
    )
    powers = _powers(_BASE, len(words.codes))
    inverse_powers = _powers(_INVERSE_BASE, len(words.codes))[starts]
    hashes = []
    for lane in digests.view(np.uint64).reshape(-1, 2).T[:lanes]:
        prefix_sums = np.zeros(len(words.codes) + 1, np.uint64)
        np.cumsum(lane[words.codes] * powers, out=prefix_sums[1:])
        hashes.append(
            mix64(
                (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers
            )
        )
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
