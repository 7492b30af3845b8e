"""Normalise and pre-tokenize text into words that a tokenizer encodes independently."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from farelake.llm.arrays import to_list_array, lengths_to_offsets
from farelake.llm.words import split_words

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
UNICODE_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(enumerate(_UNPRINTABLE, 256))

# Latin text is unchanged by composition, and its case and class are stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\x00-\x{17F}]"
_LATIN_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def spelled_bytes(spelling: str) -> bytes:
    return spelling.translate(UNICODE_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Applies the normalisation and pre-tokenization steps of a `tokenizer.json`.

    The tokenizers library runs these steps, so results match regardless of Unicode version. When
    they reduce to lowercasing and a single regex, Latin text is split in bulk, ten times as fast.
    """

    def __init__(self, settings: dict):
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.settings = settings | empty_model

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return independently encodable chunks, and the texts as a ragged array of chunk IDs."""
        if not self._drops_white_space:
            return texts, np.arange(len(texts)), np.arange(len(texts) + 1)
        words = split_words(texts)
        return words.distinct, words.codes, words.offsets

    def words(self, chunks: pa.Array) -> tuple[pa.Array, list[int]]:
        """Return each chunk's words as bytes (null for special tokens) and those tokens' IDs."""
        bulk_mask = np.zeros(len(chunks), bool)
        if self._bulk_pattern:
            fallback_pattern = "|".join(
                [_NON_LATIN_PATTERN, *map(re.escape, self.special_ids)]
            )
            bulk_mask = ~pc.match_substring_regex(chunks, fallback_pattern).to_numpy(
                zero_copy_only=False
            )
        word_lists, special_token_ids = [], []
        for chunk in chunks.filter(~bulk_mask).to_pylist():
            segment, *rest = self._special_pattern.split(chunk)
            word_lists.append(self._split(segment))
            for special_token, segment in zip(rest[::2], rest[1::2]):
                special_token_ids.append(self.special_ids[special_token])
                word_lists[-1] += [None, *self._split(segment)]
        parts = [pa.array(word_lists, pa.list_(pa.binary()))]
        if bulk_mask.any():
            parts.append(self._split_in_bulk(chunks.filter(bulk_mask)))
        return (
            pa.concat_arrays(parts).take(
                np.argsort(np.argsort(bulk_mask, stable=True))
            ),
            special_token_ids,
        )

    def _split(self, text: str) -> list[bytes]:
        normalizer = self._steps.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [
            spelled_bytes(word)
            for word, _ in self._steps.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _split_in_bulk(self, chunks: pa.Array) -> pa.Array:
        joined_text = "\n".join([*chunks.to_numpy(zero_copy_only=False), ""])
        matches = pa.array(self._bulk_pattern.findall(joined_text.lower()), pa.string())
        is_word = pc.not_equal(matches, "\n").to_numpy(zero_copy_only=False)
        end_offsets = lengths_to_offsets(is_word)[np.flatnonzero(~is_word)]
        return to_list_array(
            matches.filter(is_word).view(pa.binary()), np.append(0, end_offsets)
        )

    @cached_property
    def _steps(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self.settings))

    @cached_property
    def _drops_white_space(self) -> bool:
        is_dropped = self._split("a b\tc\nd\x0be\x0cf\rg") == b"a b c d e f g".split()
        return is_dropped and not re.search(r"\s", "".join(self.special_ids))

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(
            "(" + "|".join([*map(re.escape, longest_first), "(?!)"]) + ")"
        )

    @cached_property
    def _bulk_pattern(self) -> regex.Pattern | None:
        match self.settings["normalizer"], self.settings["pre_tokenizer"].get(
            "pretokenizers"
        ):
            case {"normalizers": [*prior_steps, {"type": "Lowercase"}]}, [
                {
                    "pattern": {"Regex": word_pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if self._drops_white_space and all(
                step in _LATIN_SAFE_NORMALIZERS for step in prior_steps
            ):
                pattern = regex.compile(rf"\n|{word_pattern}")
                return None if pattern.groups else pattern
        return None
