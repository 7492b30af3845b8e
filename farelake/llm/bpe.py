"""Encode and decode text with a byte-level BPE tokenizer."""

import json
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from farelake.llm.arrays import (
    ROW_BYTES,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    iter_text_slices,
    unpack_binary,
)
from farelake.llm.columns import PassthroughColumns, column, map_batches, sanitize_text
from farelake.llm.merges import Merges
from farelake.llm.pretokenize import UNICODE_TO_BYTE, WordSplitter, spelled_bytes

# Each distinct word is encoded once per slice, so larger slices save work but use more memory.
_SLICE_BYTES = 3 << 20
_SLICE_TOKENS = 1 << 20


class BpeTokenizer:
    """A tokenizer loaded from a `tokenizer.json` file, which is read only at construction time.

    Output matches the `tokenizers` library; see `merges` for the algorithm. Special tokens in the
    text are recognised but never added, and no truncation or padding is applied.
    """

    def __init__(self, path: str | Path):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_settings(settings)
        model = settings["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.splitter = WordSplitter(settings)
        vocab_size = max([*vocab.values(), *self.splitter.special_ids.values()]) + 1
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], vocab_size
        )
        self.inner_ids, self.final_ids = np.zeros((2, 256), np.int32)
        for code_point, byte in UNICODE_TO_BYTE.items():
            self.inner_ids[byte], self.final_ids[byte] = (
                vocab[chr(code_point)],
                vocab[chr(code_point) + suffix],
            )

        # With no decoder configured, decoding joins the raw vocabulary tokens with spaces.
        self.separator, to_bytes = (
            (b"", spelled_bytes) if settings["decoder"] else (b" ", str.encode)
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in self.splitter.special_ids.items()
        }
        self.spellings = pa.array(map(id_to_bytes.get, range(vocab_size)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as lists of token IDs. The input must not contain nulls."""
        chunks, chunk_indices, offsets = self.splitter.chunks(texts)
        tokens, token_offsets = _gather_rows(
            *self._encode_chunks(chunks), chunk_indices
        )
        return to_list_array(tokens, token_offsets[offsets])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token IDs to text, skipping null and out-of-vocabulary IDs."""
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        valid_offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )
        text_bytes = pc.binary_join(
            to_list_array(token_bytes.drop_null(), valid_offsets[offsets]),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, special_ids = self.splitter.words(chunks)
        dict_encoded = words.flatten().dictionary_encode()
        word_bytes, word_offsets = unpack_binary(dict_encoded.dictionary)
        symbols = self.inner_ids[word_bytes]
        symbols[word_offsets[1:] - 1] = self.final_ids[word_bytes[word_offsets[1:] - 1]]
        tokens, offsets, _ = self.merges.encode(symbols, word_offsets)

        # Append each special token as a single-token word after the encoded words.
        word_indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        word_indices[word_indices < 0] = len(dict_encoded.dictionary) + np.arange(
            len(special_ids)
        )
        offsets = np.append(offsets, len(tokens) + 1 + np.arange(len(special_ids)))
        tokens, offsets = _gather_rows(
            np.append(tokens, np.array(special_ids, np.int32)), offsets, word_indices
        )
        return tokens, offsets[words.offsets.to_numpy()]


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """Replace the text column with token_ids, without truncation or a shuffle.

    If `decoded` is set, also add decoded_text (the output of `decode`) in the same pass.

    Null text is treated as empty and produces no tokens. Runtime is near-linear, even in the length
    of a single word. Results depend only on the text column, so duplicate rows get identical
    results. Empty input produces empty output.
    """

    def encode_slices(texts: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        for row_slice in iter_text_slices(texts, _SLICE_BYTES):
            token_ids = tokenizer.encode(texts[row_slice])
            yield row_slice, (
                [token_ids, tokenizer.decode(token_ids)] if decoded else [token_ids]
            )

    schema = "token_ids array<int>" + (", decoded_text string" if decoded else "")
    return _replace(docs, text_col, sanitize_text(text_col), encode_slices, schema)


def decode(
    docs: DataFrame, tokenizer: BpeTokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Replace the token ID column with decoded_text, keeping special tokens, without a shuffle.

    Null and empty lists decode to an empty string. Null and unknown IDs are skipped, and invalid
    UTF-8 becomes U+FFFD. Duplicate rows get identical results. Empty input produces empty output.
    """

    def decode_slices(token_ids: pa.Array) -> Iterator[tuple[slice, list[pa.Array]]]:
        sizes = pc.list_value_length(token_ids).fill_null(0).to_numpy() + ROW_BYTES
        for row_slice in slice_by_size(sizes, _SLICE_TOKENS):
            yield row_slice, [tokenizer.decode(token_ids[row_slice])]

    return _replace(
        docs, ids_col, column(ids_col), decode_slices, "decoded_text string"
    )


def _replace(
    docs: DataFrame,
    input_col: str,
    input_expr: Column,
    transform: Callable[[pa.Array], Iterable[tuple[slice, list[pa.Array]]]],
    schema: str,
) -> DataFrame:
    """Replace a column with the output of `transform`.

    The output can be large, so each batch is returned to Spark one slice at a time.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough = PassthroughColumns(docs, [input_col, *result_schema.names])
    output_names = [*passthrough.names, *result_schema.names]

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, *passthrough_arrays = batch.columns
            for row_slice, result_arrays in transform(values):
                yield pa.record_batch(
                    [
                        *(array[row_slice] for array in passthrough_arrays),
                        *result_arrays,
                    ],
                    output_names,
                )

    input_df = docs.select(input_expr.alias("value"), *passthrough.hidden)
    result_df = map_batches(
        transform_batches, StructType([*input_df.schema[1:], *result_schema]), input_df
    )
    return result_df.select(*passthrough.restored, *result_schema.names)


def _gather_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select rows of a ragged array by index and return their values and offsets."""
    lengths = np.diff(offsets)[row_indices]
    return values[concat_ranges(offsets[row_indices], lengths)], lengths_to_offsets(
        lengths
    )


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"] or {"type": "ByteLevel"}
    is_byte_level = "ByteLevel" in json.dumps(settings["pre_tokenizer"])
    if model["type"] != "BPE" or not is_byte_level or decoder["type"] != "ByteLevel":
        raise ValueError("Only byte-level BPE tokenizers are supported")
    unsupported_options = ["dropout", "continuing_subword_prefix", "ignore_merges"]
    unsupported_options += ["single_word", "lstrip", "rstrip", "normalized"]
    sections = [model, *settings["added_tokens"]]
    if enabled := [
        name
        for name in unsupported_options
        if any(section.get(name) for section in sections)
    ]:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(enabled)}")
