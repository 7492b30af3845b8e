"""Remove repeated passages, using a count-min sketch to prune most windows before exact grouping.

Documents are partitioned into blocks of a few megabytes. The sketch must grow with the corpus to be
useful, so it is never held in one place: it is split into as many shards as there are blocks.

1. Each block sketches its windows and sends its non-zero counters to their shards.
2. Each shard merges these sketches and tells each block which of its counters reached two.
3. Each block estimates a window's count as the minimum of its counters, which never underestimates,
   and emits the fingerprints of the candidate duplicates.
4. Candidates are grouped by exact fingerprint, and each block removes its confirmed duplicates.

A block sends each counter at most twice and each fingerprint once, which limits skew: a passage
that fills a third of the corpus loads its shard no more than one that occurs once in every block.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelake.llm.arrays import (
    ROW_BYTES,
    to_list_array,
    is_in,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    run_start_mask,
    find_true_runs,
    unpack_binary,
)
from farelake.llm.columns import PassthroughColumns, column, map_groups, sanitize_text
from farelake.llm.gaps import decode_gaps, encode_gaps
from farelake.llm.words import sequence_hashes, split_words
from farelake.sources.scratch import materialize

_SKETCH_SCHEMA = "shard long, sender long, counters binary"
_CANDIDATE_SCHEMA = "shard long, sender long, positions binary, fingerprints binary"
_DUPLICATE_SCHEMA = "sender long, positions binary"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)

# With words of about six bytes, the false positive rate for unique windows is below 1%.
_SKETCH_ROWS = 2
_COUNTERS_PER_BYTE = 2

# Of a window's 128 hash bits, 32 select its shard and these 96 identify it within the shard.
_FINGERPRINT_DTYPE = np.dtype([("first", np.uint64), ("second", np.uint32)])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 3 << 20,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. The remaining words are
    joined with single spaces. Adds n_words (before removal), n_removed and removed_spans (0-based
    word indices, end exclusive). Windows are compared by their long hashes. A task needs memory of
    about 40 times `block_bytes` or the longest text; larger blocks reduce shuffle size.

    Null text is treated as empty, and a text shorter than the window keeps all its words. Each row
    is treated as a document, so duplicate rows count as repeats of each other. IDs are used only
    for partitioning and may be null or duplicated. Empty input returns no rows.
    """
    if window < 1 or block_bytes < 1:
        raise ValueError("window and block_bytes must be positive")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough = PassthroughColumns(docs, [text_col, *result_schema.names])
    hashed_docs = docs.select(
        xxhash64(column(id_col), column(text_col)).alias("block"),
        sanitize_text(text_col).alias("text"),
        *passthrough.hidden,
    )
    partitioned, n_blocks, total_bytes = _assign_blocks(hashed_docs, block_bytes)
    kernels = _PassageDedupKernels(
        window,
        n_blocks,
        _SKETCH_ROWS * _COUNTERS_PER_BYTE * ceil(total_bytes / n_blocks),
    )

    # All three passes read the same columns, so that Spark shuffles the texts only once.
    by_block = partitioned.groupBy("block")
    sketches = map_groups(kernels.sketch, _SKETCH_SCHEMA, by_block)
    merged = map_groups(kernels.merge, _SKETCH_SCHEMA, sketches.groupBy("shard"))
    candidates = map_groups(
        kernels.suspect, _CANDIDATE_SCHEMA, by_block, merged.groupBy("sender")
    )
    duplicates = map_groups(
        kernels.confirm, _DUPLICATE_SCHEMA, candidates.groupBy("shard")
    )
    cleaned_schema = StructType([*partitioned.schema, *result_schema]).toNullable()
    cleaned = map_groups(
        kernels.cut, cleaned_schema, by_block, duplicates.groupBy("sender")
    )
    return cleaned.select(
        *passthrough.restored, col("text").alias(text_col), *result_schema.names
    )


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int, int]:
    """Map the hash in `block` to a block ID. Return the DataFrame, block count and total bytes."""
    hash_stats = df.groupBy("block").agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES).alias("bytes"),
        count("*").alias("copies"),
    )
    total_bytes, max_duplicate_bytes = hash_stats.agg(
        F.sum("bytes"), expr("max(IF(copies > 1, bytes, 0))")
    ).first()
    total_bytes = total_bytes or 1
    if (max_duplicate_bytes or 0) > block_bytes:
        # Only a generated row ID distinguishes these rows, and it is unstable until materialised.
        df = materialize(
            df.withColumn("block", xxhash64(monotonically_increasing_id()))
        )
    n_blocks = max(
        ceil(total_bytes / block_bytes), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.withColumn("block", pmod("block", lit(n_blocks))), n_blocks, total_bytes


@dataclass(frozen=True)
class _PassageDedupKernels:
    """Per-block and per-shard kernels. A position is a word's index in a block sorted by text."""

    window: int
    shards: int
    shard_width: int

    def sketch(self, block: pa.Table) -> pa.Table:
        """Sketch the block, listing each counter's index once or twice (counts saturate at two)."""
        _, hashes = self._windows(block["text"])
        counters = np.concatenate([np.sort(row) for row in self._counters(hashes)])
        keep_mask = np.ones(len(counters), bool)
        keep_mask[2:] = counters[2:] != counters[:-2]
        shards, counters = np.divmod(counters[keep_mask], self.shard_width)
        messages, offsets = _build_shard_messages(block, shards)
        return messages.append_column("counters", encode_gaps(counters, offsets))

    def merge(self, sketches: pa.Table) -> pa.Table:
        """Sum the sketches and filter each to the counters whose total is at least two."""
        counters, offsets = decode_gaps(sketches["counters"])
        sorted_counters = np.sort(counters)
        is_repeated = np.zeros(self.shard_width, bool)
        is_repeated[sorted_counters[~run_start_mask(sorted_counters)]] = True
        repeated_counters = _encode_selected(counters, offsets, is_repeated[counters])
        return _with_nonempty_payload(
            sketches.select(["shard", "sender"]), "counters", repeated_counters
        )

    def suspect(self, block: pa.Table, merged: pa.Table) -> pa.Table:
        """Return the first position and fingerprint of each candidate duplicate window.

        Windows that repeat within the block are already confirmed. All their positions are sent in
        one extra message without fingerprints, which bypasses the exact grouping.
        """
        repeated_counters, offsets = decode_gaps(merged["counters"])
        repeated_counters += np.repeat(
            merged["shard"].to_numpy() * self.shard_width, np.diff(offsets)
        )
        positions, hashes = self._windows(block["text"].sort())
        candidates = np.arange(len(positions))
        for row in self._counters(hashes):
            candidates = candidates[is_in(row[candidates], repeated_counters)]
        positions = positions[candidates]
        hash1 = hashes[0][candidates]
        hash2 = hashes[1][candidates]

        fingerprints = np.empty(len(positions), _FINGERPRINT_DTYPE)
        fingerprints["first"], fingerprints["second"] = hash1, hash2.astype(np.uint32)
        shards = ((hash2 >> 32) % np.uint64(self.shards)).astype(np.int64)
        group_ids = _factorize_fingerprints(fingerprints)
        first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(group_ids)))
        first_indices = first_indices[np.argsort(shards[first_indices], kind="stable")]
        messages, offsets = _build_shard_messages(block, shards[first_indices])
        messages = messages.append_column(
            "positions", encode_gaps(positions[first_indices], offsets)
        )
        messages = messages.append_column(
            "fingerprints", pack_binary(fingerprints[first_indices], offsets)
        )

        block_id = block["block"][:1]
        block_offsets = np.array([0, len(positions)])
        local_duplicates = _encode_selected(
            positions, block_offsets, np.bincount(group_ids)[group_ids] > 1
        )
        local_message = pa.table(
            [block_id, block_id, local_duplicates, pa.nulls(1, pa.binary())],
            schema=messages.schema,
        )
        return pa.concat_tables([messages, local_message])

    def confirm(self, messages: pa.Table) -> pa.Table:
        """Return positions of cross-block duplicates, plus those confirmed within a block."""
        local_duplicates = messages.filter(messages["fingerprints"].is_null())
        candidates = messages.filter(messages["fingerprints"].is_valid())
        group_ids = _factorize_fingerprints(
            unpack_binary(candidates["fingerprints"], _FINGERPRINT_DTYPE)[0]
        )
        positions = _encode_selected(
            *decode_gaps(candidates["positions"]), np.bincount(group_ids)[group_ids] > 1
        )
        confirmed = _with_nonempty_payload(
            candidates.select(["sender"]), "positions", positions
        )
        return pa.concat_tables(
            [confirmed, local_duplicates.select(["sender", "positions"])]
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = block.sort_by("text")
        words = split_words(block["text"])
        positions, _ = decode_gaps(duplicates["positions"])
        coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
        coverage_deltas[positions] += 1
        coverage_deltas[positions + self.window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        n_words = np.diff(words.offsets)
        n_removed = row_sums(is_removed, words.offsets, np.int64)
        retained_words = to_list_array(
            words.distinct.take(words.codes[~is_removed]),
            lengths_to_offsets(n_words - n_removed),
        )
        columns = dict(zip(block.column_names, block.columns))
        columns |= {
            "text": pc.binary_join(retained_words, " "),
            "n_words": n_words,
            "n_removed": n_removed,
        }
        return pa.table(
            columns | {"removed_spans": _find_removed_spans(is_removed, words.offsets)}
        )

    def _windows(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, list[np.ndarray]]:
        words = split_words(texts)
        counts = np.maximum(np.diff(words.offsets) - self.window + 1, 0)
        positions = concat_ranges(words.offsets[:-1], counts)
        return positions, sequence_hashes(words, positions, self.window, _SKETCH_ROWS)

    def _counters(self, hashes: list[np.ndarray]) -> list[np.ndarray]:
        """Return each window's counter per sketch row, as an index into the flattened sketch."""
        width = self.shards * self.shard_width // _SKETCH_ROWS
        return [
            (row_hashes % np.uint64(width)).view(np.int64) + row * width
            for row, row_hashes in enumerate(hashes)
        ]


def _build_shard_messages(
    block: pa.Table, shards: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return one (shard, sender) row per run of equal shard IDs, along with the run offsets."""
    starts = np.flatnonzero(run_start_mask(shards))
    senders = np.full(len(starts), block["block"][0].as_py())
    return pa.table({"shard": shards[starts], "sender": senders}), np.append(
        starts, len(shards)
    )


def _encode_selected(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    return encode_gaps(values[mask], lengths_to_offsets(mask)[offsets])


def _with_nonempty_payload(
    messages: pa.Table, name: str, payload: pa.Array
) -> pa.Table:
    """Append `payload` as column `name` and drop the messages where it is empty."""
    return messages.append_column(name, payload).filter(
        pc.greater(pc.binary_length(payload), 0)
    )


def _factorize_fingerprints(fingerprints: np.ndarray) -> np.ndarray:
    """Encode fingerprints as integer IDs in order of first appearance."""
    packed = pack_binary(fingerprints, np.arange(len(fingerprints) + 1))
    return packed.dictionary_encode().indices.to_numpy()


def _find_removed_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the (start, end) spans of removed words for each text."""
    starts, ends, span_offsets = find_true_runs(is_removed, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(spans, span_offsets)
