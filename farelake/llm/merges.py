"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes each word's tokens. A token sequence is the correct encoding if and
only if BPE would produce each token and leave each adjacent pair unmerged (Berglund and van der
Merwe). All pairs are verified at once, and only words that fail fall back to iterative merging.
"""

import heapq
from typing import NamedTuple

import numpy as np

from farelake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)

# Vectorized steps process all words in lockstep, so longer words are proposed in chunks of this
# many symbols and merged individually. Chunk boundaries do not affect the result.
_LONG_WORD_THRESHOLD = 64

_ABSENT = np.iinfo(np.int32).max


class PairTable:
    """A hash table from pairs of integers below 2**31 to integers, with vectorized lookup."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        pairs = np.array(list(entries), np.int64).reshape(-1, 2)
        self.bits = len(entries).bit_length() + 2
        keys, initial_slots = self._locate(*pairs.T)
        order = np.argsort(initial_slots)
        indices = np.arange(len(entries))
        slots = np.maximum.accumulate(initial_slots[order] - indices) + indices
        self.keys = np.full((1 << self.bits) + len(entries), -1)
        self.values = np.full(len(self.keys), _ABSENT, np.int32)
        self.keys[slots], self.values[slots] = (
            keys[order],
            np.array([*entries.values()])[order],
        )

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(first, second)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] += 1
            stored_keys = self.keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self.values[slots]

    def _locate(
        self, first: np.ndarray, second: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (first.astype(np.int64) << 32) | second
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> (64 - self.bits)).view(np.int64)


class EncodingResult(NamedTuple):
    tokens: np.ndarray
    offsets: np.ndarray
    verified: np.ndarray  # whether each word's proposed tokens passed verification


class Merges:
    """A vocabulary's BPE merge rules, as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]], n_tokens: int):
        self.left, self.right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T
        ranks = np.arange(len(merges), dtype=np.int32)
        self.made_at = np.full(n_tokens, -1, np.int32)
        self.made_at[self.merged] = ranks
        max_input_ranks = np.maximum(self.made_at[self.left], self.made_at[self.right])
        if (self.made_at[self.merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge that follows those of its parts"
            )
        self.ranks = PairTable({merge[:2]: rank for rank, merge in enumerate(merges)})

        reachable = np.ones(n_tokens, bool)
        compatible = self._stay_apart(self.left, self.right, until=ranks)
        expansions: dict[int, tuple[int, ...]] = {}
        for (left, right, merged), is_compatible in zip(merges, compatible):
            reachable[merged] = is_compatible and reachable[left] and reachable[right]
            expansions[merged] = expansions.get(left, (left,)) + expansions.get(
                right, (right,)
            )

        # Build a trie of the tokens that BPE can produce. A base symbol's node id is its token id.
        edges: dict[tuple[int, int], int] = {}
        self.token_at = np.full(
            n_tokens + sum(map(len, expansions.values())), -1, np.int32
        )
        for token in self.merged[reachable[self.merged]].tolist():
            node, *suffix = expansions[token]
            for symbol in suffix:
                node = edges.setdefault((node, symbol), n_tokens + len(edges))
            self.token_at[node] = token
        self.trie = PairTable(edges)

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> EncodingResult:
        """Encode words, given as a ragged array of unmerged tokens without empty rows."""
        proposed, proposed_offsets = self._propose(symbols, offsets)
        word_ids = offsets_to_row_indices(proposed_offsets)
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        verified = np.ones(len(offsets) - 1, bool)
        verified[
            word_ids[pairs[~self._stay_apart(proposed[pairs], proposed[pairs + 1])]]
        ] = False

        lengths = np.diff(offsets)
        token_verified = verified[word_ids]
        parts = [(word_ids[token_verified], proposed[token_verified])]
        short_word_ids = np.flatnonzero(~verified & (lengths <= _LONG_WORD_THRESHOLD))
        unmerged = symbols[
            concat_ranges(offsets[short_word_ids], lengths[short_word_ids])
        ]
        parts += self._merge_together(
            np.repeat(short_word_ids, lengths[short_word_ids]), unmerged
        )
        for word_id in np.flatnonzero(~verified & (lengths > _LONG_WORD_THRESHOLD)):
            merged = self._merge_alone(symbols[offsets[word_id] : offsets[word_id + 1]])
            parts.append((np.full(len(merged), word_id), merged))
        word_ids, tokens = map(np.concatenate, zip(*parts))
        counts = np.bincount(word_ids, minlength=len(verified))
        return EncodingResult(
            tokens[np.argsort(word_ids, kind="stable")],
            lengths_to_offsets(counts),
            verified,
        )

    def _propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Propose each word's tokens by greedy longest match."""
        is_start = (
            concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
            % _LONG_WORD_THRESHOLD
            == 0
        )
        positions = np.flatnonzero(is_start)
        ends = np.append(positions, len(symbols))[1:]
        token_by_start = np.full(len(symbols), -1, np.int32)
        while len(positions):
            token_by_start[positions], positions = self._longest_matches(
                symbols, positions, ends
            )
            positions, ends = positions[positions < ends], ends[positions < ends]
        return (
            token_by_start[token_by_start >= 0],
            lengths_to_offsets(token_by_start >= 0)[offsets],
        )

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, token_ends = symbols[starts], starts + 1
        active = np.flatnonzero(token_ends < ends)
        nodes = tokens[active]
        positions = token_ends[active]
        while len(active):
            nodes = self.trie.get(nodes, symbols[positions])
            found = np.flatnonzero(nodes != _ABSENT)
            active = active[found]
            nodes = nodes[found]
            positions = positions[found] + 1
            terminal = np.flatnonzero(self.token_at[nodes] >= 0)
            tokens[active[terminal]] = self.token_at[nodes[terminal]]
            token_ends[active[terminal]] = positions[terminal]
            in_bounds = np.flatnonzero(positions < ends[active])
            active = active[in_bounds]
            nodes = nodes[in_bounds]
            positions = positions[in_bounds]
        return tokens, token_ends

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = _ABSENT
    ) -> np.ndarray:
        """Return a mask of token pairs with no merge ranked below `until` across their boundary.

        Repeatedly splits the more recently merged token. This visits every pair that was ever
        adjacent at the boundary, along with the rank of the merge that replaced it.
        """
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self.ranks.get(left, right) < until
            compatible[pairs[crosses_boundary]] = False
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            active = np.flatnonzero(
                ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            )
            pairs = pairs[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            split_left = left_rank > right_rank
            left = np.where(split_left, self.right[left_rank], left[active])
            right = np.where(split_left, right[active], self.left[right_rank])
            # Equal-rank merges apply left to right, so a boundary merge precedes one to its right.
            until = np.where(split_left, left_rank, right_rank + 1)
        return compatible

    def _merge_together(
        self, word_ids: np.ndarray, tokens: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply each word's lowest-rank merge until none remain; return word ids and tokens."""
        finished = []
        while len(tokens):
            is_word_start = run_start_mask(word_ids)
            word_starts = np.flatnonzero(is_word_start)
            ranks = np.append(self.ranks.get(tokens[:-1], tokens[1:]), _ABSENT).astype(
                np.int64
            )
            ranks[word_starts - 1] = _ABSENT
            next_merge = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(tokens)), word_starts
            )
            min_ranks, positions = np.divmod(next_merge, 1 << 32)
            has_merge = min_ranks != _ABSENT
            keep_mask = np.repeat(has_merge, np.diff(word_starts, append=len(tokens)))
            finished.append((word_ids[~keep_mask], tokens[~keep_mask]))
            tokens[positions[has_merge]] = self.merged[min_ranks[has_merge]]
            keep_mask[positions[has_merge] + 1] = False
            word_ids = word_ids[keep_mask]
            tokens = tokens[keep_mask]
        return finished

    def _merge_alone(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a single word of any length using a linked list, batching merges by rank."""
        size = len(symbols)
        # A trailing sentinel is the neighbour of both ends. Like a consumed token, it never merges.
        tokens = np.append(symbols, _ABSENT).astype(np.int32)
        next_pos = np.arange(1, size + 2)
        prev_pos = np.arange(-1, size)
        positions_by_rank: dict[int, list[int]] = {}
        rank_heap: list[int] = []

        def enqueue_pairs(positions: np.ndarray) -> None:
            ranks = self.ranks.get(tokens[positions], tokens[next_pos[positions]])
            for rank, pos in zip(ranks.tolist(), positions.tolist()):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(pos)

        enqueue_pairs(np.arange(size))
        while (rank := heapq.heappop(rank_heap)) != _ABSENT:
            left = self.left[rank]
            right = self.right[rank]
            dirty_positions = set()
            for pos in sorted(positions_by_rank.pop(rank)):
                right_pos = next_pos[pos]
                if tokens[pos] == left and tokens[right_pos] == right:
                    tokens[pos], tokens[right_pos] = self.merged[rank], _ABSENT
                    next_pos[pos] = next_pos[right_pos]
                    prev_pos[next_pos[right_pos]] = pos
                    dirty_positions |= {pos, prev_pos[pos]}
            enqueue_pairs(np.fromiter(dirty_positions - {-1}, np.int64))
        return tokens[tokens != _ABSENT]
