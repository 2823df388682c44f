"""Vectorized byte-pair encoding (BPE): tokenize greedily, validate, and fall back to merging.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is the BPE
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Candidate tokens are therefore found by left-to-right longest match and then validated pairwise.
"""

import heapq

import numpy as np
import pandas as pd

from tonewire.llm.buffers import (
    sizes_to_offsets,
    changes,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from tonewire.operators.shipping import register_pickle_by_value

NO_MERGE = np.iinfo(np.int32).max

# Vectorized merging iterates once per byte of the longest word, so merge long words individually.
LONG_WORD_THRESHOLD = 96


class MergeRules:
    """A vocabulary's BPE merge rules, given in rank order as (left id, right id, merged id).

    Each token must be produced by at most one rule, from tokens that no later rule produces.
    """

    def __init__(self, rules: list[tuple[int, int, int]], size: int):
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._size = size
        self._merged = merged
        self._pairs = pd.Index(left * size + right)
        self._made_at, self._left, self._right = np.full((3, size), -1)
        self._made_at[merged], self._left[merged], self._right[merged] = (
            ranks,
            left,
            right,
        )
        max_input_ranks = np.maximum(self._made_at[left], self._made_at[right])
        if (self._made_at[merged] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "The merges must make each token once, and after both its parts."
            )
        self._build_trie(rules, self.compatible(left, right, ranks))

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as single-byte tokens and return (token ids, per-word offsets)."""
        tokens, word_ids = self.propose(symbols, bounds)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_compatible = self.compatible(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), NO_MERGE),
        )
        is_invalid = np.zeros(len(bounds) - 1, bool)
        is_invalid[word_ids[pair_starts[~is_compatible]]] = True

        results = [(tokens[~is_invalid[word_ids]], word_ids[~is_invalid[word_ids]])]
        is_long = np.diff(bounds) > LONG_WORD_THRESHOLD
        symbol_word_ids = offsets_to_row_indices(bounds)
        batch_mask = (is_invalid & ~is_long)[symbol_word_ids]
        results += self._merge_together(
            symbols[batch_mask], symbol_word_ids[batch_mask]
        )
        for word_id in np.flatnonzero(is_invalid & is_long):
            merged = self._merge_one(
                symbols[bounds[word_id] : bounds[word_id + 1]].tolist()
            )
            results.append((np.array(merged), np.full(len(merged), word_id)))

        tokens, word_ids = map(np.concatenate, zip(*results))
        sizes = np.bincount(word_ids, minlength=len(is_invalid))
        return tokens[np.argsort(word_ids, kind="stable")], sizes_to_offsets(sizes)

    def propose(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest-match tokens and their word ids, splitting long words into chunks."""
        chunk_counts = -(-np.diff(bounds) // LONG_WORD_THRESHOLD)
        start = np.repeat(
            bounds[:-1], chunk_counts
        ) + LONG_WORD_THRESHOLD * concat_ranges(0, chunk_counts)
        end = np.minimum(
            start + LONG_WORD_THRESHOLD, np.repeat(bounds[1:], chunk_counts)
        )
        token_by_pos = np.full(len(symbols), -1)
        while len(start):
            token_by_pos[start], match_end = self._longest_tokens(symbols, start, end)
            start = match_end[match_end < end]
            end = end[match_end < end]
        return (
            token_by_pos[token_by_pos >= 0],
            offsets_to_row_indices(bounds)[token_by_pos >= 0],
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs with no cross-boundary merge of rank less than ``rank_limit``.

        Repeatedly undo the more recent merge of the two tokens. Each pair exposed at the boundary
        must have stayed unmerged until the rule that replaced it was applied.
        """
        is_compatible = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[active_pairs[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            remaining = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_rank, right_rank) >= 0)
            )
            undo_left = left_rank > right_rank
            # Equal pairs merge leftmost first, so the boundary pair takes priority over the right.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[remaining]
            left = np.where(undo_left, self._right[left], left)[remaining]
            right = np.where(undo_left, right, self._left[right])[remaining]
            active_pairs = active_pairs[remaining]
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, NO_MERGE, ranks)

    def _build_trie(
        self, rules: list[tuple[int, int, int]], applicable_mask: np.ndarray
    ) -> None:
        """Build a trie of tokens reachable by merging. Single-byte tokens use their id as node id."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        node_by_token = {token: token for token in token_symbols}
        edges = {}
        for (left, right, merged), can_apply in zip(rules, applicable_mask):
            if can_apply and left in token_symbols and right in token_symbols:
                node = node_by_token[left]
                for symbol in token_symbols[right]:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_symbols[merged], node_by_token[merged] = (
                    token_symbols[left] + token_symbols[right],
                    node,
                )
        self._edges = pd.Index(list(edges), np.int64)
        self._token_of_node = np.full(self._size + len(edges), -1)
        self._token_of_node[list(node_by_token.values())] = list(node_by_token)

    def _longest_tokens(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, match_end = symbols[start], start + 1
        active = np.flatnonzero(match_end < end)
        node, pos = tokens[active], match_end[active]
        while len(active):
            edge = self._edges.get_indexer(node * self._size + symbols[pos])
            active = active[edge >= 0]
            node = self._size + edge[edge >= 0]
            pos = pos[edge >= 0] + 1
            token = self._token_of_node[node]
            is_match, has_more = token >= 0, pos < end[active]
            tokens[active[is_match]], match_end[active[is_match]] = (
                token[is_match],
                pos[is_match],
            )
            active = active[has_more]
            node = node[has_more]
            pos = pos[has_more]
        return tokens, match_end

    def _merge_together(self, tokens: np.ndarray, word_ids: np.ndarray) -> list[tuple]:
        """Repeatedly apply each word's best merge; return (tokens, word ids) in completion order."""
        finished = []
        ranks = np.zeros(len(tokens), np.int64)
        is_stale = np.ones(len(tokens), bool)
        while len(tokens):
            bounds = run_offsets(changes(word_ids))
            stale_indices = np.flatnonzero(is_stale[:-1])
            ranks[stale_indices] = self._ranks(
                tokens[stale_indices], tokens[stale_indices + 1]
            )
            ranks[bounds[1:] - 1] = NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(tokens)), bounds[:-1]
            )
            can_merge = best_merges >> 32 != NO_MERGE
            keep = np.repeat(can_merge, np.diff(bounds))
            finished.append((tokens[~keep], word_ids[~keep]))

            merge_pos = best_merges[can_merge] & 0xFFFFFFFF
            tokens[merge_pos], keep[merge_pos + 1] = (
                self._merged[ranks[merge_pos]],
                False,
            )
            is_stale[:] = False
            is_stale[merge_pos] = is_stale[merge_pos - 1] = True
            tokens = tokens[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            is_stale = is_stale[keep]
        return finished

    def _merge_one(self, tokens: list[int]) -> list[int]:
        """Merge a single long word using a heap of candidate pairs and a linked list of tokens."""
        n_tokens, heap = len(tokens), []
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 1))

        def push_candidate(pos: int) -> None:
            if pos >= 0 and next_pos[pos] < n_tokens:
                pair = tokens[pos] * self._size + tokens[next_pos[pos]]
                if pair in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(n_tokens):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            right = next_pos[pos]
            if right < n_tokens and tokens[pos] * self._size + tokens[right] == pair:
                tokens[pos], tokens[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in tokens if token >= 0]


register_pickle_by_value(__name__)
