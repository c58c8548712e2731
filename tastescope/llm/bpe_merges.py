"""Vectorised BPE merging of word batches, using contiguous rank arrays."""

import heapq
from functools import cached_property

import numpy as np

NO_MERGE = np.iinfo(np.int32).max

# Scanning for the minimum rank is quadratic in word length, so longer words use a heap.
SHORT_WORD = 128


class MergeTable:
    """A tokenizer's merge rules, given as ``(left, right, merged)`` ids in rank order."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        sort_order = np.argsort(pairs)
        self._pairs = np.append(pairs[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if no rule matches."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge ``symbols`` within the words delimited by ``offsets``; return ids and new offsets.

        Each word has a row of token start positions and a row of adjacent-pair ranks. Each step
        merges the lowest-ranked pair in every row and updates the two neighbouring ranks. The rows
        shrink by one and are then batched with the words whose initial length matches.
        """
        ids = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        for word in np.flatnonzero(lengths > SHORT_WORD):
            self._merge_long_word(ids[offsets[word] : offsets[word + 1]])
        max_width = lengths[lengths <= SHORT_WORD].max(initial=1)
        starts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_starts = (
                offsets[:-1][lengths == width, None] + np.arange(width)
            ).astype(np.int32)
            starts = np.vstack([starts, new_starts])
            ranks = np.vstack(
                [ranks, self.rank(ids[new_starts[:, :-1]], ids[new_starts[:, 1:]])]
            )
            starts, ranks = self._merge_once(ids, starts, ranks)
        token_starts = np.flatnonzero(ids >= 0)
        return ids[token_starts], np.searchsorted(token_starts, offsets)

    def _merge_once(
        self, ids: np.ndarray, starts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one merge step. ``ids`` holds each token's id at its start and -1 elsewhere."""
        best_pair = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(ranks)), best_pair] != NO_MERGE
        starts = starts[can_merge]
        ranks = ranks[can_merge]
        best_pair = best_pair[can_merge]
        words = np.arange(len(starts))
        ids[starts[words, best_pair]] = self._merged[ranks[words, best_pair]]
        ids[starts[words, best_pair + 1]] = -1
        starts = _delete_per_row(starts, best_pair + 1)
        ranks = _delete_per_row(ranks, best_pair)
        for neighbour in (best_pair - 1, best_pair):
            in_bounds = (neighbour >= 0) & (neighbour < ranks.shape[1])
            word = words[in_bounds]
            pair = neighbour[in_bounds]
            ranks[word, pair] = self.rank(
                ids[starts[word, pair]], ids[starts[word, pair + 1]]
            )
        return starts, ranks

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        """Mapping from packed token pair to rank, for fast single-pair lookups."""
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_long_word(self, ids: np.ndarray) -> None:
        """Merge in place with a heap and linked list, in the same order as the vectorised path."""
        size = len(ids)
        ranks = [*self.rank(ids[:-1], ids[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted((rank, start) for start, rank in enumerate(ranks))
        while heap[0][0] != NO_MERGE:
            rank, start = heapq.heappop(heap)
            if rank != ranks[start]:
                continue
            deleted = next_pos[start]
            ids[start], ids[deleted] = self._merged[rank], -1
            next_pos[start], prev_pos[next_pos[deleted]] = next_pos[deleted], start
            ranks[start] = ranks[deleted] = NO_MERGE
            for pos in (prev_pos[start], start):
                if pos >= 0 and next_pos[pos] < size:
                    pair = ids.item(pos) << 32 | ids.item(next_pos[pos])
                    ranks[pos] = self._rank_of_pair.get(pair, NO_MERGE)
                    heapq.heappush(heap, (ranks[pos], pos))


def _delete_per_row(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Remove one element from each row, at the index given by ``columns``."""
    return np.where(
        np.arange(rows.shape[1] - 1) < columns[:, None], rows[:, :-1], rows[:, 1:]
    )
