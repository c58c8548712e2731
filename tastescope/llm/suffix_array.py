"""NumPy suffix array and longest common prefix (LCP) array construction for one shard of bytes."""

import numpy as np

# Positions per lane in the vectorized Kasai scan; all lanes are processed at once.
LANE = 128


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes are first grouped by their leading eight bytes. Each pass sorts only the groups that
    are still tied, by the rank of the suffix ``depth`` bytes later, and then doubles ``depth``.
    """
    size = len(data)
    suffixes = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    unsorted = suffixes.copy()
    keys = _words(data, ">u8")[:size]
    depth = 8
    while len(unsorted):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        members = suffixes[unsorted][sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[unsorted] = members
        ranks[members] = np.maximum.accumulate(np.where(is_boundary[:-1], unsorted, 0))
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        unsorted = unsorted[is_tied]
        members = members[is_tied]
        # Suffixes no longer than the current depth sort first in their group, shortest first.
        next_pos = members + depth
        next_ranks = np.where(
            next_pos < size, ranks.take(next_pos, mode="clip"), size - 1 - next_pos
        )
        keys = (ranks[members].astype(np.int64) << 32) + next_ranks
        depth = depth * 2
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffixes``, capped at ``limit``.

    Uses Kasai's algorithm: in text order, the LCP decreases by at most one byte per position.
    """
    size = len(data)
    words = _words(data, "<u8")
    predecessors = np.full(size, size)
    lcp = np.empty(size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lane_lcp = np.zeros(-(-size // LANE), np.int64)
    for step in range(min(LANE, size)):
        starts = np.arange(step, size, LANE)
        prev_starts = predecessors[step::LANE]
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lane_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        active = np.flatnonzero(lane_lcp < max_lcp)
        while len(active):
            n_matched = lane_lcp[active]
            diff_bits = (
                words[starts[active] + n_matched]
                ^ words[prev_starts[active] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            lane_lcp[active] = n_matched
            active = active[(diff_bits == 0) & (n_matched < max_lcp[active])]
        lcp[step::LANE] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffixes]


def merge_runs(runs: list[np.ndarray], key: str) -> np.ndarray:
    """Merge record arrays sorted by ``key``, using binary search to find insertion points."""
    if len(runs) == 1:
        return runs[0]
    left = merge_runs(runs[::2], key)
    right = merge_runs(runs[1::2], key)
    return np.insert(left, np.searchsorted(left[key], right[key]), right)


def _words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,)).astype(np.uint64)
