"""Content-defined partitioning of byte windows: identical windows share an anchor at any offset.

A window's anchor is its minimizer: the minimum hash over its n-grams, where n is a quarter of the
window size. Adjacent windows usually share it, so a text splits into a few single-anchor *segments*.
"""

import numpy as np
import pyarrow as pa
import xxhash

from tastescope.llm.batches import byte_view

HASH_BASE = 0x9E3779B97F4A7C15

# Number of windows hashed per chunk. Bounds memory use and segment size regardless of text length.
CHUNK_SIZE = 64 * 1024


def segments(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Split each ``text`` into segments that cover every ``length``-byte window exactly once.

    Each segment has its document key (``identity``), its ``start`` and ``size`` in bytes, its
    ``anchor`` and the ``digest`` of its bytes. ``recurs`` is true if the anchor occurs more than
    once in the segment; otherwise all of the segment's windows are distinct.
    """
    data, offsets = byte_view(docs["text"])
    hasher = _AnchorHasher(length, min(len(data), CHUNK_SIZE + length))
    chunk_results = [(offsets[:0], offsets[:0], offsets[:0], np.empty(0, bool))]
    for chunk_start in range(0, len(data) - length + 1, CHUNK_SIZE):
        anchors, recurs = hasher.of(
            data[chunk_start : chunk_start + CHUNK_SIZE + length - 1]
        )
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[
            offsets[(offsets >= chunk_start) & (offsets < chunk_start + len(anchors))]
            - chunk_start
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        segment_recurs = np.logical_or.reduceat(
            recurs & ~is_boundary[:-1], boundaries[:-1]
        )
        chunk_results.append(
            (
                chunk_start + boundaries[:-1],
                chunk_start + boundaries[1:] + length - 1,
                anchors[boundaries[:-1]],
                segment_recurs,
            )
        )
    starts, ends, anchors, recurs = map(np.concatenate, zip(*chunk_results))
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(ends, offsets[doc_indices + 1])
    has_full_window = ends - starts >= length
    starts, ends, doc_indices, buffer = (
        starts[has_full_window],
        ends[has_full_window],
        doc_indices[has_full_window],
        data.data,
    )
    digests = [
        xxhash.xxh3_128_digest(buffer[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            "identity": docs["identity"].take(doc_indices),
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": anchors[has_full_window],
            "digest": pa.array(digests, pa.binary()),
            "recurs": recurs[has_full_window],
        }
    )


class _AnchorHasher:
    """Computes polynomial n-gram hashes from prefix sums and takes their sliding-window minimum."""

    def __init__(self, length: int, max_bytes: int):
        self._gram = max(length // 4, 1)
        self._span = length - self._gram + 1
        self._powers = np.cumprod(np.full(max_bytes + 1, HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(max_bytes, pow(HASH_BASE, -1, 2**64), np.uint64)
        )

    def of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and whether it equals the hash that just left the window."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._inverses[: len(data)], out=prefix_sums[1:])
        scales = self._powers[self._gram : len(data) + 1]
        min_hashes = hashes = (
            (prefix_sums[self._gram :] - prefix_sums[: -self._gram]) * scales
        ).view(np.int64)
        width = 1
        while width < self._span:
            shift = min(width, self._span - width)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            width = width + shift
        return min_hashes, np.concatenate(
            [[False], hashes[: len(min_hashes) - 1] == min_hashes[1:]]
        )
