"""Exact deduplication of long byte substrings across a corpus, using sharded suffix arrays.

1. ``anchors`` splits texts into segments. Identical windows always share an anchor, so segments
   whose anchor occurs only once are filtered out, and identical segments are deduplicated before
   their text is shuffled.
2. Segments are range-partitioned and sorted by anchor, then split into fixed-size shards. Each
   shard's suffix array and LCP array group its identical windows into equivalence classes.
3. An anchor at a shard boundary may span other shards, possibly many for a frequent passage. Each
   shard emits sorted runs with one digest per class under its boundary anchors, and the runs are
   merged by binary search to find classes that occur in multiple shards.
4. Each segment's repeated ranges are joined back to all its occurrences and removed from the texts.

There is no all-pairs comparison of shards, so the work scales linearly with corpus size.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastescope.llm import anchors
from tastescope.llm.batches import byte_view, map_texts, rebatch_by_bytes
from tastescope.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    join_by_document_key,
    compute_group_count,
    document_key,
)
from tastescope.llm.expressions import null_to_empty
from tastescope.llm.suffix_array import lcp_array, merge_runs, suffix_array
from tastescope.operators.joins import LookupTable
from tastescope.session import get_shuffle_partitions, shuffles_released
from tastescope.sources.scratch import materialize

MIN_LENGTH = 400
SHARD_BYTES = 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
CLASSES_PER_MERGE = 1_000_000

SEGMENTS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int, size int, anchor long, digest binary, recurs boolean"
RANGES_SCHEMA = pa.schema(
    {"digest": pa.binary(), "begin": pa.int32(), "end": pa.int32()}
)
RUNS_SCHEMA = pa.schema({"merge": pa.int64(), "run": pa.binary()})
SHARD_RESULT_SCHEMA = pa.unify_schemas([RANGES_SCHEMA, RUNS_SCHEMA])
WINDOW_CLASS_DTYPE = np.dtype([("window", "S16"), ("digest", "V16"), ("begin", "<i4")])
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross a document boundary. All
    occurrences are removed. Each input row yields ``doc_id``, its UTF-8 length ``n_bytes``, the
    maximal ``removed`` ranges and the ``kept`` bytes, which may contain partial characters. Null
    texts are treated as empty, null ids are preserved, and duplicate rows count as separate
    occurrences. The result does not depend on ``shard_bytes``.
    """
    keyed_docs = docs.select(
        document_key(), null_to_empty("text").cast("binary").alias("text")
    )
    with shuffles_released(docs.sparkSession):
        candidates = materialize(_find_candidate_segments(keyed_docs, min_length))
        ranges = _find_repeated_ranges(keyed_docs, candidates, min_length, shard_bytes)
        segment_ranges = LookupTable(ranges, "digest", reread=True).attach(candidates)
        span = F.array(F.col("start") + F.col("begin"), F.col("start") + F.col("end"))
        spans = segment_ranges.groupBy("identity").agg(
            F.collect_set(span).alias("spans")
        )
        span_lookup = LookupTable(spans, "identity", reread=True)
    docs_with_spans = join_by_document_key(span_lookup, keyed_docs, "left").select(
        "identity.doc_id", "text", "spans"
    )
    return map_texts(
        docs_with_spans, _remove_ranges, from_arrow_schema(RESULT_SCHEMA), BATCH_BYTES
    )


def _find_candidate_segments(keyed_docs: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    split_segments = partial(anchors.segments, length=length)
    segments = materialize(
        map_texts(keyed_docs, split_segments, SEGMENTS_SCHEMA, BATCH_BYTES)
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("n")
    )
    repeated_anchors = LookupTable(
        anchor_counts.where("n > 1").select("anchor"), "anchor", reread=True
    )
    return repeated_anchors.attach(segments.drop("recurs"), "left_semi")


def _find_repeated_ranges(
    keyed_docs: DataFrame, candidates: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return ``(digest, begin, end)`` ranges covered by repeated windows in distinct segments."""
    spark = keyed_docs.sparkSession
    n_windows = candidates.agg(F.sum(F.col("size") - length + 1)).first()[0] or 0
    n_merge_groups = compute_group_count(spark, n_windows, CLASSES_PER_MERGE)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_bytes(batches, shard_bytes):
            yield from _search_shard(shard, length, n_merge_groups).to_batches()

    def merge_group(runs: pa.Table) -> pa.Table:
        return _find_cross_shard_repeats(runs, length)

    # Duplicate source rows emit the same segments again; salting spreads them across shards.
    salted = _deduplicate_segments(keyed_docs, candidates).withColumn(
        "salt", F.spark_partition_id()
    )
    partitioned = salted.repartitionByRange(
        get_shuffle_partitions(spark), "anchor", "digest", "salt"
    )
    sorted_segments = partitioned.sortWithinPartitions("anchor", "digest")
    shard_results = materialize(
        sorted_segments.mapInArrow(
            search_partition, from_arrow_schema(SHARD_RESULT_SCHEMA)
        )
    )
    local_ranges = shard_results.where("digest IS NOT NULL").select(
        *RANGES_SCHEMA.names
    )
    runs = shard_results.where("run IS NOT NULL").select(*RUNS_SCHEMA.names)
    return local_ranges.union(
        runs.groupBy("merge").applyInArrow(
            merge_group, from_arrow_schema(RANGES_SCHEMA)
        )
    )


def _deduplicate_segments(keyed_docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct segment's ``anchor``, ``digest``, ``copies`` count and ``text``.

    The text is read from one of the segment's occurrences.
    """
    distinct_segments = candidates.groupBy("anchor", "digest", "size").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("identity", "start")).alias("source"),
    )
    segment_struct = F.struct("anchor", "digest", "copies", "source.start", "size")
    segments_by_doc = distinct_segments.groupBy("source.identity").agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    source_docs = join_by_document_key(
        LookupTable(segments_by_doc, "identity", reread=True), keyed_docs
    )
    text = F.col("text").substr(F.col("start") + 1, F.col("size"))
    return source_docs.select("text", F.inline("wanted")).select(
        "anchor", "digest", "copies", text.alias("text")
    )


def _search_shard(shard: pa.RecordBatch, length: int, n_merge_groups: int) -> pa.Table:
    """Return the ranges repeated within a shard and the sorted runs for its boundary anchors."""
    data, offsets = byte_view(shard["text"])
    digests = byte_view(shard["digest"])[0].view("V16")
    segment_anchors = shard["anchor"].to_numpy()
    copies = shard["copies"].to_numpy()
    suffixes = suffix_array(data)
    class_ids = np.cumsum(lcp_array(data, suffixes, length) < length)
    segment_ids = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))
    is_window = suffixes + length <= offsets[1:][segment_ids[suffixes]]
    windows = suffixes[is_window]
    class_ids = class_ids[is_window]

    is_repeated = np.zeros(len(data), bool)
    is_repeated[windows] = (
        np.bincount(class_ids, copies[segment_ids[windows]])[class_ids] > 1
    )
    continues_range = (
        is_repeated[1:] & is_repeated[:-1] & (segment_ids[1:] == segment_ids[:-1])
    )
    first_windows = np.flatnonzero(is_repeated & ~np.append(False, continues_range))
    last_windows = np.flatnonzero(is_repeated & ~np.append(continues_range, False))
    segment_starts = offsets[segment_ids[first_windows]]
    ranges = _build_ranges_table(
        digests[segment_ids[first_windows]],
        first_windows - segment_starts,
        last_windows + length - segment_starts,
    )

    has_boundary_anchor = np.isin(segment_anchors, segment_anchors[[0, -1]])[
        segment_ids[windows]
    ]
    representatives = windows[has_boundary_anchor][
        np.diff(class_ids[has_boundary_anchor], prepend=-1) > 0
    ]
    run = np.empty(len(representatives), WINDOW_CLASS_DTYPE)
    text = data.data
    run["window"] = [
        xxhash.xxh3_128_digest(text[pos : pos + length])
        for pos in representatives.tolist()
    ]
    run["digest"], run["begin"] = (
        digests[segment_ids[representatives]],
        representatives - offsets[segment_ids[representatives]],
    )
    return pa.concat_tables(
        [ranges, _build_sorted_runs(run, n_merge_groups)], promote_options="default"
    )


def _build_sorted_runs(classes: np.ndarray, n_merge_groups: int) -> pa.Table:
    """Sort classes by window digest and split them into one run per digest range."""
    classes = classes[np.argsort(classes["window"])]
    digest_prefixes = classes["window"].copy().view(">u4")[::4].astype(np.int64)
    group_ids, starts = np.unique(
        digest_prefixes * n_merge_groups >> 32, return_index=True
    )
    return pa.table(
        [group_ids, [run.tobytes() for run in np.split(classes, starts[1:])]],
        schema=RUNS_SCHEMA,
    )


def _find_cross_shard_repeats(runs: pa.Table, length: int) -> pa.Table:
    classes = merge_runs(
        [np.frombuffer(run, WINDOW_CLASS_DTYPE) for run in runs["run"].to_pylist()],
        "window",
    )
    matches_next = classes["window"][1:] == classes["window"][:-1]
    duplicates = classes[
        np.append(matches_next, False) | np.append(False, matches_next)
    ]
    return _build_ranges_table(
        duplicates["digest"], duplicates["begin"], duplicates["begin"] + length
    )


def _build_ranges_table(
    digests: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    columns = [digests.tolist(), starts.astype(np.int32), ends.astype(np.int32)]
    return pa.table(columns, schema=RANGES_SCHEMA)


def _remove_ranges(docs: pa.RecordBatch) -> pa.RecordBatch:
    def remove_spans(
        doc_id: int | None, text: bytes, spans: list[list[int]] | None
    ) -> dict:
        removed_ranges, kept_chunks, cursor = [], [], 0
        for start, end in sorted(spans or []):
            if start > cursor or not removed_ranges:
                kept_chunks.append(text[cursor:start])
                removed_ranges.append({"start": start})
            removed_ranges[-1]["end"] = cursor = max(cursor, end)
        kept_chunks.append(text[cursor:])
        return {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": removed_ranges,
            "kept": b"".join(kept_chunks),
        }

    return pa.RecordBatch.from_pylist(
        [remove_spans(**doc) for doc in docs.to_pylist()], RESULT_SCHEMA
    )
