"""Near-duplicate detection with 64-bit SimHash fingerprints and covering locality-sensitive hashing.

If two fingerprints are within the Hamming distance threshold, a covering family of bit masks
(Pagh, 2016) contains a mask that excludes all their differing bits. Bucketing by every mask
therefore has no false negatives. To limit the work, identical fingerprints are deduplicated,
oversized buckets are split recursively on the bits their mask excluded, and each bucket emits a
spanning forest instead of all matching pairs.
"""

from functools import reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastescope.llm.components import connected_components
from tastescope.llm.documents import (
    DOCUMENT_KEY_SCHEMA,
    join_by_document_key,
    document_key,
    document_struct,
)
from tastescope.llm.expressions import ascii_lower, shingles, split_words
from tastescope.operators.joins import LookupTable
from tastescope.session import shuffles_released
from tastescope.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1_024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, including duplicates.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing. Fingerprints are connected if their Hamming distance is at
    most ``max_distance``, and ``component_id`` is the smallest id in the connected component. Null,
    empty and blank texts get fingerprint 0, which is matched like any other. ``component_id`` is
    null only if every id in the group is null.
    """
    assignments = _assign_groups(docs, shingle_words, max_distance)
    component_id = F.coalesce("first", "identity")["doc_id"]
    return assignments.select(
        "identity.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each ``near_duplicate_groups`` group, with all columns.

    If that document appears in multiple rows, only one is kept.
    """
    members = _assign_groups(docs, shingle_words, max_distance).filter(
        F.col("first").isNotNull()
    )
    is_canonical = F.col("identity") == F.col("first")
    key_counts = members.groupBy("identity", is_canonical.alias("stays")).count()
    duplicate_keys = LookupTable(
        key_counts.filter("NOT stays OR count > 1").drop("count"),
        "identity",
        reread=True,
    )
    keyed_docs = docs.select(document_key(), document_struct())
    deduplicated = join_by_document_key(duplicate_keys, keyed_docs, "left_anti")
    if not duplicate_keys.table.filter("stays").isEmpty():
        canonical_keys = LookupTable(
            duplicate_keys.table.filter("stays"), "identity", reread=True
        )
        canonical_rows = join_by_document_key(canonical_keys, keyed_docs, "left_semi")
        deduplicated = deduplicated.union(canonical_rows.dropDuplicates(["identity"]))
    return deduplicated.select("document.*")


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would. No task
    compares more than ``bucket_size`` fingerprints at once; the components do not depend on it.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("bucket_size must be at least 2 ** max_distance")
    pending, masks, finalized = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.lit([covering_masks(max_distance, mask) for mask in masks])
        mask_col = F.explode(
            F.map_from_arrays(F.lit(masks), refined_masks)[F.col("mask")]
        ).alias("mask")
        pending = pending.select("fingerprint", mask_col).selectExpr(
            "*", "fingerprint & mask AS bucket"
        )
        if finalized:
            pending = materialize(pending.distinct())
        bucket_counts = pending.groupBy("mask", "bucket").count()
        oversized = LookupTable(
            bucket_counts.filter(F.col("count") > bucket_size),
            "mask",
            "bucket",
            reread=True,
        )
        finalized.append(oversized.attach(pending, "left_anti"))
        pending = oversized.attach(pending, "left_semi")
        masks = [
            row.mask for row in oversized.table.select("mask").distinct().collect()
        ]
    buckets = reduce(DataFrame.union, finalized).groupBy("mask", "bucket")
    candidates = buckets.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return candidates.select("members").mapInArrow(
        lambda batches: (_spanning_links(batch, max_distance) for batch in batches),
        "node long, other long",
    )


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return a covering family of signed 64-bit masks that extend ``base_mask``.

    For any ``max_distance`` bits outside ``base_mask``, at least one mask excludes them all. Each
    free bit is assigned a non-zero binary vector of length ``max_distance + 1``, and a probe
    vector's mask contains the bits whose vector has an odd dot product with the probe. For any
    ``max_distance`` vectors, some non-zero probe is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [
        -(1 << 63) if bit == 63 else 1 << bit
        for bit in range(64)
        if not base_mask >> bit & 1
    ]
    assignments = list(zip(free_bits, cycle(vectors)))
    return [
        base_mask
        + sum(bit for bit, vector in assignments if (vector & probe).bit_count() % 2)
        for probe in vectors
    ]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and canonical document key (``first``).

    ``first`` is null for rows with no exact or near duplicates.
    """
    with shuffles_released(docs.sparkSession):
        doc_fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
        sort_key = F.struct(
            F.col("identity.doc_id").isNull().alias("unnamed"), "identity"
        )
        by_fingerprint = doc_fingerprints.groupBy("fingerprint")
        fingerprint_stats = materialize(
            by_fingerprint.agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
        )
        edges = fingerprint_links(fingerprint_stats.select("fingerprint"), max_distance)
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = (
            fingerprint_stats.join(components, "fingerprint", "left")
            .filter("component IS NOT NULL OR n > 1")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        canonical_keys = members.groupBy("component").agg(
            F.min("first")["identity"].alias("first")
        )
        assignments = LookupTable(canonical_keys, "component").attach(
            members.select("fingerprint", "component")
        )
        group_lookup = LookupTable(
            assignments.drop("component"), "fingerprint", reread=True
        )
    return group_lookup.attach(doc_fingerprints, "left")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    word_shingles = shingles(split_words(ascii_lower(F.col("text"))), shingle_words)
    hashes = F.transform(word_shingles, lambda shingle: F.xxhash64(shingle))
    return docs.select(document_key(), hashes.alias("hashes")).mapInArrow(
        lambda batches: map(_simhash_batch, batches),
        f"{DOCUMENT_KEY_SCHEMA}, fingerprint long",
    )


def _simhash_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
    majority_bits = np.zeros((len(docs), 64), bool)
    for doc_bits, hashes in zip(majority_bits, docs["hashes"]):
        hash_bits = np.unpackbits(hashes.values.to_numpy().view(np.uint8)).reshape(
            -1, 64
        )
        doc_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hash_bits) // 2
    fingerprints = np.packbits(majority_bits).view(np.int64)
    return pa.record_batch({"identity": docs["identity"], "fingerprint": fingerprints})


def _spanning_links(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return edges from each fingerprint to the smallest in its component within each bucket."""
    edges = [np.empty((2, 0), np.int64)]
    for bucket in buckets["members"]:
        members = np.sort(bucket.values.to_numpy())
        adjacency = (
            np.bitwise_count((members[:, None] ^ members).view(np.uint64))
            <= max_distance
        )
        labels = adjacency.argmax(axis=1)
        prev_labels = np.arange(len(members))
        while (labels != prev_labels).any():
            labels, prev_labels = (
                np.where(adjacency, labels[labels], len(members)).min(axis=1),
                labels,
            )
        roots = members[labels]
        edges.append(np.stack([members, roots])[:, members != roots])
    return pa.record_batch(list(np.hstack(edges)), ["node", "other"])
