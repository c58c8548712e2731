"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tastescope.llm import simhash
from tastescope.llm.components import connected_components
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    generate_sentence,
    canonicalize_rows,
)
from tests.support import get_physical_plan


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def groups_of(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def test_masks_cover_every_three_bit_difference():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15 and all((mask % 2**64).bit_count() >= 32 for mask in masks)
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(mask & difference == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [32, 1_024])
def test_dense_cluster_components_match_brute_force(spark, bucket_size):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(64), rng.choice([1, 2, 2, 3, 5, 6])) for _ in range(400)
    )
    fingerprints = {
        to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges_df = simhash.fingerprint_links(
        fingerprints_df, bucket_size=bucket_size
    ).distinct()
    assert "NestedLoop" not in get_physical_plan(edges_df)
    assert groups_of(fingerprints, edges_df.collect()) == groups_of(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 100)]
        + [(500, 500)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    nodes = [row.node for row in actual]
    assert len(nodes) == 251 and groups_of(nodes, actual) == groups_of(nodes, edges)


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_near_duplicate_groups_match_brute_force(spark):
    variants = [
        (
            200 - n,
            f"{generate_sentence(n % 2, 300).upper()} {generate_sentence(n, n // 2)}",
        )
        for n in range(30)
    ]
    docs = [*EDGE_CASE_DOCUMENTS, *variants]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = {fp for _, fp in doc_fingerprints}
    groups = groups_of(fingerprints, find_near_duplicate_pairs(fingerprints))
    docs_with_id = sorted(
        (pair for pair in doc_fingerprints if pair[0] is not None), reverse=True
    )
    min_id_by_group = {groups[fp]: doc_id for doc_id, fp in docs_with_id}
    expected = [
        (doc_id, fp, min_id_by_group.get(groups[fp])) for doc_id, fp in doc_fingerprints
    ]
    assert max(map(len, groups.values())) > 2
    result_df = simhash.near_duplicate_groups(make_corpus(spark, docs))
    assert canonicalize_rows(result_df.collect()) == canonicalize_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_corpus(
        spark, [*EDGE_CASE_DOCUMENTS, (70, generate_sentence(7, 120).upper())]
    )
    duplicates = {(2, ""), (3, " \t\n\x0b\r\n"), (None, None)}
    expected_df = make_corpus(spark, list(set(EDGE_CASE_DOCUMENTS) - duplicates))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert canonicalize_rows(deduplicated_df.collect()) == canonicalize_rows(
        expected_df.collect()
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(make_corpus(spark, [])).collect() == []
